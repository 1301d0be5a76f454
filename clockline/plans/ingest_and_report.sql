-- The approximate bucket summary over the store after an incremental run.
SELECT * FROM {{bucket_summary}} s
