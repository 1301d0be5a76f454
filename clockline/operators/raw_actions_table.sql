-- The raw feed as delivered in Parquet rows.
SELECT * FROM raw_actions
