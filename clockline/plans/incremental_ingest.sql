-- Games one incremental run writes: catalog games not stored, with feed rows.
SELECT CAST(count(*) AS BIGINT) AS games_written FROM {{fetchable_games}} f
