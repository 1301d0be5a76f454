-- Number of labelled shots over all buckets.
SELECT CAST(count(*) AS BIGINT) AS total_fga FROM {{labelled_shots_full}} l
