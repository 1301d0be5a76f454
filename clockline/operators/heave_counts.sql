SELECT Season, CAST(count(*) FILTER (WHERE shot_distance > :heave_ft) AS BIGINT) AS n_heaves,
       CAST(count(*) FILTER (WHERE shot_distance IS NULL OR shot_distance <= :heave_ft) AS BIGINT) AS n_kept,
       CAST(count(*) FILTER (WHERE shot_distance IS NULL) AS BIGINT) AS n_null_distance
FROM {{shot_attempts_full}} s
WHERE seconds_remaining >= 0 AND seconds_remaining < :min_late
GROUP BY Season
