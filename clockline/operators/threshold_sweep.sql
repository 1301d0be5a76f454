-- Bucket statistics for every combination of the threshold grid.
SELECT window_low, window_high, min_late, shot_bucket, CAST(count(*) AS BIGINT) AS fga_count,
       avg(net_pts_rest_of_quarter) AS mean_net_margin_delta,
       stddev_pop(net_pts_rest_of_quarter) AS std_net_margin_delta
FROM (
  SELECT g.window_low, g.window_high, g.min_late, m.net_pts_rest_of_quarter,
         CASE WHEN m.seconds_remaining >= g.window_low AND m.seconds_remaining <= g.window_high THEN 'two_for_one_window'
              WHEN m.seconds_remaining >= g.min_late AND m.seconds_remaining < g.window_low THEN 'patient_late'
              WHEN m.seconds_remaining >= 0 AND m.seconds_remaining < g.min_late
                   AND (m.shot_distance IS NULL OR m.shot_distance <= 35) THEN 'patient_late' END AS shot_bucket
  FROM (SELECT *, CASE WHEN location = 'h' THEN (end_home - end_away) - (score_home_ff - score_away_ff)
                       ELSE (end_away - end_home) - (score_away_ff - score_home_ff) END AS net_pts_rest_of_quarter
        FROM {{shot_attempts_full}} s) m
  CROSS JOIN (SELECT CAST(a AS BIGINT) AS window_low, CAST(b AS BIGINT) AS window_high, CAST(c AS BIGINT) AS min_late
              FROM (VALUES (24), (26), (28), (30)) x(a), (VALUES (34), (36), (38), (40)) y(b),
                   (VALUES (2), (3), (4)) z(c)) g
) t
WHERE shot_bucket IS NOT NULL
GROUP BY 1, 2, 3, 4
