-- Bucketed shots with their margin swing (all columns).
SELECT *, margin_end_of_period - margin_at_fga AS net_pts_rest_of_quarter
FROM (
  SELECT *,
         CASE WHEN location = 'h' THEN score_home_ff - score_away_ff ELSE score_away_ff - score_home_ff END AS margin_at_fga,
         CASE WHEN location = 'h' THEN end_home - end_away ELSE end_away - end_home END AS margin_end_of_period
  FROM {{shot_buckets_full}} b
) m
