-- Shooting side's margin at the shot and at the period end, and the change.
SELECT game_id, period, action_number, location, margin_at_fga, margin_end_of_period,
       margin_end_of_period - margin_at_fga AS net_pts_rest_of_quarter
FROM (
  SELECT *,
         CASE WHEN location = 'h' THEN score_home_ff - score_away_ff ELSE score_away_ff - score_home_ff END AS margin_at_fga,
         CASE WHEN location = 'h' THEN end_home - end_away ELSE end_away - end_home END AS margin_end_of_period
  FROM {{shot_attempts_full}} s
) m
