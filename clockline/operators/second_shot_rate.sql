-- Per season: window shots, those followed by a later attempt of the same side in the period, and swings.
SELECT Season, CAST(count(*) AS BIGINT) AS window_shots,
       CAST(count(*) FILTER (WHERE second) AS BIGINT) AS with_second_shot,
       count(*) FILTER (WHERE second) / count(*) AS second_shot_share,
       avg(net_pts_rest_of_quarter) FILTER (WHERE second) AS mean_swing_with_second,
       avg(net_pts_rest_of_quarter) FILTER (WHERE NOT second) AS mean_swing_without_second
FROM (
  SELECT l.Season, l.net_pts_rest_of_quarter,
         coalesce(o.last_own > l.action_number, false) AS second
  FROM {{labelled_shots_full}} l
  LEFT JOIN (
    SELECT game_id, period, location, max(action_number) AS last_own
    FROM {{keyed_periods}} k
    WHERE is_field_goal = 1 AND action_type IN ('Made Shot', 'Missed Shot') AND location IN ('h', 'v')
      AND seconds_remaining IS NOT NULL AND score_home_ff IS NOT NULL AND score_away_ff IS NOT NULL
    GROUP BY 1, 2, 3
  ) o ON o.game_id = l.game_id AND o.period = l.period AND o.location = l.location
  WHERE l.shot_bucket = 'two_for_one_window'
) t
GROUP BY Season
