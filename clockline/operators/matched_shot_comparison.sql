-- Window shots against the mean of their matches: late shots of the same game and side in another period, with a like margin and distance.
SELECT CAST(count(*) AS BIGINT) AS n_window, CAST(count(late_mean) AS BIGINT) AS n_matched,
       avg(swing) FILTER (WHERE late_mean IS NOT NULL) AS mean_window, avg(late_mean) AS mean_late,
       avg(swing - late_mean) AS mean_diff
FROM (
  SELECT w.net_pts_rest_of_quarter AS swing, (
    SELECT avg(l.net_pts_rest_of_quarter)
    FROM {{labelled_shots_full}} l
    WHERE l.shot_bucket = 'patient_late' AND l.game_id = w.game_id AND l.location = w.location AND l.period <> w.period
      AND abs(l.margin_at_fga - w.margin_at_fga) <= 5
      AND (abs(l.shot_distance - w.shot_distance) <= 5 OR (l.shot_distance IS NULL AND w.shot_distance IS NULL))
  ) AS late_mean
  FROM {{labelled_shots_full}} w
  WHERE w.shot_bucket = 'two_for_one_window'
) m
