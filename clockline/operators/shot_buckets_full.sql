-- Shots labelled by clock and distance; unlabelled shots are dropped.
SELECT * FROM (
  SELECT *, CASE
      WHEN seconds_remaining >= :window_low AND seconds_remaining <= :window_high THEN 'two_for_one_window'
      WHEN seconds_remaining >= :min_late AND seconds_remaining < :window_low THEN 'patient_late'
      WHEN seconds_remaining >= 0 AND seconds_remaining < :min_late
           AND (shot_distance IS NULL OR shot_distance <= :heave_ft) THEN 'patient_late'
    END AS shot_bucket
  FROM {{shot_attempts_full}} s
) b
WHERE shot_bucket IS NOT NULL
