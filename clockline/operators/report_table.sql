-- Report rows: readable bucket labels, statistics rounded to four decimals.
SELECT CASE shot_bucket
         WHEN 'two_for_one_window' THEN 'two_for_one_window (28-38)'
         WHEN 'patient_late' THEN 'patient_late (0-3 ≤ 35 ft, 3-27)'
         ELSE shot_bucket END AS bucket_label,
       fga_count,
       round(mean_net_margin_delta, 4) AS mean_net_margin_delta,
       round(median_net_margin_delta, 4) AS median_net_margin_delta,
       round(std_net_margin_delta, 4) AS std_net_margin_delta
FROM {{bucket_summary_exact}} s
