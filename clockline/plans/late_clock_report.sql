-- Report rows of the approximate summary with total attempts and store coverage.
SELECT CASE shot_bucket
         WHEN 'two_for_one_window' THEN 'two_for_one_window (28-38)'
         WHEN 'patient_late' THEN 'patient_late (0-3 ≤ 35 ft, 3-27)'
         ELSE shot_bucket END AS bucket_label,
       fga_count,
       round(mean_net_margin_delta, 4) AS mean_net_margin_delta,
       round(median_net_margin_delta, 4) AS median_net_margin_delta,
       round(std_net_margin_delta, 4) AS std_net_margin_delta,
       (SELECT CAST(count(*) AS BIGINT) FROM {{labelled_shots_full}} l) AS total_fga,
       (SELECT CAST(count(DISTINCT game_id) AS BIGINT) FROM {{unified_event_store}} u) AS n_games,
       (SELECT min(Season) FROM {{unified_event_store}} u) AS season_from,
       (SELECT max(Season) FROM {{unified_event_store}} u) AS season_to
FROM {{bucket_summary}} s
