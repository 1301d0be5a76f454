SELECT n_window, n_late, mw - ml AS mean_diff,
       CASE WHEN n_window >= 2 AND n_late >= 2 AND vw / n_window + vl / n_late > 0
            THEN (mw - ml) / sqrt(vw / n_window + vl / n_late) END AS t_stat,
       CASE WHEN n_window >= 2 AND n_late >= 2
                 AND (vw / n_window) ^ 2 / (n_window - 1) + (vl / n_late) ^ 2 / (n_late - 1) > 0
            THEN (vw / n_window + vl / n_late) ^ 2
                 / ((vw / n_window) ^ 2 / (n_window - 1) + (vl / n_late) ^ 2 / (n_late - 1)) END AS welch_df
FROM (
  SELECT CAST(count(*) FILTER (WHERE shot_bucket = 'two_for_one_window') AS BIGINT) AS n_window,
         CAST(count(*) FILTER (WHERE shot_bucket = 'patient_late') AS BIGINT) AS n_late,
         avg(net_pts_rest_of_quarter) FILTER (WHERE shot_bucket = 'two_for_one_window') AS mw,
         avg(net_pts_rest_of_quarter) FILTER (WHERE shot_bucket = 'patient_late') AS ml,
         var_samp(net_pts_rest_of_quarter) FILTER (WHERE shot_bucket = 'two_for_one_window') AS vw,
         var_samp(net_pts_rest_of_quarter) FILTER (WHERE shot_bucket = 'patient_late') AS vl
  FROM {{labelled_shots_full}} l
) s
