-- Per-(period, bucket) statistics of the swing with the interpolated median.
SELECT period, shot_bucket, CAST(count(*) AS BIGINT) AS fga_count,
       avg(net_pts_rest_of_quarter) AS mean_net_margin_delta,
       stddev_pop(net_pts_rest_of_quarter) AS std_net_margin_delta,
       CAST(quantile_cont(net_pts_rest_of_quarter, 0.5) AS DOUBLE) AS median_net_margin_delta
FROM {{labelled_shots_full}} l
GROUP BY period, shot_bucket
