-- Per-bucket statistics; the median is the value at rank ceil(n / 2).
SELECT shot_bucket, CAST(count(*) AS BIGINT) AS fga_count,
       avg(net_pts_rest_of_quarter) AS mean_net_margin_delta,
       stddev_pop(net_pts_rest_of_quarter) AS std_net_margin_delta,
       CAST(quantile_disc(net_pts_rest_of_quarter, 0.5) AS DOUBLE) AS median_net_margin_delta
FROM {{labelled_shots_full}} l
GROUP BY shot_bucket
ORDER BY shot_bucket
