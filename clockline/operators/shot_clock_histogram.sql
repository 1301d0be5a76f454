SELECT CAST(floor(seconds_remaining) AS BIGINT) AS second, CAST(count(*) AS BIGINT) AS shots,
       avg(net_pts_rest_of_quarter) AS mean_net_margin_delta
FROM {{labelled_shots_full}} l GROUP BY 1
