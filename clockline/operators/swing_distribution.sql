SELECT shot_bucket, net_pts_rest_of_quarter, shots, shots / sum(shots) OVER (PARTITION BY shot_bucket) AS share
FROM (SELECT shot_bucket, net_pts_rest_of_quarter, CAST(count(*) AS BIGINT) AS shots
      FROM {{labelled_shots_full}} l GROUP BY 1, 2) c
