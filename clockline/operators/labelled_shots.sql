SELECT game_id, Season, period, action_number, location, seconds_remaining, shot_distance,
       margin_at_fga, margin_end_of_period, net_pts_rest_of_quarter, shot_bucket
FROM {{labelled_shots_full}} l
