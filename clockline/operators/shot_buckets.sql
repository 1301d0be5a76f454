SELECT game_id, period, action_number, seconds_remaining, shot_distance, shot_bucket
FROM {{shot_buckets_full}} b
