SELECT game_id, Season, period, action_number, location, seconds_remaining, shot_distance,
       score_home_ff, score_away_ff, end_home, end_away
FROM {{shot_attempts_full}} s
