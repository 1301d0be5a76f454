SELECT game_id, period, action_number, score_home, score_away, score_home_ff, score_away_ff
FROM {{clean_feed_full}} c
