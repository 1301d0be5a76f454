-- Every analysed row with its period's final score.
SELECT k.game_id, k.Season, k.period, k.action_number, k.action_type, k.score_home_ff,
       k.score_away_ff, e.end_home, e.end_away
FROM {{keyed_periods}} k
JOIN {{period_end_scores}} e ON k.game_id = e.game_id AND k.period = e.period
