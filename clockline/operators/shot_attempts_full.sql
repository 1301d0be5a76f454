-- Field-goal attempts with a side, a clock, a known score and a known period end (all columns).
SELECT k.*, e.end_home, e.end_away
FROM {{keyed_periods}} k
JOIN {{period_end_scores}} e ON k.game_id = e.game_id AND k.period = e.period
WHERE k.is_field_goal = 1 AND k.action_type IN ('Made Shot', 'Missed Shot')
  AND k.location IN ('h', 'v') AND k.seconds_remaining IS NOT NULL
  AND k.score_home_ff IS NOT NULL AND k.score_away_ff IS NOT NULL
  AND e.end_home IS NOT NULL AND e.end_away IS NOT NULL
