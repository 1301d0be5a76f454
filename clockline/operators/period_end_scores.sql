-- Filled score on the last action of every game period (greatest action number,
-- then filled home and away score, nulls lowest).
SELECT game_id, period, score_home_ff AS end_home, score_away_ff AS end_away
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY game_id, period
      ORDER BY action_number DESC NULLS LAST, score_home_ff DESC NULLS LAST,
               score_away_ff DESC NULLS LAST) AS rn
  FROM {{keyed_periods}} k
) r
WHERE rn = 1
