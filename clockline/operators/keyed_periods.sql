-- Analysed rows: periods up to :max_period with a known game and period.
SELECT * FROM {{:store}} u
WHERE period <= :max_period AND game_id IS NOT NULL AND period IS NOT NULL
