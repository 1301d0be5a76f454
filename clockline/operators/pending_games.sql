SELECT c.playoff_year, c.game_id FROM {{game_catalog}} c
WHERE NOT EXISTS (SELECT 1 FROM {{stored_keys}} k WHERE k.Season = c.playoff_year AND k.game_id = c.game_id)
