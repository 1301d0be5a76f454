SELECT p.playoff_year, p.game_id FROM {{pending_games}} p
WHERE EXISTS (SELECT 1 FROM raw_actions r WHERE r.game_id = p.game_id AND r.playoff_year = p.playoff_year)
