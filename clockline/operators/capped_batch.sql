SELECT playoff_year, game_id FROM {{fetchable_games}} f
ORDER BY playoff_year DESC, game_id ASC LIMIT 12
