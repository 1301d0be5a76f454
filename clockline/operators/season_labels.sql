SELECT playoff_year, game_id, printf('%d-%02d', playoff_year - 1, playoff_year % 100) AS season
FROM {{game_catalog}} c
