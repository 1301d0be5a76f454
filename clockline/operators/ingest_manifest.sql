-- Raw rows received per game.
SELECT CAST(playoff_year AS BIGINT) AS playoff_year, game_id AS gameId, CAST(count(*) AS BIGINT) AS rowCount
FROM raw_actions GROUP BY 1, 2
