SELECT CAST(y AS BIGINT) AS playoff_year FROM range(:first_year, :last_year + 1) t(y)
WHERE y NOT IN (SELECT playoff_year FROM {{game_catalog}} c)
