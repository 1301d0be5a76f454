-- Distinct playoff games of the configured years, ids as whole numbers padded to ten digits.
SELECT DISTINCT CAST(playoff_year AS BIGINT) AS playoff_year, printf('%010d', TRY_CAST(GAME_ID AS BIGINT)) AS game_id
FROM game_listing
WHERE season_type = 'Playoffs' AND playoff_year BETWEEN :first_year AND :last_year
  AND GAME_ID IS NOT NULL AND regexp_matches(GAME_ID, '^[0-9]+$') AND TRY_CAST(GAME_ID AS BIGINT) IS NOT NULL
