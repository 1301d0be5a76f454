-- Listing rows with their first anomaly; of k identical rows, k-1 count as repeated.
SELECT playoff_year, GAME_ID, season_type, TEAM_ID, anomaly FROM (
  SELECT *, CASE WHEN GAME_ID IS NULL THEN 'null_id'
                 WHEN season_type IS DISTINCT FROM 'Playoffs' THEN 'not_playoffs'
                 WHEN length(GAME_ID) < 10 THEN 'unpadded'
                 WHEN rn > 1 THEN 'repeated' END AS anomaly
  FROM (SELECT *, row_number() OVER (PARTITION BY playoff_year, season_type, GAME_ID, GAME_DATE, TEAM_ID,
                                      TEAM_ABBREVIATION, MATCHUP) AS rn FROM game_listing) n
) a WHERE anomaly IS NOT NULL
