SELECT r.Season, r.game_id, r.raw_rows, s.stored_rows, r.raw_rows - s.stored_rows AS difference
FROM (SELECT playoff_year AS Season, game_id, CAST(count(*) AS BIGINT) AS raw_rows FROM raw_actions GROUP BY 1, 2) r
JOIN (SELECT Season, game_id, CAST(count(*) AS BIGINT) AS stored_rows FROM {{unified_event_store}} u GROUP BY 1, 2) s
  ON r.Season = s.Season AND r.game_id = s.game_id
