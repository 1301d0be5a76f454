SELECT c.playoff_year, c.game_id,
       CASE WHEN k.game_id IS NOT NULL THEN 'stored' WHEN coalesce(f.n, 0) > 0 THEN 'fetchable' ELSE 'no_feed' END AS status,
       CAST(coalesce(f.n, 0) AS BIGINT) AS feed_rows
FROM {{game_catalog}} c
LEFT JOIN {{stored_keys}} k ON k.Season = c.playoff_year AND k.game_id = c.game_id
LEFT JOIN (SELECT playoff_year, game_id, count(*) AS n FROM raw_actions GROUP BY 1, 2) f
  ON f.playoff_year = c.playoff_year AND f.game_id = c.game_id
