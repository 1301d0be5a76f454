SELECT Season, CAST(count(DISTINCT game_id) AS BIGINT) AS n_games, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE is_field_goal = 1) AS BIGINT) AS n_field_goals
FROM {{unified_event_store}} u GROUP BY Season
