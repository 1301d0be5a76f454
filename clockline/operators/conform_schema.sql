-- Older store rows in the current event-table schema.
SELECT Game_ID AS game_id, Season, action_number, period, clock, team_id, team_tricode, person_id,
       is_field_goal, action_type, shot_result, CAST(score_home AS DOUBLE) AS score_home,
       CAST(score_away AS DOUBLE) AS score_away, location, description,
       CAST(NULL AS DOUBLE) AS shot_distance, seconds_remaining,
       CAST(score_home_ff AS DOUBLE) AS score_home_ff, CAST(score_away_ff AS DOUBLE) AS score_away_ff
FROM legacy_events
