-- Current store rows unchanged, plus older rows conformed to the event table.
SELECT game_id, Season, action_number, period, clock, team_id, team_tricode, person_id,
       is_field_goal, action_type, shot_result, score_home, score_away, location, description,
       shot_distance, seconds_remaining, score_home_ff, score_away_ff
FROM stored_events
UNION ALL
SELECT Game_ID AS game_id, Season, action_number, period, clock, team_id, team_tricode, person_id,
       is_field_goal, action_type, shot_result, CAST(score_home AS DOUBLE), CAST(score_away AS DOUBLE),
       location, description, CAST(NULL AS DOUBLE) AS shot_distance, seconds_remaining,
       CAST(score_home_ff AS DOUBLE), CAST(score_away_ff AS DOUBLE)
FROM legacy_events
