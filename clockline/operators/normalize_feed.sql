SELECT game_id, Season, action_number, period, clock, team_id, team_tricode, person_id, is_field_goal,
       action_type, shot_result, score_home, score_away, location, description, shot_distance
FROM {{normalize_feed_full}} n
