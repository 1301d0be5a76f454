-- Raw fields renamed and coerced; scores read leniently (decimal text only, blank and junk give null).
SELECT game_id, CAST(playoff_year AS BIGINT) AS Season, CAST(actionNumber AS BIGINT) AS action_number,
       CAST(period AS BIGINT) AS period, clock, CAST(teamId AS BIGINT) AS team_id,
       teamTricode AS team_tricode, CAST(personId AS BIGINT) AS person_id,
       CAST(coalesce(isFieldGoal, 0) AS BIGINT) AS is_field_goal, actionType AS action_type,
       shotResult AS shot_result,
       CASE WHEN regexp_matches(regexp_replace(scoreHome, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(regexp_replace(scoreHome, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score_home,
       CASE WHEN regexp_matches(regexp_replace(scoreAway, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(regexp_replace(scoreAway, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score_away,
       location, description, CAST(shotDistance AS DOUBLE) AS shot_distance
FROM {{:feed}} f
