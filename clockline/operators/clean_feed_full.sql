-- The event table from the raw feed: normalized fields, clock seconds, scores filled per game period.
SELECT game_id, Season, action_number, period, clock, team_id, team_tricode, person_id, is_field_goal,
       action_type, shot_result, score_home, score_away, location, description, shot_distance,
       CASE WHEN regexp_matches(t, '^PT([0-9]+M)?[0-9.]+S')
            THEN coalesce(TRY_CAST(regexp_extract(t, '^PT(([0-9]+)M)?([0-9.]+)S', 2) AS DOUBLE), 0) * 60
                 + TRY_CAST(regexp_extract(t, '^PT(([0-9]+)M)?([0-9.]+)S', 3) AS DOUBLE) END AS seconds_remaining,
       CASE WHEN period IS NOT NULL THEN last_value(score_home IGNORE NULLS) OVER w END AS score_home_ff,
       CASE WHEN period IS NOT NULL THEN last_value(score_away IGNORE NULLS) OVER w END AS score_away_ff
FROM (SELECT *, regexp_replace(clock, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM {{normalize_feed_full}} n) c
WINDOW w AS (PARTITION BY game_id, period
             ORDER BY action_number ASC NULLS LAST, score_home ASC NULLS LAST, score_away ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
