-- Rows that only one side has, as set differences per action; an action absent from a side has no row there at all.
WITH fed AS (SELECT DISTINCT * FROM {{normalize_feed_full}} f),
     kept AS (SELECT DISTINCT game_id, Season, action_number, period, clock, team_id, team_tricode, person_id, is_field_goal, action_type,
                     shot_result, score_home, score_away, location, description, shot_distance FROM {{unified_event_store}} u),
     games AS (SELECT DISTINCT Season, game_id FROM fed INTERSECT SELECT DISTINCT Season, game_id FROM kept),
     differing AS (SELECT DISTINCT Season, game_id, period, action_number FROM
                     ((SELECT * FROM fed EXCEPT SELECT * FROM kept) UNION ALL (SELECT * FROM kept EXCEPT SELECT * FROM fed)) d)
SELECT d.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM kept k WHERE k.Season = d.Season AND k.game_id = d.game_id AND k.period IS NOT DISTINCT FROM d.period AND k.action_number IS NOT DISTINCT FROM d.action_number) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM fed k WHERE k.Season = d.Season AND k.game_id = d.game_id AND k.period IS NOT DISTINCT FROM d.period AND k.action_number IS NOT DISTINCT FROM d.action_number) THEN 'removed'
            ELSE 'changed' END AS change
FROM differing d JOIN games g ON g.Season = d.Season AND g.game_id = d.game_id
