-- Seconds left in the period: after trimming spaces and tabs, 'PT', optional minutes and 'M',
-- then digits or dots and 'S'; anything else (or a seconds part that is not one number) is null.
SELECT game_id, actionNumber, clock,
       CASE WHEN regexp_matches(t, '^PT([0-9]+M)?[0-9.]+S')
            THEN coalesce(TRY_CAST(regexp_extract(t, '^PT(([0-9]+)M)?([0-9.]+)S', 2) AS DOUBLE), 0) * 60
                 + TRY_CAST(regexp_extract(t, '^PT(([0-9]+)M)?([0-9.]+)S', 3) AS DOUBLE) END AS seconds_remaining
FROM (SELECT *, regexp_replace(clock, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM raw_actions) r
