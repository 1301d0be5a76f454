-- Raw rows with no action number, no period or an unusable clock, with the first rule broken.
SELECT game_id, actionNumber, period, clock, received_at,
       CASE WHEN actionNumber IS NULL THEN 'null_action_number'
            WHEN period IS NULL THEN 'null_period'
            ELSE 'bad_clock' END AS reason
FROM (SELECT *, regexp_replace(clock, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM raw_actions) r
WHERE actionNumber IS NULL OR period IS NULL
   OR NOT coalesce(regexp_matches(t, '^PT([0-9]+M)?[0-9.]+S'), false)
   OR TRY_CAST(regexp_extract(t, '^PT(([0-9]+)M)?([0-9.]+)S', 3) AS DOUBLE) IS NULL
