-- Feed lines parsed by the raw schema: complete JSON objects with a game id and playoff year.
-- Numbers may arrive as JSON numbers or as strings holding an integer (here only as plain digits, not as 7.0).
SELECT * FROM (
SELECT source_file,
       line_no,
       json_extract_string(line, '$.gameId') AS game_id,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.playoffYear'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.playoffYear'), '^\s+|\s+$', '', 'g') AS BIGINT) END AS playoff_year,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.actionNumber'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.actionNumber'), '^\s+|\s+$', '', 'g') AS BIGINT) END AS actionNumber,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.period'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.period'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS period,
       json_extract_string(line, '$.clock') AS clock,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.teamId'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.teamId'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS teamId,
       json_extract_string(line, '$.teamTricode') AS teamTricode,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.personId'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.personId'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS personId,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.isFieldGoal'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.isFieldGoal'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS isFieldGoal,
       json_extract_string(line, '$.actionType') AS actionType,
       json_extract_string(line, '$.shotResult') AS shotResult,
       json_extract_string(line, '$.scoreHome') AS scoreHome,
       json_extract_string(line, '$.scoreAway') AS scoreAway,
       json_extract_string(line, '$.location') AS location,
       json_extract_string(line, '$.description') AS description,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(line, '$.shotDistance'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.shotDistance'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS shotDistance
FROM feed_lines
WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'
) p
WHERE game_id IS NOT NULL AND playoff_year IS NOT NULL
