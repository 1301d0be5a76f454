-- Null and blank counts of every raw-feed column.
SELECT 'game_id' AS column_name, CAST(count(*) FILTER (WHERE game_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(game_id, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'playoff_year' AS column_name, CAST(count(*) FILTER (WHERE playoff_year IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'actionNumber' AS column_name, CAST(count(*) FILTER (WHERE actionNumber IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'period' AS column_name, CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'clock' AS column_name, CAST(count(*) FILTER (WHERE clock IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(clock, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'teamId' AS column_name, CAST(count(*) FILTER (WHERE teamId IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'teamTricode' AS column_name, CAST(count(*) FILTER (WHERE teamTricode IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(teamTricode, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'personId' AS column_name, CAST(count(*) FILTER (WHERE personId IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'isFieldGoal' AS column_name, CAST(count(*) FILTER (WHERE isFieldGoal IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'actionType' AS column_name, CAST(count(*) FILTER (WHERE actionType IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(actionType, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'subType' AS column_name, CAST(count(*) FILTER (WHERE subType IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(subType, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'shotResult' AS column_name, CAST(count(*) FILTER (WHERE shotResult IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(shotResult, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'scoreHome' AS column_name, CAST(count(*) FILTER (WHERE scoreHome IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(scoreHome, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'scoreAway' AS column_name, CAST(count(*) FILTER (WHERE scoreAway IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(scoreAway, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'location' AS column_name, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(location, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'description' AS column_name, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(description, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'playerName' AS column_name, CAST(count(*) FILTER (WHERE playerName IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE regexp_matches(playerName, '^[ \t]*$')) AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'shotDistance' AS column_name, CAST(count(*) FILTER (WHERE shotDistance IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'xLegacy' AS column_name, CAST(count(*) FILTER (WHERE xLegacy IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'yLegacy' AS column_name, CAST(count(*) FILTER (WHERE yLegacy IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
UNION ALL
SELECT 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows FROM raw_actions
