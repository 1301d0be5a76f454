-- Action keys carrying two or more rows that differ outside received_at.
SELECT game_id, period, actionNumber, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT DISTINCT game_id, playoff_year, actionNumber, period, clock, teamId, teamTricode, personId, isFieldGoal, actionType, subType, shotResult, scoreHome, scoreAway, location, description, playerName, shotDistance, xLegacy, yLegacy FROM raw_actions
      WHERE game_id IS NOT NULL AND period IS NOT NULL AND actionNumber IS NOT NULL) d
GROUP BY game_id, period, actionNumber
HAVING count(*) >= 2
