-- Distinct raw rows.
SELECT DISTINCT game_id, playoff_year, actionNumber, period, clock, teamId, teamTricode, personId,
       isFieldGoal, actionType, shotResult, scoreHome, scoreAway, location, description, shotDistance,
       subType, playerName, xLegacy, yLegacy, received_at
FROM raw_actions
