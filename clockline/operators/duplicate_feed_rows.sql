-- Groups of identical raw rows delivered twice or more.
SELECT game_id, actionNumber, period, received_at, copies FROM (
  SELECT game_id, actionNumber, period, received_at, CAST(count(*) AS BIGINT) AS copies
  FROM raw_actions
  GROUP BY game_id, playoff_year, actionNumber, period, clock, teamId, teamTricode, personId, isFieldGoal, actionType, subType, shotResult, scoreHome, scoreAway, location, description, playerName, shotDistance, xLegacy, yLegacy, received_at
) g WHERE copies >= 2
