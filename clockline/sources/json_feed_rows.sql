-- Accepted feed lines in the raw-feed columns, ready for cleaning.
SELECT game_id, playoff_year, actionNumber, period, clock, teamId, teamTricode, personId, isFieldGoal,
       actionType, shotResult, scoreHome, scoreAway, location, description, shotDistance
FROM {{scan_raw_feed}} s
