-- Stored (Season, game id) keys of both store tables.
SELECT DISTINCT Season, game_id FROM stored_events
UNION
SELECT DISTINCT Season, Game_ID FROM legacy_events
