-- The store after an incremental run: store rows plus the cleaned feed of every written game.
SELECT * FROM {{unified_event_store}} u
UNION ALL
SELECT c.* FROM {{clean_feed}} c
WHERE EXISTS (SELECT 1 FROM {{fetchable_games}} f WHERE f.playoff_year = c.Season AND f.game_id = c.game_id)
