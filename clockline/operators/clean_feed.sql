SELECT * FROM {{clean_feed_full}} c
