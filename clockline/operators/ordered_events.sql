-- Each game's cleaned actions numbered in play order, nulls last, text in byte order.
SELECT game_id, period, action_number, score_home, score_away, clock, action_type, description,
       CAST(row_number() OVER (PARTITION BY game_id
            ORDER BY period ASC NULLS LAST, action_number ASC NULLS LAST, score_home ASC NULLS LAST,
                     score_away ASC NULLS LAST, clock ASC NULLS LAST, action_type ASC NULLS LAST,
                     description ASC NULLS LAST) AS BIGINT) AS seq
FROM {{clean_feed_full}} c
