-- Raw rows received more than six hours after their game's first row.
SELECT game_id, actionNumber, received_at, delay_seconds FROM (
  SELECT game_id, actionNumber, received_at,
         (epoch_us(received_at) - epoch_us(min(received_at) OVER (PARTITION BY game_id))) / 1e6 AS delay_seconds
  FROM raw_actions
) d WHERE delay_seconds > 6 * 3600
