-- Runs of ball actions of one side: an action's place in its period less its place among those of its side is constant within a run.
SELECT game_id, period, row_number() OVER (PARTITION BY game_id, period ORDER BY min(place)) AS possession_no, location,
       min(action_number) AS first_action, max(action_number) AS last_action,
       max(seconds_remaining) AS seconds_from, min(seconds_remaining) AS seconds_to
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY game_id, period ORDER BY action_number, location) AS place,
         dense_rank() OVER (PARTITION BY game_id, period ORDER BY action_number, location)
           - dense_rank() OVER (PARTITION BY game_id, period, location ORDER BY action_number) AS run
  FROM {{:store}} u
  WHERE action_type IN ('Made Shot', 'Missed Shot', 'Free Throw', 'Turnover') AND location IN ('h', 'v')
    AND period IS NOT NULL AND action_number IS NOT NULL
) t
GROUP BY game_id, period, location, run
