"""Possessions: who had the ball, rebuilt from the actions that only the side with the ball can take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Actions that show which side has the ball.
BALL_ACTIONS = ("Made Shot", "Missed Shot", "Free Throw", "Turnover")


def ball_actions(events: DataFrame) -> DataFrame:
    """Actions of a known side with the ball, at a known place in their period."""
    return events.where(
        F.col("action_type").isin(*BALL_ACTIONS) & F.col("location").isin("h", "v") & F.col("period").isNotNull() & F.col("action_number").isNotNull()
    )


def possession_log(events: DataFrame) -> DataFrame:
    """One row per possession: the longest unbroken runs of ball actions of one side within a (game_id, period).

    Actions are in order of action_number, then location. Repeated rows are
    combined before the shuffle and change nothing; a period has a few dozen
    ball actions, so the windows stay small.
    """
    turns = ball_actions(events).groupBy("game_id", "period", "action_number", "location").agg(
        F.max("seconds_remaining").alias("most"), F.min("seconds_remaining").alias("least")
    )
    order = Window.partitionBy("game_id", "period").orderBy("action_number", "location")
    changed = F.coalesce(F.lag("location").over(order) != F.col("location"), F.lit(True))
    numbered = turns.withColumn("changed", changed.cast("long")).withColumn("possession_no", F.sum("changed").over(order))
    return numbered.groupBy("game_id", "period", "possession_no", "location").agg(
        F.min("action_number").alias("first_action"), F.max("action_number").alias("last_action"),
        F.max("most").alias("seconds_from"), F.min("least").alias("seconds_to"),
    )


def hold_or_shoot(events: DataFrame, from_seconds: float = 38, early_seconds: float = 28) -> DataFrame:
    """Sides that used the ball early against sides that held it as a period ran out.

    The decision of a period is its first ball action with at most
    `from_seconds` left; it is 'early' with `early_seconds` left or more, else
    'held'. Per choice: periods, mean and population deviation of the side's
    net points from before the decision to the period end, and how many more
    turns with the ball the side had on average. Turnovers and the decision's
    own points count. Periods with an unknown score are left out.
    """
    keys = ["game_id", "period"]
    late = ball_actions(events).where(F.col("seconds_remaining").between(0, from_seconds))
    decisions = late.groupBy(*keys).agg(F.min(F.struct("action_number", "location", (-F.col("seconds_remaining")).alias("gone"))).alias("d"))
    decisions = decisions.select(*keys, F.col("d.action_number").alias("number"), F.col("d.location").alias("side"), (-F.col("d.gone")).alias("left"))
    log = possession_log(events)
    own = (F.col("location") == F.col("side")) & F.col("number").between(F.col("first_action"), F.col("last_action"))
    turns = log.join(decisions, keys).groupBy(*keys).agg(F.max("possession_no").alias("last_turn"), F.max(F.when(own, F.col("possession_no"))).alias("turn"))
    last = F.max(F.struct("action_number", "score_home_ff", "score_away_ff"))
    before = events.join(decisions, keys).where("action_number < number").groupBy(*keys).agg(last.alias("before"))
    ends = events.where("game_id is not null and period is not null").groupBy(*keys).agg(last.alias("end"))
    gained = [F.col(f"end.score_{side}_ff") - F.col(f"before.score_{side}_ff") for side in ("home", "away")]
    net = F.when(F.col("side") == "h", gained[0] - gained[1]).otherwise(gained[1] - gained[0])
    periods = decisions.join(turns, keys).join(before, keys).join(ends, keys).withColumn("net", net).where("net is not null")
    # Sides alternate, so every second possession is the side's own.
    later = F.floor((F.col("last_turn") - F.col("turn")) / 2)
    choice = F.when(F.col("left") >= early_seconds, "early").otherwise("held")
    return periods.groupBy(choice.alias("choice")).agg(
        F.count("*").alias("periods"), F.avg("net").alias("mean_net_points"), F.stddev_pop("net").alias("std_net_points"), F.avg(later).alias("mean_later_turns")
    )
