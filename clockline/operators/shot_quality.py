"""How likely each field-goal attempt was to go in, learned from other games only.

The model is a tree of shares made: all attempts, those from the same distance,
and those from there at the same stage of the period. Each share leans on the
one above it as long as it has few attempts. For every game the game's own
attempts are taken out of all counts, so no game is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAME = ["Season", "game_id"]
#: Attempts that a share needs to weigh as much as the share above it.
WEIGHT = 50.0
#: Feet from which all distances count as one, and seconds left under which a shot is rushed.
FAR, RUSHED = 36, 3
UNKNOWN = -1


def _band() -> Column:
    """Whole feet; one band for all heaves and one for unknown distances."""
    feet = F.nanvl("shot_distance", F.lit(None).cast("double"))
    return F.when(feet.isNull(), UNKNOWN).otherwise(F.floor(F.greatest(F.lit(0.0), F.least(feet, F.lit(float(FAR)))))).cast("int")


def _stage() -> Column:
    """Rushed, the rest of the last minute, earlier, or unknown."""
    left = F.col("seconds_remaining")
    return F.when(left < RUSHED, 0).when(left < 60, 1).when(left.isNotNull(), 2).otherwise(UNKNOWN)


def shot_attempt_rows(events: DataFrame) -> DataFrame:
    """All field-goal attempts of a store, overtime and repeats included, with `made`."""
    shots = events.where((F.col("is_field_goal") == 1) & F.col("action_type").isin("Made Shot", "Missed Shot"))
    return shots.withColumn("made", F.col("action_type") == "Made Shot")


def shot_quality(events: DataFrame) -> DataFrame:
    """Per attempt: game_id, Season, period, action_number, shot_distance, seconds_remaining, made, make_probability.

    make_probability is strictly between 0 and 1, and null if no other game has
    attempts. Neither an attempt's own outcome nor any other of its game
    changes it. Counts per game and kind of shot are combined before the
    shuffle; the totals have at most a few hundred rows.
    """
    shots = shot_attempt_rows(events).withColumns({"band": _band(), "stage": _stage()})
    counts = [F.sum("n").alias("n"), F.sum("hits").alias("hits")]
    own = shots.groupBy(*GAME, "band", "stage").agg(F.count("*").alias("n"), F.count_if("made").alias("hits"))
    others, share = own, None
    for level, keys in enumerate(([], ["band"], ["band", "stage"])):
        in_game, in_all = (own.groupBy(*k).agg(*counts) for k in ([*GAME, *keys], keys))
        in_game = in_game.select(*GAME, *keys, F.col("n").alias("game_n"), F.col("hits").alias("game_hits"))
        in_all = in_all.select(*keys, F.col("n").alias("all_n"), F.col("hits").alias("all_hits"))
        others = others.join(in_game, [*GAME, *keys])
        others = others.join(F.broadcast(in_all), keys) if keys else others.crossJoin(F.broadcast(in_all))
        n, hits = F.col("all_n") - F.col("game_n"), F.col("all_hits") - F.col("game_hits")
        if share is None:
            value = F.when(n > 0, (hits + 1) / (n + 2))
        else:
            value = (hits + WEIGHT * F.col(share)) / (n + WEIGHT)
        share = f"share{level}"
        others = others.withColumn(share, value).drop("game_n", "game_hits", "all_n", "all_hits")
    found = others.select(*GAME, "band", "stage", F.col(share).alias("make_probability"))
    return shots.join(found, [*GAME, "band", "stage"]).select(
        "game_id", "Season", "period", "action_number", "shot_distance", "seconds_remaining", "made", "make_probability"
    )
