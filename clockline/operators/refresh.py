"""Fresh feed rows against stored games, action by action: what they would change, and how they complete a game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.operators.cleaning import forward_fill_scores

GAME = ["Season", "game_id"]
ACTION = [*GAME, "period", "action_number"]


def refresh_preview(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Actions of games on both sides whose sets of distinct rows differ: (Season, game_id, period, action_number, change).

    `feed` holds normalized rows; `stored` is compared over the same columns.
    change is 'added' if only the feed has the action, 'removed' if only the
    store has it, else 'changed'. Nulls equal nulls, also in the keys, and
    repeated rows count once. Both steps are plain aggregates, so copies and
    large games are combined before the shuffle.
    """
    columns = feed.columns
    sides = feed.withColumn("fed", F.lit(True)).union(stored.select(*columns).withColumn("fed", F.lit(False)))
    kept = sides.groupBy(*GAME).agg(F.bool_or("fed").alias("any"), F.bool_and("fed").alias("all")).where("any and not all")
    rows = sides.join(kept.select(*GAME), GAME, "left_semi").groupBy(*columns).agg(F.bool_or("fed").alias("fed"), F.bool_or(~F.col("fed")).alias("kept"))
    actions = rows.groupBy(*ACTION).agg(F.bool_or("fed").alias("fed"), F.bool_or("kept").alias("kept"), F.bool_and(F.col("fed") & F.col("kept")).alias("equal"))
    change = F.when(~F.col("kept"), "added").when(~F.col("fed"), "removed").otherwise("changed")
    return actions.where("not equal").select(*ACTION, change.alias("change"))


def merged_games(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """All rows of the games that are stored and in the cleaned feed: the feed's rows, and stored actions that it lacks.

    The filled scores of these games are worked out anew; all else stays as it
    was in the feed or the store. Repeated rows are kept. Merging the same feed
    again gives the same rows.
    """
    columns = stored.columns
    both = feed.select(*GAME).distinct().join(stored.select(*GAME).distinct(), GAME, "left_semi")
    fed = feed.select(*columns).join(both, GAME, "left_semi")
    had = fed.select(*(F.col(c).alias(f"fed_{c}") for c in ACTION)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"fed_{c}")) for c in ACTION]
    kept = stored.join(both, GAME, "left_semi").join(had, same, "left_anti")
    return forward_fill_scores(fed.union(kept)).select(*columns)
