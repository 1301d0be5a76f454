"""Shots early enough for a second possession, compared with late shots in like situations of the same game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.schemas import LATE_BUCKET, WINDOW_BUCKET

SITUATION = ["game_id", "location", "period", "margin_at_fga", "shot_distance"]


def matched_shot_comparison(shots: DataFrame, margin_gap: float = 5, distance_gap: float = 5) -> DataFrame:
    """One row over labelled shots: n_window, n_matched, mean_window, mean_late, mean_diff.

    A window shot's matches are all patient late shots of the same game and
    side in another period, with a margin at most `margin_gap` points and a
    distance at most `distance_gap` feet away; an unknown distance matches only
    an unknown one. Every matched window shot weighs the same, however many
    matches it has. The means are null if nothing matches.

    Shots of one situation are added up first, so what meets in the join is
    bounded by the different scores and distances of a game, not by its rows.
    """
    swing = "net_pts_rest_of_quarter"

    def situations(bucket: str, prefix: str) -> DataFrame:
        own = shots.where(F.col("shot_bucket") == bucket).groupBy(*SITUATION)
        return own.agg(F.count("*").alias(f"{prefix}_n"), F.sum(swing).alias(f"{prefix}_swing"))

    window, late = situations(WINDOW_BUCKET, "window").alias("w"), situations(LATE_BUCKET, "late").alias("l")
    alike = F.expr(
        "w.game_id = l.game_id AND w.location = l.location AND w.period != l.period"
        f" AND abs(w.margin_at_fga - l.margin_at_fga) <= {float(margin_gap)!r}"
        f" AND (abs(w.shot_distance - l.shot_distance) <= {float(distance_gap)!r} OR (w.shot_distance IS NULL AND l.shot_distance IS NULL))"
    )
    matched = window.join(late, alike, "left").groupBy(*(f"w.{c}" for c in SITUATION), "window_n", "window_swing")
    matched = matched.agg((F.sum("late_swing") / F.sum("late_n")).alias("late_mean"))
    found = F.col("late_mean").isNotNull()
    n = F.sum(F.when(found, F.col("window_n")))
    return matched.agg(
        F.coalesce(F.sum("window_n"), F.lit(0)).alias("n_window"),
        F.coalesce(n, F.lit(0)).alias("n_matched"),
        (F.sum(F.when(found, F.col("window_swing"))) / n).alias("mean_window"),
        (F.sum(F.col("late_mean") * F.col("window_n")) / n).alias("mean_late"),
    ).withColumn("mean_diff", F.col("mean_window") - F.col("mean_late"))
