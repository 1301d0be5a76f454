"""Further analyses of the labelled shots: sensitivity, distributions and tests.

Each is one distributed aggregation over the shots. Where a result needs a
small amount of algebra (a 4x4 least-squares solve, bootstrap weights), it runs
inside a task over already-aggregated rows, never on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockline.operators.outcomes import (
    bucket_expr,
    keyed_periods,
    labelled_shots,
    margin_swing,
    shot_predicate,
    store_shot_attempts,
)
from clockline.operators.ordering import ordered_small
from clockline.params import DEFAULT_PARAMS, LateClockParams
from clockline.schemas import LATE_BUCKET, WINDOW_BUCKET
from clockline.operators.summaries import APPROX_ACCURACY, SWING

# Threshold grid of the sensitivity sweep.
SWEEP_WINDOW_LOW = (24, 26, 28, 30)
SWEEP_WINDOW_HIGH = (34, 36, 38, 40)
SWEEP_MIN_LATE = (2, 3, 4)


def threshold_sweep(
    events: DataFrame,
    window_lows=SWEEP_WINDOW_LOW,
    window_highs=SWEEP_WINDOW_HIGH,
    min_lates=SWEEP_MIN_LATE,
    heave_ft: float = DEFAULT_PARAMS.heave_ft,
) -> DataFrame:
    """Bucket statistics for every combination of clock thresholds.

    The store is read and joined to period ends once. Shots are first counted
    by clock, swing and whether they are heaves; only these few groups are then
    labelled under every grid point, weighted by their counts.
    """
    params = DEFAULT_PARAMS
    upper = max([*window_highs, *window_lows, *min_lates])
    narrowing = F.expr(f"seconds_remaining >= 0 AND seconds_remaining <= {float(upper)!r}")
    shots = margin_swing(store_shot_attempts(events, params, narrowing))
    grid = F.array(
        *[
            F.struct(
                F.lit(lo).cast("long").alias("window_low"),
                F.lit(hi).cast("long").alias("window_high"),
                F.lit(ml).cast("long").alias("min_late"),
            )
            for lo in window_lows
            for hi in window_highs
            for ml in min_lates
        ]
    )
    # A heave keeps a distance beyond the limit; every other shot has none.
    heave = F.when(F.col("shot_distance") > heave_ft, F.lit(heave_ft + 1.0)).alias("shot_distance")
    counted = shots.groupBy("seconds_remaining", heave, SWING).agg(F.count(F.lit(1)).alias("n"))
    per_point = counted.select("seconds_remaining", "shot_distance", SWING, "n", F.explode(grid).alias("g"))
    labelled = per_point.select(
        "g.window_low",
        "g.window_high",
        "g.min_late",
        SWING,
        "n",
        bucket_expr("g.window_low", "g.window_high", "g.min_late", heave_ft).alias("shot_bucket"),
    ).where(F.col("shot_bucket").isNotNull())
    n, x = F.col("n"), F.col(SWING)
    mean = F.sum(n * x) / F.sum(n)
    return (
        labelled.groupBy("window_low", "window_high", "min_late", "shot_bucket")
        .agg(
            F.sum(n).alias("fga_count"),
            mean.alias("mean_net_margin_delta"),
            F.sqrt(F.greatest(F.sum(n * x * x) / F.sum(n) - mean * mean, F.lit(0.0))).alias("std_net_margin_delta"),
        )
    ).transform(lambda d: ordered_small(d, "window_low", "window_high", "min_late", "shot_bucket"))


def heave_counts(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Per season, last-seconds shots (0 <= s < min_late): heaves, kept shots and unknown distances."""
    s, d = F.col("seconds_remaining"), F.col("shot_distance")
    shots = store_shot_attempts(events, params, (s >= 0) & (s < params.min_late))
    return (
        shots.groupBy("Season")
        .agg(
            F.count_if(d > params.heave_ft).alias("n_heaves"),
            F.count_if(d.isNull() | (d <= params.heave_ft)).alias("n_kept"),
            F.count_if(d.isNull()).alias("n_null_distance"),
        )
    ).transform(lambda d: ordered_small(d, "Season"))


def shot_clock_histogram(labelled: DataFrame) -> DataFrame:
    """Shots and mean swing by whole second left (27.9 counts as 27)."""
    return (
        labelled.groupBy(F.floor("seconds_remaining").cast("long").alias("second"))
        .agg(F.count(F.lit(1)).alias("shots"), F.avg(SWING).alias("mean_net_margin_delta"))
    ).transform(lambda d: ordered_small(d, "second"))


def swing_distribution(labelled: DataFrame) -> DataFrame:
    """How many shots of each bucket ended with each swing value, and their share of the bucket."""
    counts = labelled.groupBy("shot_bucket", SWING).agg(F.count(F.lit(1)).alias("shots"))
    # The window runs over the aggregated (bucket, value) rows, a handful per bucket.
    bucket = Window.partitionBy("shot_bucket")
    shares = counts.withColumn("share", F.col("shots") / F.sum("shots").over(bucket))
    return ordered_small(shares, "shot_bucket", SWING)


def bucket_mean_difference(labelled: DataFrame) -> DataFrame:
    """Window minus late mean swing with Welch's t statistic and degrees of freedom."""
    x = F.col(SWING)
    is_w = F.col("shot_bucket") == WINDOW_BUCKET
    is_l = F.col("shot_bucket") == LATE_BUCKET
    stats = labelled.agg(
        F.count_if(is_w).alias("n_window"),
        F.count_if(is_l).alias("n_late"),
        F.avg(F.when(is_w, x)).alias("mean_w"),
        F.avg(F.when(is_l, x)).alias("mean_l"),
        F.var_samp(F.when(is_w, x)).alias("var_w"),
        F.var_samp(F.when(is_l, x)).alias("var_l"),
    )
    a = F.col("var_w") / F.col("n_window")
    b = F.col("var_l") / F.col("n_late")
    enough = (F.col("n_window") >= 2) & (F.col("n_late") >= 2)
    df_den = a * a / (F.col("n_window") - 1) + b * b / (F.col("n_late") - 1)
    diff = F.col("mean_w") - F.col("mean_l")
    return stats.select(
        "n_window",
        "n_late",
        diff.alias("mean_diff"),
        F.when(enough & ((a + b) > 0), diff / F.sqrt(a + b)).alias("t_stat"),
        F.when(enough & (df_den > 0), (a + b) * (a + b) / df_den).alias("welch_df"),
    )


QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def approx_swing_quantiles(labelled: DataFrame) -> DataFrame:
    """Approximate deciles and quartiles of the swing per bucket (mergeable sketches)."""
    q = F.percentile_approx(SWING, list(QUANTILES.values()), APPROX_ACCURACY)
    return (
        labelled.groupBy("shot_bucket")
        .agg(q.alias("q"))
        .select("shot_bucket", *[F.col("q")[i].cast("double").alias(k) for i, k in enumerate(QUANTILES)])
    ).transform(lambda d: ordered_small(d, "shot_bucket"))


def approx_distinct_games(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct games per season from HyperLogLog++ sketches."""
    return (
        events.groupBy("Season")
        .agg(F.round(F.approx_count_distinct("game_id", relative_error)).cast("long").alias("approx_games"))
    ).transform(lambda d: ordered_small(d, "Season"))


def second_shot_rate(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Per season: how often a 2-for-1 window shot is followed by another attempt of the same side.

    The point of shooting early is to get the ball back for a last shot. For
    each window shot, the side got a second shot when it has a later
    field-goal attempt (greater action number) in the same game period. The
    last attempt of every (game, period, side) is a partial aggregate joined
    back on equal keys, so no pairs of shots are formed. Output: window shots,
    those with a second shot, their share, and the mean swing with and
    without one.
    """
    attempts = keyed_periods(events, params).where(shot_predicate())
    last_own = attempts.groupBy("game_id", "period", "location").agg(F.max("action_number").alias("_last_own"))
    window = labelled_shots(events, params).where(F.col("shot_bucket") == WINDOW_BUCKET)
    tagged = window.join(last_own, ["game_id", "period", "location"], "left").withColumn(
        "_second", F.coalesce(F.col("_last_own") > F.col("action_number"), F.lit(False))
    )
    x = F.col(SWING)
    return (
        tagged.groupBy("Season")
        .agg(
            F.count(F.lit(1)).alias("window_shots"),
            F.count_if("_second").alias("with_second_shot"),
            F.avg(F.when(F.col("_second"), x)).alias("mean_swing_with_second"),
            F.avg(F.when(~F.col("_second"), x)).alias("mean_swing_without_second"),
        )
        .select(
            "Season",
            "window_shots",
            "with_second_shot",
            (F.col("with_second_shot") / F.col("window_shots")).alias("second_shot_share"),
            "mean_swing_with_second",
            "mean_swing_without_second",
        )
        .transform(lambda d: ordered_small(d, "Season"))
    )


REGRESSION_TERMS = ["intercept", WINDOW_BUCKET, "margin_at_fga", "seconds_remaining"]


def _solve_normal_equations(batches):
    for pdf in batches:
        for _, row in pdf.iterrows():
            n = row["n"]
            if n is None or pd.isna(n) or n == 0:
                continue
            keys = ["1", "w", "m", "s"]

            def sxx(i, j):
                a, b = keys[min(i, j)], keys[max(i, j)]
                return float(row[f"s_{a}{b}"])

            xtx = np.array([[sxx(i, j) for j in range(4)] for i in range(4)])
            xty = np.array([float(row[f"s_{k}y"]) for k in keys])
            scale = np.sqrt(np.diag(xtx))
            if np.any(scale == 0):
                continue
            normed = xtx / np.outer(scale, scale)
            if np.linalg.eigvalsh(normed).min() < 1e-10:
                continue
            beta = np.linalg.solve(xtx, xty)
            yield pd.DataFrame({"term": REGRESSION_TERMS, "coefficient": beta})


def adjusted_bucket_effect(labelled: DataFrame) -> DataFrame:
    """Least-squares fit swing = b0 + b1*window + b2*margin_at_fga + b3*seconds_remaining.

    One aggregation builds the cross products X'X and X'y (14 sums); the 4x4
    system is then solved inside a task. A fit the data do not determine
    (collinear terms, no shots) gives no rows.
    """
    cols = {
        "1": F.lit(1.0),
        "w": F.when(F.col("shot_bucket") == WINDOW_BUCKET, 1.0).otherwise(0.0),
        "m": F.col("margin_at_fga").cast("double"),
        "s": F.col("seconds_remaining").cast("double"),
    }
    y = F.col(SWING).cast("double")
    keys = list(cols)
    sums = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(keys):
        for b in keys[i:]:
            sums.append(F.sum(cols[a] * cols[b]).alias(f"s_{a}{b}"))
        sums.append(F.sum(cols[a] * y).alias(f"s_{a}y"))
    moments = labelled.agg(*sums)
    return moments.mapInPandas(_solve_normal_equations, "term string, coefficient double")


# Cumulative probabilities of Poisson(1) at 0, 1, 2, ...; a uniform draw below
# the k-th value gives weight k (the tail beyond 12 has probability < 1e-10).
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) for k in range(13)])
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(z: np.ndarray) -> np.ndarray:
    # SplitMix64 finaliser: a counter-based generator, so every (game, replicate)
    # weight is fixed by its inputs wherever and however often a task runs.
    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _bootstrap_partials(replicates: int, seed: int, chunk: int = 4096):
    def run(batches):
        totals = np.zeros((replicates, 4))
        point = np.zeros(4)
        games = 0
        for pdf in batches:
            if pdf.empty:
                continue
            stats = pdf[["n_w", "s_w", "n_l", "s_l"]].to_numpy(dtype=float)
            point += stats.sum(axis=0)
            games += len(pdf)
            keys = pdf["game_key"].to_numpy(dtype=np.int64).astype(np.uint64)
            reps = np.arange(replicates, dtype=np.uint64)
            for start in range(0, len(keys), chunk):
                k = keys[start : start + chunk]
                with np.errstate(over="ignore"):
                    z = _mix64(k[:, None] * np.uint64(0x100000001B3) ^ (reps[None, :] + np.uint64(seed)))
                u = (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)
                w = np.searchsorted(_POISSON1_CDF, u, side="right").astype(float)
                totals += w.T @ stats[start : start + chunk]
        rows = [(-1, games, *point)] + [(r, 0, *totals[r]) for r in range(replicates)]
        yield pd.DataFrame(rows, columns=["replicate", "games", "n_w", "s_w", "n_l", "s_l"])

    return run


def bootstrap_mean_difference(
    labelled: DataFrame, replicates: int = 1000, seed: int = 20100, level: float = 0.95
) -> DataFrame:
    """Bootstrap interval for mean(window swing) - mean(late swing), resampling games.

    Shots are first reduced to one row of sums per game. Each replicate weights
    every game by a Poisson(1) count (the Poisson bootstrap, the standard
    distributed form of resampling with replacement), drawn from a hash of the
    game and the replicate, so results do not depend on partitioning or
    retries. Every task emits one row of weighted sums per replicate; one small
    aggregation combines them. Output: point estimate, percentile interval,
    bootstrap standard error, games and replicates used.
    """
    is_w = F.col("shot_bucket") == WINDOW_BUCKET
    is_l = F.col("shot_bucket") == LATE_BUCKET
    x = F.col(SWING)
    per_game = labelled.groupBy("Season", "game_id").agg(
        F.count_if(is_w).cast("double").alias("n_w"),
        F.coalesce(F.sum(F.when(is_w, x)), F.lit(0.0)).alias("s_w"),
        F.count_if(is_l).cast("double").alias("n_l"),
        F.coalesce(F.sum(F.when(is_l, x)), F.lit(0.0)).alias("s_l"),
    )
    per_game = per_game.withColumn("game_key", F.xxhash64("Season", "game_id"))
    partials = per_game.mapInPandas(
        _bootstrap_partials(replicates, seed),
        "replicate long, games long, n_w double, s_w double, n_l double, s_l double",
    )
    diffs = (
        partials.groupBy("replicate")
        .agg(*[F.sum(c).alias(c) for c in ("games", "n_w", "s_w", "n_l", "s_l")])
        .select(
            "replicate",
            "games",
            F.when((F.col("n_w") > 0) & (F.col("n_l") > 0), F.col("s_w") / F.col("n_w") - F.col("s_l") / F.col("n_l")).alias("diff"),
        )
    )
    tail = (1.0 - level) / 2.0
    boot = F.col("replicate") >= 0
    return diffs.agg(
        F.coalesce(F.sum("games"), F.lit(0)).alias("n_games"),
        F.count(F.when(boot, F.col("diff"))).alias("n_replicates"),
        F.max(F.when(~boot, F.col("diff"))).alias("mean_diff"),
        F.percentile(F.when(boot, F.col("diff")), tail).alias("ci_low"),
        F.percentile(F.when(boot, F.col("diff")), 1.0 - tail).alias("ci_high"),
        F.stddev_samp(F.when(boot, F.col("diff"))).alias("std_error"),
    )
