"""Statistics of the margin swing, per bucket or per finer group.

All aggregates are mergeable (count, sums, moments, quantile sketches and
Spark's value-frequency percentile), so every group is combined map-side and
a hot bucket never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockline.operators.ordering import ordered_small
from clockline.params import DEFAULT_PARAMS, LateClockParams
from clockline.schemas import LATE_BUCKET, SUMMARY_COLUMNS, WINDOW_BUCKET

SWING = "net_pts_rest_of_quarter"
# Rank error of the approximate median is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000


def _median(median: str) -> Column:
    x = F.col(SWING)
    if median == "approx":
        return F.percentile_approx(x, 0.5, APPROX_ACCURACY)
    if median == "exact":
        # Linear interpolation between the two middle values; the aggregate
        # buffer holds value frequencies, so its size is the number of distinct swings.
        return F.percentile(x, 0.5)
    raise ValueError(f"median must be 'approx' or 'exact', not {median!r}")


def swing_summary(labelled: DataFrame, by: list[str] | None = None, median: str = "approx") -> DataFrame:
    """Per (by..., shot_bucket): fga_count, mean, population deviation and median of the swing."""
    keys = list(by or []) + ["shot_bucket"]
    return (
        labelled.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("fga_count"),
            F.avg(SWING).alias("mean_net_margin_delta"),
            F.stddev_pop(SWING).alias("std_net_margin_delta"),
            _median(median).cast("double").alias("median_net_margin_delta"),
        )
    ).transform(lambda d: ordered_small(d, *keys))


def bucket_summary(labelled: DataFrame) -> DataFrame:
    """Per-bucket statistics with the approximate (sketch) median, ordered by bucket."""
    return swing_summary(labelled, median="approx").select(*SUMMARY_COLUMNS)


def bucket_summary_exact(labelled: DataFrame) -> DataFrame:
    """Per-bucket statistics with the exact, interpolated median."""
    return swing_summary(labelled, median="exact").select(*SUMMARY_COLUMNS)


def attempt_total(summary: DataFrame) -> DataFrame:
    """One row: total_fga, the shots over all buckets (0 when there are none)."""
    return summary.agg(F.coalesce(F.sum("fga_count"), F.lit(0)).cast("long").alias("total_fga"))


def _number_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def bucket_labels(params: LateClockParams = DEFAULT_PARAMS) -> dict[str, str]:
    """Readable bucket labels that state their thresholds."""
    low, high = _number_text(params.window_low), _number_text(params.window_high)
    late = _number_text(params.min_late)
    heave = _number_text(params.heave_ft)
    late_end = _number_text(params.window_low - 1)
    return {
        WINDOW_BUCKET: f"{WINDOW_BUCKET} ({low}-{high})",
        LATE_BUCKET: f"{LATE_BUCKET} (0-{late} ≤ {heave} ft, {late}-{late_end})",
    }


def report_table(summary: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """The report's table: labelled buckets, statistics rounded to four decimals (halves away from zero)."""
    label = F.col("shot_bucket")
    for key, text in bucket_labels(params).items():
        label = F.when(F.col("shot_bucket") == key, F.lit(text)).otherwise(label)
    return summary.select(
        label.alias("bucket_label"),
        F.col("fga_count"),
        F.round("mean_net_margin_delta", 4).alias("mean_net_margin_delta"),
        F.round("median_net_margin_delta", 4).alias("median_net_margin_delta"),
        F.round("std_net_margin_delta", 4).alias("std_net_margin_delta"),
    )
