"""The late-clock study over a per-game Parquet store folder, as an analyst runs it.

The store may mix writer generations and hold damaged files: it is probed
once, damaged files are skipped and counted, readable files are read as one
event table, and the comparison and its report are computed from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clockline.operators import outcomes as oc
from clockline.operators import summaries as sm
from clockline.params import DEFAULT_PARAMS, LateClockParams
from clockline.sources import store as st
from clockline.sources.workspace import job_folder


def published_report(
    spark: SparkSession, store_root: str, output: str | None = None, params: LateClockParams = DEFAULT_PARAMS
) -> DataFrame:
    """The whole published report over a store: bucket results, total attempts, coverage and skipped files.

    One row per bucket with shots. Every row carries the total, the coverage
    before any row filter, the number of damaged files and the paths of the
    first eight. Without a qualifying shot one row with the coverage remains.
    Written to `output` (a folder under the checkpoint directory by default) and read back.
    """
    health = st.shard_health(spark, store_root).persist()
    try:
        events = st.scan_event_store(spark, store_root, health)
        results = sm.report_table(sm.bucket_summary(oc.labelled_shots(events, params)), params)
        sample = st.skipped_sample(health).agg(F.sort_array(F.collect_list("path")).alias("skipped_corrupt_sample"))
        coverage = st.dataset_coverage(events, health).crossJoin(sample)  # one row each
        report = coverage.join(results, F.lit(True), "left").select(
            "bucket_label", "fga_count", "mean_net_margin_delta", "std_net_margin_delta", "median_net_margin_delta",
            F.coalesce(F.sum("fga_count").over(Window.partitionBy()), F.lit(0)).cast("long").alias("total_fga"), *coverage.columns,
        )
        path = output or job_folder(spark, "published_report")
        report.coalesce(1).write.mode("overwrite").parquet(path)
    finally:
        health.unpersist()
    return spark.read.parquet(path)


def late_clock_comparison_over_store(
    spark: SparkSession, store_root: str, params: LateClockParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per-bucket statistics of the margin swing over every readable file of a store."""
    return sm.bucket_summary(oc.labelled_shots(st.scan_event_store(spark, store_root), params))


def late_clock_report_over_store(
    spark: SparkSession, store_root: str, output: str | None = None, params: LateClockParams = DEFAULT_PARAMS
) -> DataFrame:
    """Report rows (labelled, rounded statistics) with total attempts, coverage and skipped files.

    Written to `output` (a folder under the checkpoint directory by default) and read back.
    """
    health = st.shard_health(spark, store_root).persist()
    try:
        events = st.scan_event_store(spark, store_root, health)
        summary = sm.bucket_summary(oc.labelled_shots(events, params))
        coverage = st.dataset_coverage(events, health)
        covered = coverage.select(F.struct(*coverage.columns)).scalar()
        report = sm.report_table(summary, params).select(
            "*",
            F.sum("fga_count").over(Window.partitionBy()).cast("long").alias("total_fga"),
            *[covered.getField(c).alias(c) for c in coverage.columns],
        )
        path = output or job_folder(spark, "store_report")
        report.coalesce(1).write.mode("overwrite").parquet(path)
    finally:
        health.unpersist()
    return spark.read.parquet(path)
