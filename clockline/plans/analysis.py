"""Analysis jobs over the event store (stored_events plus the older legacy_events).

The flagship is late_clock_comparison: after a shot with 28-38 seconds left in
a period versus a later shot, how does the shooting team's lead change by the
end of the period? The other jobs expose each step of that chain and the
statistics built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clockline.operators.ordering import ordered_small
from clockline.operators import analysis as an
from clockline.operators import outcomes as oc
from clockline.operators import summaries as sm
from clockline.operators.conform import conform_schema as _conform
from clockline.operators.conform import union_shards as _union
from clockline.params import DEFAULT_PARAMS, LateClockParams
from clockline.plans.tables import event_store, read_table, readable_event_store
from clockline.schemas import EVENT_COLUMNS
from clockline.sources.workspace import job_folder


def unified_event_store(spark: SparkSession, tables: str) -> DataFrame:
    """Current store rows plus older rows conformed to the event table."""
    return event_store(spark, tables)


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Older store rows (legacy_events) in the current event-table schema."""
    return _conform(read_table(spark, tables, "legacy_events"))


def union_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Both store tables stacked by column name, with Game_ID kept apart from game_id.

    The two names differ by case only, so the result belongs to a session that
    tells them apart: only there can such a table be written and read again.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.caseSensitive", True)
    return _union(read_table(spark, tables, "stored_events"), read_table(spark, tables, "legacy_events"))


def regulation_filter(spark: SparkSession, tables: str, regulation_only: bool = True) -> DataFrame:
    """Store rows of regulation periods (all rows when overtime is enabled)."""
    return oc.regulation_filter(event_store(spark, tables), regulation_only).select(*EVENT_COLUMNS)


def period_end_scores(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Final filled score of every game period."""
    return oc.period_end_scores(event_store(spark, tables), params)


def attach_period_end(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Every analysed row with its period's final score."""
    return oc.attach_period_end(event_store(spark, tables), params).select(
        "game_id", "Season", "period", "action_number", "action_type",
        "score_home_ff", "score_away_ff", "end_home", "end_away",
    )


def shot_attempts(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Field-goal attempts with a side, clock, known score and known period end."""
    return oc.store_shot_attempts(event_store(spark, tables), params).select(
        "game_id", "Season", "period", "action_number", "location", "seconds_remaining",
        "shot_distance", "score_home_ff", "score_away_ff", "end_home", "end_away",
    )


def margin_swing(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Every shot attempt with the shooting side's margin at the shot and at the period end."""
    shots = oc.store_shot_attempts(event_store(spark, tables), params)
    return oc.margin_swing(shots).select(
        "game_id", "period", "action_number", "location",
        "margin_at_fga", "margin_end_of_period", "net_pts_rest_of_quarter",
    )


def shot_buckets(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Shot attempts labelled as 2-for-1 window or patient late shots."""
    shots = oc.store_shot_attempts(event_store(spark, tables), params, oc.late_clock_range(params))
    return oc.shot_buckets(shots, params).select(
        "game_id", "period", "action_number", "seconds_remaining", "shot_distance", "shot_bucket"
    )


def _labelled(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    return oc.labelled_shots(event_store(spark, tables), params)


def labelled_shots(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Every qualifying late-period shot with its bucket and margin swing."""
    return _labelled(spark, tables, params).select(*oc.LABELLED_COLUMNS)


def late_clock_comparison(spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Flagship: per-bucket count, mean, population deviation and approximate median of the swing.

    Damaged files of the store tables are left out.
    """
    return sm.bucket_summary(oc.labelled_shots(readable_event_store(spark, tables), params))


def bucket_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-bucket statistics with the approximate median."""
    return sm.bucket_summary(_labelled(spark, tables))


def bucket_summary_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Per-bucket statistics with the exact, interpolated median."""
    return sm.bucket_summary_exact(_labelled(spark, tables))


def bucket_summary_overtime(spark: SparkSession, tables: str) -> DataFrame:
    """Per-bucket statistics with overtime periods included in every step."""
    return sm.bucket_summary_exact(_labelled(spark, tables, DEFAULT_PARAMS.with_(regulation_only=False)))


def _by(spark: SparkSession, tables: str, key: str) -> DataFrame:
    summary = sm.swing_summary(_labelled(spark, tables), by=[key], median="exact")
    return summary.select(key, *sm.SUMMARY_COLUMNS)


def bucket_summary_by_season(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket comparison for each playoff season."""
    return _by(spark, tables, "Season")


def bucket_summary_by_team(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket comparison for each shooting team (team_id of the shot's row)."""
    events = event_store(spark, tables)
    labelled = oc.labelled_shots(events, DEFAULT_PARAMS)
    # team_id travels with the shot row; labelled_shots keeps every store column.
    summary = sm.swing_summary(labelled, by=["team_id"], median="exact")
    return summary.select("team_id", *sm.SUMMARY_COLUMNS)




def bucket_summary_by_game_state(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket comparison split by the shooting side's margin at the shot: leading, tied or trailing.

    A team that leads late may play the clock differently from one that trails;
    splitting by game state separates that from the clock window itself.
    """
    m = F.col("margin_at_fga")
    state = F.when(m > 0, F.lit("leading")).when(m == 0, F.lit("tied")).otherwise(F.lit("trailing"))
    labelled = _labelled(spark, tables).withColumn("game_state", state)
    summary = sm.swing_summary(labelled, by=["game_state"], median="exact")
    return summary.select("game_state", *sm.SUMMARY_COLUMNS)


def bucket_summary_by_result(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket comparison split by the shot's result ('Made', 'Missed', as recorded).

    A made shot changes the score on its own row, so the swing after a made
    window shot measures the rest of the period; splitting by result shows
    whether the window effect holds for makes and misses alike.
    """
    summary = sm.swing_summary(_labelled(spark, tables), by=["shot_result"], median="exact")
    return summary.select("shot_result", *sm.SUMMARY_COLUMNS)


def bucket_summary_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket comparison for each period."""
    return _by(spark, tables, "period")


def attempt_total(spark: SparkSession, tables: str) -> DataFrame:
    """Total shots over both buckets (0 when there are none)."""
    return sm.attempt_total(sm.bucket_summary_exact(_labelled(spark, tables)))


def _write_report(report: DataFrame, path: str) -> None:
    # The report has one row per bucket, so one file holds it.
    report.coalesce(1).write.mode("overwrite").parquet(path)


def report_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The report's table from the exact summary, written to `output` and read back."""
    path = output or job_folder(spark, "report_table")
    _write_report(sm.report_table(sm.bucket_summary_exact(_labelled(spark, tables))), path)
    return spark.read.parquet(path)


def late_clock_report(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Published figures: labelled bucket statistics, total attempts and store coverage."""
    events = event_store(spark, tables)
    summary = sm.bucket_summary(oc.labelled_shots(events, DEFAULT_PARAMS))
    table = sm.report_table(summary)
    coverage = events.agg(
        F.struct(
            F.count_distinct("game_id").cast("long").alias("n_games"),
            F.min("Season").alias("season_from"),
            F.max("Season").alias("season_to"),
        )
    ).scalar()
    # The summary has a row per bucket, so the total is a window over a handful of rows.
    report = table.select(
        "*",
        F.sum("fga_count").over(Window.partitionBy()).cast("long").alias("total_fga"),
        *[coverage.getField(c).alias(c) for c in ("n_games", "season_from", "season_to")],
    )
    path = output or job_folder(spark, "late_clock_report")
    _write_report(report, path)
    return spark.read.parquet(path)


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket statistics over the grid of clock thresholds."""
    return an.threshold_sweep(event_store(spark, tables))


def second_shot_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per season, how often 2-for-1 window shots earn the shooting side another attempt."""
    return an.second_shot_rate(event_store(spark, tables))


def heave_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Last-seconds shots per season: heaves, kept shots, unknown distances."""
    return an.heave_counts(event_store(spark, tables))


def shot_clock_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Shots and mean swing by whole second left."""
    return an.shot_clock_histogram(_labelled(spark, tables))


def swing_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Shots of each bucket per swing value, and their share of the bucket."""
    return an.swing_distribution(_labelled(spark, tables))


def bucket_mean_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Window minus late mean swing with Welch's t statistic."""
    return an.bucket_mean_difference(_labelled(spark, tables))


def approx_swing_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate deciles and quartiles of the swing per bucket."""
    return an.approx_swing_quantiles(_labelled(spark, tables))


def approx_distinct_games(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct stored games per season."""
    return an.approx_distinct_games(event_store(spark, tables))


def adjusted_bucket_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares window effect on the swing, adjusted for margin and clock."""
    return an.adjusted_bucket_effect(_labelled(spark, tables))


def bootstrap_mean_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Bootstrap interval of the window-minus-late mean swing, resampling games."""
    return an.bootstrap_mean_difference(_labelled(spark, tables))


def season_game_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored games, rows and field-goal attempts per season."""
    return (
        event_store(spark, tables)
        .groupBy("Season")
        .agg(
            F.count_distinct("game_id").cast("long").alias("n_games"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("is_field_goal") == 1).alias("n_field_goals"),
        )
    ).transform(lambda d: ordered_small(d, "Season"))


def manifest_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Feed row counts against stored row counts for games present on both sides."""
    raw = read_table(spark, tables, "raw_actions")
    feed = raw.groupBy(F.col("playoff_year").alias("Season"), "game_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    stored = event_store(spark, tables).groupBy("Season", "game_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    return feed.join(stored, ["Season", "game_id"], "inner").select(
        "Season", "game_id", "raw_rows", "stored_rows",
        (F.col("raw_rows") - F.col("stored_rows")).alias("difference"),
    )
