"""Jobs over the raw action feed: cleaning steps, quality checks and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clockline.operators import cleaning as cl
from clockline.operators import quality as qa
from clockline.plans.tables import read_table
from clockline.sources import feed as fd
from clockline.sources.workspace import job_folder


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_actions")


def normalize_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Raw fields renamed and coerced to event-table columns."""
    return cl.normalize_feed(_raw(spark, tables))


def clock_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds left in the period for every feed row."""
    return cl.with_clock_seconds(_raw(spark, tables)).select("game_id", "actionNumber", "clock", "seconds_remaining")


def forward_fill_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Last known scores carried forward within each game period."""
    filled = cl.forward_fill_scores(cl.normalize_feed(_raw(spark, tables)))
    return filled.select("game_id", "period", "action_number", "score_home", "score_away", "score_home_ff", "score_away_ff")


def clean_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The event table built from the raw feed, one row per raw action."""
    return cl.clean_feed(_raw(spark, tables))


def ordered_events(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's cleaned actions numbered in play order."""
    return cl.ordered_events(cl.clean_feed(_raw(spark, tables))).select(
        "game_id", "period", "action_number", "score_home", "score_away", "clock", "action_type", "description", "seq"
    )


# Raw-feed columns in the order the feed documents them.
RAW_COLUMN_ORDER = [
    "game_id", "playoff_year", "actionNumber", "period", "clock", "teamId", "teamTricode", "personId",
    "isFieldGoal", "actionType", "shotResult", "scoreHome", "scoreAway", "location", "description",
    "shotDistance", "subType", "playerName", "xLegacy", "yLegacy", "received_at",
]


def dedupe_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The raw feed without exact repeats."""
    raw = _raw(spark, tables)
    ordered = [c for c in RAW_COLUMN_ORDER if c in raw.columns] + [c for c in raw.columns if c not in RAW_COLUMN_ORDER]
    return qa.dedupe_feed(raw).select(*ordered)


def duplicate_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return qa.duplicate_feed_rows(_raw(spark, tables))


def duplicate_action_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Action keys carrying conflicting rows."""
    return qa.duplicate_action_keys(_raw(spark, tables))


def quarantine_bad_rows(
    spark: SparkSession, tables: str, quarantine: str | None = None, accepted: str | None = None
) -> DataFrame:
    """Rows that cannot be placed in a game's sequence or clock, written to a quarantine table.

    All other rows are written unchanged to the table `accepted`.
    """
    good, bad = qa.quarantine_bad_rows(_raw(spark, tables))
    good.write.mode("append").parquet(accepted or job_folder(spark, "accepted"))
    path = quarantine or job_folder(spark, "quarantine")
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows received more than six hours after their game's first row."""
    return qa.late_arrivals(_raw(spark, tables))


def feed_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null and blank counts of every raw-feed column."""
    return qa.feed_null_profile(_raw(spark, tables))


def ingest_manifest(spark: SparkSession, tables: str, manifest: str | None = None) -> DataFrame:
    """Raw rows received per game, written as JSON filed by playoff year and read back."""
    path = manifest or job_folder(spark, "manifest")
    fd.write_manifest(fd.manifest_counts(_raw(spark, tables)), path)
    return fd.read_manifest(spark, path)


def scan_raw_feed(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Feed lines parsed by the raw schema; rejected lines go to a quarantine table."""
    accepted, rejected = fd.scan_raw_feed(read_table(spark, tables, "feed_lines"))
    fd.write_quarantine(rejected, quarantine or job_folder(spark, "feed_quarantine"))
    return accepted
