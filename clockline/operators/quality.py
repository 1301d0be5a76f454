"""Checks of the raw feed and the game listing: repeats, conflicts, gaps and late rows.

Repeated rows are found without gathering a group of copies in one task: every
row gets an id from its position in the scan, one aggregate keeps the smallest
id of each group of identical rows (combined map-side), and a join on that
unique id marks the first copy; the others are the repeats. Counting copies and
removing them are plain aggregates, also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clockline.functions import clock_to_seconds

ROW_ID = "_row_id"


def dedupe_feed(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns compared, nulls equal)."""
    return raw.distinct()


def duplicate_feed_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows delivered two or more times, with their size."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("game_id", "actionNumber", "period", "received_at", "copies")
    )


def duplicate_action_keys(raw: DataFrame, ignore: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Action keys (game_id, period, actionNumber) carrying two or more different rows."""
    keys = ["game_id", "period", "actionNumber"]
    compared = [c for c in raw.columns if c not in ignore]
    keyed = raw.where(F.col("game_id").isNotNull() & F.col("period").isNotNull() & F.col("actionNumber").isNotNull())
    return (
        keyed.select(*compared)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def bad_row_reason():
    """First rule a raw row breaks: no action number, no period, or an unusable clock."""
    return (
        F.when(F.col("actionNumber").isNull(), F.lit("null_action_number"))
        .when(F.col("period").isNull(), F.lit("null_period"))
        .when(clock_to_seconds("clock").isNull(), F.lit("bad_clock"))
    )


def quarantine_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (good rows unchanged, bad rows with a reason)."""
    tagged = raw.withColumn("reason", bad_row_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "game_id", "actionNumber", "period", "clock", "received_at", "reason"
    )
    return good, bad


def late_arrivals(raw: DataFrame, hours: float = 6.0) -> DataFrame:
    """Raw rows received more than `hours` after their game's first row.

    The first arrival per game is a partial aggregate; joining it back is an
    equi-join on game_id whose build side has one row per game, and adaptive
    execution splits a hot game's partition.
    """
    first = raw.groupBy("game_id").agg(F.min("received_at").alias("_first"))
    delay = (F.unix_micros("received_at") - F.unix_micros("_first")) / 1e6
    return (
        raw.join(first, "game_id", "inner")
        .withColumn("delay_seconds", delay.cast("double"))
        .where(F.col("delay_seconds") > hours * 3600.0)
        .select("game_id", "actionNumber", "received_at", "delay_seconds")
    )


def feed_null_profile(raw: DataFrame) -> DataFrame:
    """Per column: null rows, blank text rows (empty or spaces and tabs only) and all rows.

    One global aggregate computes every count in a single pass; `stack`
    unpivots the one-row result into a row per column.
    """
    counts = ["count(1) AS total"]
    entries = []
    for i, field in enumerate(raw.schema.fields):
        name = f"`{field.name}`"
        counts.append(f"count_if({name} IS NULL) AS n{i}")
        if isinstance(field.dataType, T.StringType):
            counts.append(f"count_if({name} IS NOT NULL AND btrim({name}, ' \t') = '') AS b{i}")
        else:
            counts.append(f"CAST(0 AS BIGINT) AS b{i}")
        label = field.name.replace("'", "''")
        entries.append(f"'{label}', n{i}, b{i}, total")
    stacked = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, null_rows, blank_rows, total_rows)"
    return raw.selectExpr(*counts).selectExpr(stacked)


def listing_anomalies(listing: DataFrame) -> DataFrame:
    """Listing rows with their first anomaly: null_id, not_playoffs, unpadded, or repeated."""
    compared = listing.columns
    numbered = listing.withColumn(ROW_ID, F.monotonically_increasing_id())
    firsts = numbered.groupBy(*compared).agg(F.min(ROW_ID).alias(ROW_ID)).select(ROW_ID, F.lit(True).alias("_first"))
    flagged = numbered.join(firsts, ROW_ID, "left")
    gid = F.col("GAME_ID")
    anomaly = (
        F.when(gid.isNull(), F.lit("null_id"))
        .when(~F.coalesce(F.col("season_type") == "Playoffs", F.lit(False)), F.lit("not_playoffs"))
        .when(F.length(gid) < 10, F.lit("unpadded"))
        .when(F.col("_first").isNull(), F.lit("repeated"))
    )
    return (
        flagged.withColumn("anomaly", anomaly)
        .where(F.col("anomaly").isNotNull())
        .select("playoff_year", "GAME_ID", "season_type", "TEAM_ID", "anomaly")
    )
