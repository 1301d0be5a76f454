"""Upkeep of an event store: rewriting many small files as few, and a changed season range.

Both jobs read one store and write another, so the old one stays as it is until
its readers have moved. A run that stops half-way is repeated into a new folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clockline.operators import catalog as ct
from clockline.operators.cleaning import clean_games
from clockline.params import SeasonRange
from clockline.plans.tables import event_store, read_table
from clockline.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from clockline.sources import store as st
from clockline.sources.workspace import job_folder, raise_unless_missing

#: Bytes of old files that one new file replaces.
TARGET_FILE_BYTES = 256 << 20
#: Folder of the new store with the list of files left out; readers skip names that begin with an underscore.
LEFT_OUT = "_left_out"


def compact_event_store(spark: SparkSession, root: str, new_root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the readable files of a store as few files per season in the current schema.

    The new store holds the same rows, repeats included, in folders
    playoff_year=<season>; its files have all event-table columns. Games stay
    together, so that readers of one game skip most row groups. Paths of
    damaged files go to the table _left_out of the new store.

    Returns per Season with a readable file: n_games, n_rows, files_before and
    files_after. A season of several files always gets fewer; a season that
    had one keeps one.
    """
    health = st.shard_health(spark, root).persist()
    try:
        before = health.where("readable").groupBy("Season").agg(F.count("*").alias("files_before"), F.sum("size").alias("bytes"))
        before = before.checkpoint()
        wanted = F.ceil(F.coalesce("bytes", F.lit(0)) / target_bytes)
        files = before.select("Season", F.greatest(F.lit(1), F.least(wanted, F.col("files_before") - 1)).alias("files"))
        rows = st.scan_event_store(spark, root, health).join(F.broadcast(files), "Season", "left")  # one row per season
        part = F.pmod(F.xxhash64("game_id"), F.coalesce("files", F.lit(1)))
        rows = rows.withColumns({"playoff_year": F.col("Season"), "part": part}).repartition("playoff_year", "part")
        rows = rows.sortWithinPartitions("playoff_year", "game_id", "period", "action_number")
        rows.select(*EVENT_COLUMNS, "playoff_year").write.partitionBy("playoff_year").parquet(new_root)
        health.where(~F.col("readable")).select("path").coalesce(1).write.parquet(f"{new_root}/{LEFT_OUT}")
    finally:
        health.unpersist()
    written = read_compacted_store(spark, new_root).groupBy("Season").agg(F.count_distinct("game_id").alias("n_games"), F.count("*").alias("n_rows"))
    after = st.list_store_files(spark, new_root).groupBy("Season").agg(F.count("*").alias("files_after"))
    return before.join(written, "Season").join(after, "Season").select("Season", "n_games", "n_rows", "files_before", "files_after")


def read_compacted_store(spark: SparkSession, root: str) -> DataFrame:
    """Event rows of a store written by compact_event_store; a filter on playoff_year reads only those folders."""
    return spark.read.schema(T.StructType([*EVENT_SCHEMA.fields, T.StructField("playoff_year", T.LongType())])).parquet(root)


def store_for_range(
    spark: SparkSession, stored: DataFrame, listing: DataFrame, raw: DataFrame, new_root: str, seasons: SeasonRange
) -> DataFrame:
    """Write and return the store that a season range asks for.

    Stored games of these seasons keep their rows. Listed games of these
    seasons that are not stored and have feed rows are added, cleaned. Games of
    other seasons are left out; if a later range includes them again, they come
    back from the feed. Applied to its own result, the same range changes nothing.
    """
    kept = stored.where(F.col("Season").between(seasons.first, seasons.last))
    missing = ct.fetchable_games(ct.pending_games(ct.game_catalog(listing, seasons), ct.stored_keys(kept)), raw)
    fresh = clean_games(raw.join(missing, ct.GAME_KEYS, "left_semi"))
    # No game is in both, so each lies in one partition.
    rows = kept.select(*EVENT_COLUMNS).repartition("game_id").union(fresh.select(*EVENT_COLUMNS))
    st.write_event_store(rows, new_root, True)
    try:
        return st.read_event_store(spark, new_root)
    except AnalysisException as error:  # no game at all, so nothing was written
        raise_unless_missing(error)
        return spark.createDataFrame([], EVENT_SCHEMA)


def apply_season_range(
    spark: SparkSession, tables: str, seasons: SeasonRange = SeasonRange(2014, 2022), new_root: str | None = None
) -> DataFrame:
    """The event store for a changed season range, written by season and game."""
    listing, raw = read_table(spark, tables, "game_listing"), read_table(spark, tables, "raw_actions")
    return store_for_range(spark, event_store(spark, tables), listing, raw, new_root or job_folder(spark, "range_store"), seasons)
