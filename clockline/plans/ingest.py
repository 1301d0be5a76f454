"""Ingest jobs: select the games a run should write, clean their feed and store them.

A run lists the catalog, drops games already stored (unless refreshing),
keeps games that have feed rows, optionally caps the batch, then writes each
selected game's cleaned rows into its own store folder (replacing only that
game) and appends the per-game raw row count to the manifest. The selected
keys are checkpointed before writing, so the reported count is not
recomputed against the store the run has just changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockline.operators import catalog as ct
from clockline.operators.cleaning import clean_feed, clean_games
from clockline.operators.outcomes import labelled_shots
from clockline.operators.refresh import merged_games
from clockline.operators.summaries import bucket_summary
from clockline.params import DEFAULT_PARAMS, DEFAULT_SEASONS, LateClockParams, SeasonRange
from clockline.plans.tables import event_store, read_table
from clockline.sources import feed as fd
from clockline.sources import store as st
from clockline.sources.workspace import job_folder, raise_unless_missing

GAME_KEYS = ["playoff_year", "game_id"]
# What the late-clock comparison reads of an event row.
COMPARED_COLUMNS = [
    "game_id", "period", "action_number", "score_home_ff", "score_away_ff",
    "is_field_goal", "action_type", "location", "seconds_remaining", "shot_distance",
]


def folder_keys(spark: SparkSession, root: str, readable_only: bool = False) -> DataFrame | None:
    """Stored keys of a store folder, or None when the folder does not exist yet."""
    try:
        files = st.shard_health(spark, root) if readable_only else st.list_store_files(spark, root)
    except AnalysisException as error:
        raise_unless_missing(error)
        return None
    except FileNotFoundError:
        return None
    return st.store_keys(files, readable_only=readable_only)


def select_games(
    listing: DataFrame,
    raw: DataFrame,
    stored: DataFrame,
    seasons: SeasonRange = DEFAULT_SEASONS,
    skip_existing: bool = True,
    max_games: int | None = None,
) -> DataFrame:
    """Games one run writes, with their feed_rows: catalog, minus stored keys, with feed rows, capped."""
    pending = ct.pending_games(ct.game_catalog(listing, seasons), stored, skip_existing)
    fetchable = pending.join(ct.feed_row_counts(raw), GAME_KEYS)
    if max_games is None or max_games <= 0:
        return fetchable
    return ct.capped_batch(fetchable, max_games)


def write_games(raw: DataFrame, games: DataFrame, store_root: str, manifest_root: str) -> DataFrame:
    """Store the cleaned feed of `games` and record their raw row counts, which the selection has counted.

    Returns one row, games_written, computed from the checkpointed selection.
    """
    selected = games.select(*GAME_KEYS, "feed_rows").checkpoint(eager=True)
    # The manifest first: a run that stops in between writes these games again.
    fd.write_manifest(selected.select("playoff_year", F.col("game_id").alias("gameId"), F.col("feed_rows").alias("rowCount")), manifest_root)
    st.write_event_store(clean_games(raw.join(selected, GAME_KEYS, "left_semi")), store_root, True)
    return selected.agg(F.count(F.lit(1)).alias("games_written"))


def ingest(
    listing: DataFrame,
    raw: DataFrame,
    stored: DataFrame,
    store_root: str,
    manifest_root: str,
    seasons: SeasonRange = DEFAULT_SEASONS,
    skip_existing: bool = True,
    max_games: int | None = None,
) -> DataFrame:
    """One ingest run; returns games_written. Stored games are skipped unless skip_existing is False."""
    games = select_games(listing, raw, stored, seasons, skip_existing, max_games)
    return write_games(raw, games, store_root, manifest_root)


def _stored_with_folder(spark: SparkSession, tables: str, store_root: str, readable_only: bool = False) -> DataFrame:
    keys = [ct.stored_keys(read_table(spark, tables, "stored_events"), read_table(spark, tables, "legacy_events"))]
    written = folder_keys(spark, store_root, readable_only)
    if written is not None:
        keys.append(written)
    return reduce(DataFrame.union, keys).distinct()


def incremental_ingest(
    spark: SparkSession,
    tables: str,
    store_root: str | None = None,
    manifest_root: str | None = None,
    max_games: int | None = None,
) -> DataFrame:
    """Write every listed playoff game that is not stored yet and has feed rows.

    Stored keys are those of the store tables and of games already written
    under store_root, so running again on the same store writes nothing.
    """
    store_root = store_root or job_folder(spark, "store")
    manifest_root = manifest_root or job_folder(spark, "manifest")
    stored = _stored_with_folder(spark, tables, store_root)
    return ingest(
        read_table(spark, tables, "game_listing"), read_table(spark, tables, "raw_actions"),
        stored, store_root, manifest_root, max_games=max_games,
    )


def full_refresh_ingest(
    spark: SparkSession, tables: str, store_root: str | None = None, manifest_root: str | None = None
) -> DataFrame:
    """Rewrite every listed playoff game that has feed rows, replacing its stored folder."""
    store_root = store_root or job_folder(spark, "store")
    manifest_root = manifest_root or job_folder(spark, "manifest")
    stored = _stored_with_folder(spark, tables, store_root)
    return ingest(
        read_table(spark, tables, "game_listing"), read_table(spark, tables, "raw_actions"),
        stored, store_root, manifest_root, skip_existing=False,
    )


def repair_ingest(
    spark: SparkSession, listing: DataFrame, raw: DataFrame, store_root: str, manifest_root: str
) -> DataFrame:
    """Re-run the ingest counting only readable store files as stored.

    Games whose files are damaged and that have feed rows are rewritten; the
    new game folder replaces the damaged files. Readable games stay unchanged.
    """
    stored = folder_keys(spark, store_root, readable_only=True)
    if stored is None:
        stored = spark.createDataFrame([], "Season long, game_id string")
    return ingest(listing, raw, stored, store_root, manifest_root)


def replace_stored_games(raw: DataFrame, store_root: str) -> None:
    """Game-level upsert: every game with feed rows replaces its stored folder with its cleaned feed."""
    st.write_event_store(clean_games(raw), store_root, True)


def merge_late_actions(spark: SparkSession, raw: DataFrame, store_root: str) -> None:
    """Complete stored games with late or fuller feed rows; only games with feed rows are written again.

    The merged rows are saved before any game is replaced, so the store is
    never read while it changes, and a run that stops is simply repeated.
    """
    folder = job_folder(spark, "merged_games")
    merged_games(st.read_event_store(spark, store_root), clean_feed(raw)).write.parquet(folder)
    st.write_event_store(spark.read.parquet(folder), store_root)


def analysed_store(spark: SparkSession, tables: str, store_root: str) -> DataFrame:
    """What the comparison reads of the store tables and of every game written under store_root.

    The comparison reads its rows twice. A store keeps a small file for each
    game, so these are opened once, for a copy with many games in a file.
    """
    base = event_store(spark, tables).select(*COMPARED_COLUMNS)
    try:
        written = st.read_event_store(spark, store_root).select(*COMPARED_COLUMNS)
    except AnalysisException as error:
        raise_unless_missing(error)
        return base
    copy = job_folder(spark, "compared_rows")
    written.write.parquet(copy)
    return base.union(spark.read.schema(written.schema).parquet(copy))


def ingest_and_report(
    spark: SparkSession, tables: str, params: LateClockParams = DEFAULT_PARAMS, store_root: str | None = None
) -> DataFrame:
    """Incremental ingest, then the late-clock comparison over the updated store."""
    store_root = store_root or job_folder(spark, "store")
    incremental_ingest(spark, tables, store_root)  # writes before returning its count
    return bucket_summary(labelled_shots(analysed_store(spark, tables, store_root), params))


def write_event_store(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Clean the raw feed, write it by season and game, and read the store back."""
    store_root = store_root or job_folder(spark, "store")
    st.write_event_store(clean_games(read_table(spark, tables, "raw_actions")), store_root, True)
    return st.read_event_store(spark, store_root)


def bulk_load_by_season(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Append the cleaned feed to a store partitioned by season only, and read it back."""
    root = root or job_folder(spark, "season_store")
    st.append_by_season(clean_feed(read_table(spark, tables, "raw_actions")), root)
    return st.read_season_store(spark, root)


def ingest_json_feed(
    spark: SparkSession, tables: str, store_root: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parse JSON-lines feed files, quarantine bad lines, clean and store the actions."""
    store_root = store_root or job_folder(spark, "json_store")
    quarantine = quarantine or job_folder(spark, "json_quarantine")
    accepted, rejected = fd.scan_raw_feed(read_table(spark, tables, "feed_lines"))
    fd.write_quarantine(rejected, quarantine)
    st.write_event_store(clean_feed(accepted), store_root)
    try:
        return st.read_event_store(spark, store_root)
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], st.EVENT_SCHEMA)


def ingest_json_files(
    spark: SparkSession, feed_path: str, store_root: str, quarantine: str, manifest_root: str | None = None
) -> DataFrame:
    """Ingest a folder of JSON-lines feed files: parse, quarantine bad lines, clean and store.

    Returns the per-game raw row counts of what was written (also appended to
    the manifest when manifest_root is given).
    """
    accepted, rejected = fd.scan_raw_feed(fd.read_feed_lines(spark, feed_path))
    fd.write_quarantine(rejected, quarantine)
    st.write_event_store(clean_feed(accepted), store_root)
    counts = fd.manifest_counts(accepted)
    if manifest_root:
        fd.write_manifest(counts, manifest_root)
    return counts
