"""Jobs over the game listing: the catalog of playoff games and its reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clockline.operators import catalog as ct
from clockline.operators import quality as qa
from clockline.params import DEFAULT_SEASONS, SeasonRange
from clockline.plans.tables import read_table


def _catalog(spark: SparkSession, tables: str, seasons: SeasonRange = DEFAULT_SEASONS) -> DataFrame:
    return ct.game_catalog(read_table(spark, tables, "game_listing"), seasons)


def table_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Stored keys of the store tables."""
    return ct.stored_keys(read_table(spark, tables, "stored_events"), read_table(spark, tables, "legacy_events"))


def game_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct playoff games of 2010-2025 with ten-digit ids."""
    return _catalog(spark, tables)


def season_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog games with their season label."""
    return ct.season_labels(_catalog(spark, tables))


def pending_games(spark: SparkSession, tables: str, skip_existing: bool = True) -> DataFrame:
    """Catalog games not yet stored."""
    return ct.pending_games(_catalog(spark, tables), table_keys(spark, tables), skip_existing)


def fetchable_games(spark: SparkSession, tables: str) -> DataFrame:
    """Pending games that have feed rows."""
    pending = ct.pending_games(_catalog(spark, tables), table_keys(spark, tables))
    return ct.fetchable_games(pending, read_table(spark, tables, "raw_actions"))


def capped_batch(spark: SparkSession, tables: str, max_games: int | None = 12) -> DataFrame:
    """At most max_games fetchable games, newest playoff year first."""
    return ct.capped_batch(fetchable_games(spark, tables), max_games)


def empty_seasons(spark: SparkSession, tables: str) -> DataFrame:
    """Configured playoff years without any playoff game in the listing."""
    return ct.empty_seasons(spark, _catalog(spark, tables))


def ingest_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalog game marked stored, fetchable or no_feed, with its feed row count."""
    return ct.ingest_status(_catalog(spark, tables), table_keys(spark, tables), read_table(spark, tables, "raw_actions"))


def listing_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows with null, unpadded, non-playoff or repeated ids."""
    return qa.listing_anomalies(read_table(spark, tables, "game_listing"))
