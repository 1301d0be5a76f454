"""Which games an ingest run should fetch, and the state of every listed game.

The listing service returns one row per (game, team), with repeats, unpadded
ids and regular-season rows. game_catalog reduces it to distinct playoff
games; pending_games, fetchable_games and capped_batch narrow that to the
games one run writes. Stored keys are passed in as a DataFrame, so a caller
chooses whether a game counts as stored when its file exists or only when it
is readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockline.operators.ordering import ordered_small
from clockline.functions import padded_game_id, season_label
from clockline.params import DEFAULT_SEASONS, SeasonRange

GAME_KEYS = ["playoff_year", "game_id"]


def game_catalog(listing: DataFrame, seasons: SeasonRange = DEFAULT_SEASONS) -> DataFrame:
    """Distinct (playoff_year, game_id) of playoff games in range, ids padded to ten digits."""
    year = F.col("playoff_year")
    return (
        listing.where(
            (F.col("season_type") == "Playoffs")
            & year.between(seasons.first, seasons.last)
            & F.col("GAME_ID").isNotNull()
        )
        .select(year.cast("long").alias("playoff_year"), padded_game_id("GAME_ID").alias("game_id"))
        .where(F.col("game_id").isNotNull())
        .distinct()
    )


def season_labels(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the listing service's season label ('2009-10' for 2010)."""
    return catalog.withColumn("season", season_label("playoff_year"))


def stored_keys(*tables: DataFrame) -> DataFrame:
    """Distinct (Season, game_id) of store tables; a table may spell the key Game_ID."""

    def keys(t: DataFrame) -> DataFrame:
        gid = "game_id" if "game_id" in t.columns else "Game_ID"
        return t.select(F.col("Season").cast("long").alias("Season"), F.col(gid).cast("string").alias("game_id"))

    return reduce(DataFrame.union, [keys(t) for t in tables]).distinct()


def _as_game_keys(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("Season").alias("playoff_year"), "game_id")


def pending_games(catalog: DataFrame, stored: DataFrame, skip_existing: bool = True) -> DataFrame:
    """Catalog games whose (playoff_year, game_id) is not a stored key (exact id text)."""
    if not skip_existing:
        return catalog
    return catalog.join(_as_game_keys(stored), GAME_KEYS, "left_anti")


def feed_keys(raw: DataFrame) -> DataFrame:
    """(playoff_year, game_id) of games with at least one feed row."""
    return raw.select(F.col("playoff_year").cast("long").alias("playoff_year"), "game_id")


def fed_games(raw: DataFrame) -> DataFrame:
    """Distinct (playoff_year, game_id) with feed rows, combined map-side.

    Reducing the feed to one row per game before any join keeps a game with a
    huge share of the feed from landing whole in one task.
    """
    return feed_keys(raw).distinct()


def fetchable_games(pending: DataFrame, raw: DataFrame) -> DataFrame:
    """Pending games that have feed rows; games without feed drop out without failing."""
    return pending.join(fed_games(raw), GAME_KEYS, "left_semi")


def empty_seasons(spark: SparkSession, catalog: DataFrame, seasons: SeasonRange = DEFAULT_SEASONS) -> DataFrame:
    """Configured playoff years with no catalog game."""
    years = spark.range(seasons.first, seasons.last + 1).select(F.col("id").alias("playoff_year"))
    return ordered_small(years.join(catalog.select("playoff_year"), "playoff_year", "left_anti"), "playoff_year")


def capped_batch(games: DataFrame, max_games: int | None = 12) -> DataFrame:
    """At most max_games games, newest playoff year first, then game id (byte order).

    None, zero or a negative cap means no cap. A top-k: every task keeps its
    best max_games rows before one small merge.
    """
    ordered = games.orderBy(F.col("playoff_year").desc(), F.col("game_id").asc())
    if max_games is None or max_games <= 0:
        return ordered
    return ordered.limit(int(max_games))


def feed_row_counts(raw: DataFrame) -> DataFrame:
    """(playoff_year, game_id, feed_rows): how many feed rows each game has, repeats included."""
    return feed_keys(raw).groupBy(*GAME_KEYS).agg(F.count(F.lit(1)).alias("feed_rows"))


def ingest_status(catalog: DataFrame, stored: DataFrame, raw: DataFrame) -> DataFrame:
    """For every catalog game: 'stored', 'fetchable' or 'no_feed', with its raw row count."""
    return game_status(catalog, stored, feed_row_counts(raw))


def game_status(catalog: DataFrame, stored: DataFrame, counts: DataFrame) -> DataFrame:
    """ingest_status for feed rows that are counted already (see feed_row_counts)."""
    flags = _as_game_keys(stored).withColumn("is_stored", F.lit(True))
    joined = catalog.join(flags, GAME_KEYS, "left").join(counts, GAME_KEYS, "left")
    rows = F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("is_stored"), F.lit("stored"))
        .when(rows > 0, F.lit("fetchable"))
        .otherwise(F.lit("no_feed"))
    )
    return joined.select(*GAME_KEYS, status.alias("status"), rows.alias("feed_rows"))
