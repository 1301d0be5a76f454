"""The game catalog and every game's ingest status, kept current while listing rows stream in."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clockline.operators import catalog as ct
from clockline.params import DEFAULT_SEASONS, SeasonRange
from clockline.sources.store import BATCH, write_batch
from clockline.sources.workspace import raise_unless_missing
from clockline.streaming.feed_stream import DRAIN

CATALOG_SCHEMA = "playoff_year long, game_id string, _batch long"
STATUS_SCHEMA = "playoff_year long, game_id string, status string, feed_rows long, _batch long"


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", table).parquet(table)
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], schema)


def listing_handler(spark: SparkSession, catalog_table: str, status_table: str, stored: DataFrame, counts: DataFrame, seasons: SeasonRange):
    """foreachBatch handler that adds the games which earlier batches had not listed.

    Both tables are written by batch id, and a batch looks only at those before
    it, so one that is replayed after a stop replaces its own rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = _read(spark, catalog_table, CATALOG_SCHEMA).where(F.col(BATCH) < batch_id)
        games = ct.game_catalog(batch, seasons).join(known, ct.GAME_KEYS, "left_anti").persist()
        try:
            if not games.isEmpty():
                write_batch(ct.game_status(games, stored, counts), status_table, batch_id)
                # The catalog last: a game counts as known once its status is there.
                write_batch(games, catalog_table, batch_id)
        finally:
            games.unpersist()

    return handle


def start_listing_updates(
    stream: DataFrame, catalog_table: str, status_table: str, stored: DataFrame, counts: DataFrame, checkpoint: str,
    seasons: SeasonRange = DEFAULT_SEASONS, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the catalog and the ingest status of all listed games current.

    `stored` holds (Season, game_id) keys and `counts` the feed rows of each
    game (see catalog.feed_row_counts). Each batch that lists new games reads
    both, so pass written tables rather than queries over the feed.
    """
    handler = listing_handler(stream.sparkSession, catalog_table, status_table, stored, counts, seasons)
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


def read_listed_games(spark: SparkSession, catalog_table: str) -> DataFrame:
    """The catalog as far as listing rows have arrived."""
    return _read(spark, catalog_table, CATALOG_SCHEMA).drop(BATCH)


def read_listing_status(spark: SparkSession, status_table: str) -> DataFrame:
    """Every listed game's status."""
    return _read(spark, status_table, STATUS_SCHEMA).drop(BATCH)
