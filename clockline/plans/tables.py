"""Input tables of the jobs: one Parquet table per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockline.operators.conform import unified_event_store
from clockline.sources.store import file_is, shard_health


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of tables (stored as <folder>/<name>.parquet)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store: current rows plus conformed rows of the older writer."""
    return unified_event_store(
        read_table(spark, folder, "stored_events"), read_table(spark, folder, "legacy_events")
    )


def readable_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table without its damaged files, which Spark then never opens."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    probed = shard_health(spark, path)
    bad = F.collect_list(F.when(~F.col("readable"), F.col("path")))
    damaged, sound = probed.agg(bad, F.min(F.when(F.col("readable"), F.col("path")))).first()
    if not damaged or sound is None:
        return spark.read.parquet(path)
    schema = spark.read.parquet(f"{path}/{sound}").schema
    return spark.read.schema(schema).parquet(path).where(~file_is(path, damaged))


def readable_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """event_store despite damaged files in either table."""
    return unified_event_store(
        readable_table(spark, folder, "stored_events"), readable_table(spark, folder, "legacy_events")
    )
