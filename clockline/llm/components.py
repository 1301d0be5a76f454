"""Connected components of a link table, on Spark and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.sources.workspace import job_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from Parquet in the shared working folder: cuts lineage and survives lost executors."""
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0..size-1 linked by (a[i], b[i]): the smallest node that each can reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of links (a, b): component is the smallest node that can be reached.

    Alternates two star steps until every node hangs on its component's
    smallest node. Each step shuffles a link table that never grows beyond one
    row per link, and combines minima before the shuffle.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == state or size[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        state = size
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(least).distinct(), "links")
