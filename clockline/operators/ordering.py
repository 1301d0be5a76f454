"""Ordering of small, bounded results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def ordered_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose size is bounded by a small key domain (buckets, seasons, seconds).

    A global orderBy samples its input in an extra job to pick range bounds;
    for a handful of aggregated rows, one partition sorted in place is cheaper.
    Use only after an aggregation over a small domain.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
