"""Checksums of token lists and texts, for comparing results without moving them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clockline.llm.arrays import list_values


def with_ids_crc32(df: DataFrame, ids: str) -> DataFrame:
    """Replace the list column `ids` by ids_crc32: the crc32 of its values as little-endian unsigned 32-bit integers."""
    kept = [c for c in df.columns if c != ids]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, starts = list_values(batch.column(ids))
            data, at = memoryview(np.ascontiguousarray(values, "<u4")).cast("B"), (starts * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != ids)
    return df.mapInArrow(checksum, f"{schema}, ids_crc32 long")
