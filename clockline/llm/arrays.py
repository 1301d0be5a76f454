"""Numpy views of Arrow text columns, and small array helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's start (plus the end); null reads as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    starts = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about `limit` text bytes, so that working arrays stay small."""
    for batch in batches:
        if batch.num_rows:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
            ends = np.unique(np.r_[np.searchsorted(size, np.arange(limit, size[-1] + limit, limit), "right"), len(size)])
            begin = 0
            for end in ends[ends > 0].tolist():
                yield batch.slice(begin, end - begin)
                begin = end


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes starts[i], starts[i] + 1, ... (counts[i] of them) for every i, end to end."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the length of each row."""
    offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of an Arrow list column and each row's start (plus the end); null reads as empty."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(counts)].astype(np.int64)
