"""Packing of tokenized documents into fixed-length sequences by the sum-of-squares rule.

A piece goes where the sum, over all gaps, of the squared number of open
sequences with that gap becomes smallest. This keeps the open gaps varied, so
later pieces find a gap that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.llm.arrays import list_column, ranges, slices, text_bytes
from clockline.llm.vocabulary import byte_bpe_ids, forget_chunks, with_end

#: Text bytes packed together. One shard leaves at most a few sequences unfilled out of thousands.
SHARD_BYTES = 48 << 20
#: Pieces handed over together; with 2048 tokens each they take 8 MB.
ROWS_AT_ONCE = 1024
PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids array<int>"


class SquaresPacker:
    """Open sequences by gap; `place` puts pieces in them and remembers the state for later calls."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.open = np.zeros(capacity + 1)  # open sequences per gap
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]  # their numbers

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each piece; longer pieces are placed first."""
        numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            size = int(lengths[i])
            gap = self._gap(size)
            if gap == self.capacity:
                number, self.made = self.made, self.made + 1
            else:
                number = self.at[gap].pop()
                self.open[gap] -= 1
            numbers[i], offsets[i] = number, self.capacity - gap
            if gap > size:
                self.at[gap - size].append(number)
                self.open[gap - size] += 1
        return numbers, offsets

    def _gap(self, size: int) -> int:
        if size == self.capacity:
            return size
        # Half the change of the sum of squares for each gap that may take the piece.
        change = self.open[: self.capacity - size] - self.open[size : self.capacity] + 1
        change[0] = 0.5 - self.open[size]  # filled exactly: no gap is left open
        change[self.open[size : self.capacity] == 0] = np.inf
        best = int(np.argmin(change))
        return size + best if change[best] < np.inf else self.capacity


def piece_lengths(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces per text and the length of every piece: only longer texts are cut, their first piece takes the rest."""
    pieces = np.maximum(-(-counts // capacity), 1)
    lengths = np.full(int(pieces.sum()), capacity, np.int64)
    lengths[np.cumsum(pieces) - pieces] = counts - (pieces - 1) * capacity
    return pieces, lengths


def _pack(batches: Iterator[pa.RecordBatch], model: bytes, end_id: int, capacity: int, keep_chunks: bool) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    packer, shard = SquaresPacker(capacity), TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text", 16 << 20):
        encoded = []
        for part in slices(iter([batch]), "text", 2 << 20):
            encoded.append(with_end(*byte_bpe_ids(model, *text_bytes(part.column("text"))), end_id))
            pa.default_memory_pool().release_unused()  # else Arrow keeps the working arrays of every part
        ids, counts = (np.concatenate(arrays) for arrays in zip(*encoded))
        del encoded
        pieces, lengths = piece_lengths(counts, capacity)
        numbers, offsets = packer.place(lengths)
        row, piece = np.repeat(np.arange(len(counts)), pieces), ranges(np.zeros(len(counts), np.int64), pieces)
        begin = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(counts) - counts, pieces)
        placed = pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(begin), pa.array(lengths), pa.array(shard + numbers), pa.array(offsets), list_column(ids, lengths)],
            ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"],
        )
        del ids
        for first in range(0, len(lengths), ROWS_AT_ONCE):
            yield placed.slice(first, ROWS_AT_ONCE)
        del placed
        pa.default_memory_pool().release_unused()
    if not keep_chunks:
        forget_chunks()


def pack_documents(docs: DataFrame, model: bytes, end_id: int, capacity: int = 2048, keep_chunks: bool = True) -> DataFrame:
    """Encode and pack (doc_id, text, ...): one row per piece with its token ids and its place.

    Documents are dealt evenly over shards of about SHARD_BYTES of text, each
    packed by one task that streams over its rows. A null text is an empty one
    (the end id alone); repeated rows and null ids are packed like any other.
    Other columns are ignored, and an empty table gives no pieces. Workers
    remember encoded chunks from task to task; without `keep_chunks` they free
    that memory after each, for jobs that follow on the same executors.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / SHARD_BYTES))
    return (
        docs.select("doc_id", "text")
        .repartition(shards, F.xxhash64("doc_id", "text"))
        .mapInArrow(partial(_pack, model=model, end_id=end_id, capacity=capacity, keep_chunks=keep_chunks), PIECES)
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: (sequence_id, ids, doc_ids) with the pieces in their places."""
    rows = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(rows.alias("rows")).select(
        "sequence_id", F.flatten("rows.ids").alias("ids"), F.col("rows.doc_id").alias("doc_ids")
    )
