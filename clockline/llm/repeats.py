"""Removal of long passages that occur more than once, exactly, over a whole corpus.

A document's bytes are read as overlapping windows. Each window is known by
the lowest hash of the short strings inside it, so equal windows meet in one
place however far apart their documents are, and neighbours mostly share a
key: runs of them travel as one segment. Segments that are equal as a whole
are settled by their digest. Where different segments share a key, a suffix
array over their bytes, with common prefixes, finds the equal windows. Keys
that very many different segments share, such as those of a short phrase that
most documents hold, are too large for one array: their windows are counted one
by one by digest, which Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from clockline.llm.arrays import ranges, slices, text_bytes
from clockline.llm.columns import packed, unpacked
from clockline.llm.components import saved
from clockline.llm.suffixes import common_prefixes, suffix_array

#: Length of a repeat in bytes, and of the strings whose lowest hash names a window.
WINDOW, SEED = 200, 56
#: Bytes of segments in one suffix array.
SHARD_BYTES = 2 << 20
#: Different segments of one key that still share a suffix array.
CROWD = 10_000

_RANDOM = np.random.default_rng(20240229)
BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 5


def powers(n: int, base: int = BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class RollingHash:
    """Hashes of any ranges of a byte string, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        up = powers(len(data) + 1)
        self.down = powers(len(data) + 1, pow(BASE, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * up[:-1], out=self.sums[1:])

    def __call__(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])


def sliding(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """np.minimum or np.maximum over every `reach` neighbouring values, by doubling."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with the same key: (key, digest, row, start, n, twice)."""
    seed = min(SEED, window)
    for batch in slices(batches, "text", 1 << 20):
        data, starts = text_bytes(batch.column("text"))
        if len(data) < window:
            continue
        rolling = RollingHash(data)
        seeds = rolling(slice(0, len(data) - seed + 1), slice(seed, len(data) + 1))
        left = window - seed + 1  # strings in a window
        low = sliding(np.minimum, seeds, left)
        size = np.diff(starts)
        document = np.repeat(np.arange(len(size)), np.maximum(size - window + 1, 0))
        at = np.arange(len(document)) + np.repeat(starts[:-1] - np.r_[0, np.cumsum(np.maximum(size - window + 1, 0))[:-1]], np.maximum(size - window + 1, 0))
        if not len(at):
            continue
        key = low[at]
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])])
        count = np.diff(np.r_[first, len(at)])
        begin, document = at[first], document[first]
        digest = rolling(begin, begin + count + window - 1)
        # A segment that holds its key's string twice may repeat itself.
        edge = np.zeros(left - 1, np.uint64)
        used = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, low, edge]), left) == seeds)
        low_at, high_at = np.searchsorted(used, begin), np.searchsorted(used, begin + count + left - 1)
        near = high_at - low_at
        same = np.r_[0, np.cumsum(seeds[used[ranges(low_at, near)]] == np.repeat(key[first], near))]
        ends = np.cumsum(near)
        twice = same[ends] - same[ends - near] > 1
        columns = [pa.array(key[first].view(np.int64)), pa.array(digest.view(np.int64)), batch.column("row").take(pa.array(document)), pa.array((begin - starts[document]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(twice)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "digest", "row", "start", "n", "twice"])


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of open segments, cut out of their documents: (key, row, start, n, open, bytes)."""
    names = ["key", "row", "start", "n", "open", "bytes"]
    for batch in batches:
        out: list[tuple] = []
        for row, text, segments in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "segments"))):
            data = text.encode()
            out += [(s["key"], row, s["start"], s["n"], s["open"], data[s["start"] : s["start"] + s["n"] + window - 1]) for s in segments]
        if out:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed segments: (digest, row, start, open)."""
    for batch in batches:
        for row, text, segments in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "segments"))):
            rolling = RollingHash(np.frombuffer(text.encode(), np.uint8))
            count = np.array([s["n"] for s in segments])
            begin = ranges(np.array([s["start"] for s in segments]), count)
            columns = [
                pa.array(rolling(begin, begin + window).view(np.int64)),
                pa.array(np.full(len(begin), row)),
                pa.array(begin.astype(np.int32)),
                pa.array(np.repeat([s["open"] for s in segments], count)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "row", "start", "open"])


def _counted(texts: DataFrame, unsettled: DataFrame, window: int) -> DataFrame:
    """Repeated windows (row, start, n) of crowded keys; no task holds all windows of a key."""
    windows = texts.join(unsettled, "row").mapInArrow(partial(_windows, window=window), "digest long, row long, start int, open boolean")
    windows = saved(windows, "windows")
    often = windows.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1")
    return windows.where("open").join(often, "digest", "left_semi").select("row", "start", F.lit(1).alias("n"))


def equal_windows(pieces: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, position) of every window that another piece or position holds too, among the first n of each piece."""
    data, starts = text_bytes(pieces["bytes"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    size, count = np.diff(starts), pieces["n"].to_numpy()
    place = np.arange(len(data)) + np.repeat(np.arange(len(size)), size)
    text = np.zeros(len(data) + len(size), np.int64)  # a 0 ends each piece
    text[place] = data.astype(np.int64) + 1
    order = suffix_array(text)
    common = common_prefixes(text, order)
    begin = starts[:-1] + np.arange(len(size))
    piece = np.full(len(text), -1)
    piece[ranges(begin, count)] = np.repeat(np.arange(len(size)), count)
    group = np.cumsum(common < window)
    own = piece[order] >= 0
    often = np.bincount(group[own], minlength=group[-1] + 1) > 1
    at = np.sort(order[own & often[group]])
    return piece[at], at - begin[piece[at]]


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of open segments, which arrive sorted by key; whole keys share a suffix array."""
    held: list[pa.RecordBatch] = []
    size = 0

    def found(rows: pa.Table) -> pa.RecordBatch:
        piece, at = equal_windows(rows, window)
        known = rows["open"].to_numpy()[piece]
        piece, at = piece[known], at[known]
        first = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else np.zeros(0, np.int64)
        count = np.diff(np.r_[first, len(at)])
        start = rows["start"].to_numpy()[piece[first]] + at[first]
        return pa.RecordBatch.from_arrays([pa.array(rows["row"].to_numpy()[piece[first]]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], ["row", "start", "n"])

    for batch in slices(batches, "bytes", SHARD_BYTES // 2):
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size >= SHARD_BYTES:
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if end:
                yield found(rows.slice(0, end))
                held = rows.slice(end).combine_chunks().to_batches()
                size = sum(b.column("bytes").slice(0).nbytes for b in held)
    if held:
        yield found(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, window: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """`docs` with a column `spans`: the byte ranges of `text` that are covered by repeated strings of `window` bytes.

    A string counts as repeated when it also starts anywhere else, in the same
    document or another, judged on the text as given. Spans are in order and
    apart from each other. Null and empty texts have none; of repeated rows
    each has the other as its copy. All columns of `docs` are kept. `crowd`
    sets how work is split, not what is found.
    """
    rows = docs.withColumn("_row", F.xxhash64(*[c for c in ("doc_id",) if c in docs.columns], "text"))
    texts = rows.where(F.octet_length("text") >= window).select(F.col("_row").alias("row"), "text")
    segments = texts.mapInArrow(partial(_segments, window=window), "key long, digest long, row long, start int, n int, twice boolean")
    segments = saved(_settled(segments, crowd), "segments")
    ranges_of = F.collect_list(F.struct("key", "start", "n", "open"))
    unsettled = segments.where("first and mixed and not crowded").groupBy("row").agg(ranges_of.alias("segments"))
    pieces = texts.join(unsettled, "row").mapInArrow(
        partial(_pieces, window=window), "key long, row long, start int, n int, open boolean, bytes binary"
    )
    matched = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_match, window=window), "row long, start int, n int")
    covered = segments.where("not open").select("row", "start", "n").union(matched)
    crowded = segments.where("first and crowded")
    if not crowded.isEmpty():
        covered = covered.union(_counted(texts, crowded.groupBy("row").agg(ranges_of.alias("segments")), window))
    covered = covered.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "n")).alias("_windows"))
    return _merged(rows.join(covered, "_row", "left"), window)


def _settled(segments: DataFrame, crowd: int) -> DataFrame:
    """Segments that matter: open (its digest occurs once), first of its digest, mixed and crowded.

    Mixed are segments whose key has several digests, and those that may repeat
    themselves; crowded are those whose key has more than `crowd` digests.
    """
    key = Window.partitionBy("key")
    order = key.orderBy("digest")
    same = lambda other: F.coalesce(other == F.col("digest"), F.lit(False))
    before, after = same(F.lag("digest").over(order)), same(F.lead("digest").over(order))
    marked = segments.select("key", "row", "start", "n", "twice", (~before & ~after).alias("open"), (~before).alias("first"))
    marked = marked.withColumn("digests", F.count_if("first").over(key))
    return marked.select(
        "key", "row", "start", "n", "open", "first",
        (F.col("twice") | (F.col("digests") > 1)).alias("mixed"), (F.col("digests") > crowd).alias("crowded"),
    ).where("mixed or not open")


def merged_spans(column: pa.Array, window: int) -> pa.Array:
    """Byte spans (start, end), in order and apart from each other, covered by lists of windows (start, n)."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    windows = column.flatten()
    line = np.repeat(np.arange(len(counts)), counts) << 32  # one number line for all rows
    start = line + windows.field("start").to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], (start + windows.field("n").to_numpy() + window - 1)[order]
    reach = np.maximum.accumulate(end) if len(end) else end
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]]) if len(start) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    low = (1 << 32) - 1
    spans = [pa.array((x & low).astype(np.int32)) for x in (start[first], reach[last])]
    offsets = np.searchsorted(start[first] >> 32, np.arange(len(counts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(spans, ["start", "end"]))


def _merged(rows: DataFrame, window: int) -> DataFrame:
    """Turn the column _windows into `spans`."""
    kept = [f for f in rows.schema if f.name not in ("_row", "_windows")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, merged_spans(batch.column("_windows"), window)], [*(f.name for f in kept), "spans"])

    spans = StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])))
    return rows.drop("_row").mapInArrow(run, StructType([*kept, spans]))


def cut(text: str | None, spans: list[dict]) -> bytes:
    """The bytes of `text` outside `spans`."""
    data, at, kept = (text or "").encode(), 0, []
    for span in spans:
        kept.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with every repeated string of `window` bytes or more taken out of `text`.

    A character that loses some of its bytes goes as a whole. Texts that
    nothing remains of are kept as empty ones; null stays null.
    """
    rows = packed(docs, [c for c in ("doc_id", "text") if c in docs.columns])
    schema = rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
            text = pa.array([cut(t, s).decode(errors="ignore") if s else t for t, s in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([text if f.name == "text" else batch.column(f.name) for f in schema], schema.names)

    return unpacked(repeated_spans(rows, window).mapInArrow(run, schema), docs.columns)


def repeat_digests(spans: DataFrame) -> DataFrame:
    """Per document: bytes in all, removed bytes, removed runs and the sha256 of what remains."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
            size = [len((t or "").encode()) for t in texts]
            removed = [sum(x["end"] - x["start"] for x in s) for s in found]
            digest = [sha256(cut(t, s)).hexdigest() for t, s in zip(texts, found)]
            columns = [pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array([len(s) for s in found], pa.int64()), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return spans.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
