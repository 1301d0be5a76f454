"""Exact top-k search over integer vectors with a bit-sliced index.

The index keeps one bitmap per attribute and bit. For a query, the bitmaps of
the leading bits are added with carry-save steps, weighted by the query's
values, into a bit-sliced score. Rows are taken from the most significant
slice downward; every row that the dropped low bits could still lift into the
result is then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockline.llm.arrays import list_values, ranges

#: Rows of one index block, and queries that visit a block together.
BLOCK_ROWS, QUERY_ROWS = 65536, 256
#: Low bits that the index leaves out of every attribute; the exact step makes up for them.
DROPPED = 3
SCALE = 256
#: Values beyond this, either way, count as this one.
LARGEST = 1 << 60


class BitSlices:
    """Bit-sliced index of the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.largest = rows, int(np.abs(rows).max(initial=0))
        self.floats = rows.astype(np.float64)
        self.low = int(rows.min(initial=0)) >> DROPPED
        coarse = (rows >> DROPPED) - self.low
        self.bits = max(1, int(coarse.max(initial=0)).bit_length())
        width = -(-len(rows) // 64) * 8
        self.maps = np.zeros((rows.shape[1], self.bits, width), np.uint8)
        for bit in range(self.bits):
            packed = np.packbits((coarse.T >> bit & 1).astype(bool), axis=1, bitorder="little")
            self.maps[:, bit, : packed.shape[1]] = packed
        self.maps = self.maps.view(np.uint64)
        self.known = np.packbits(np.arange(width * 8) < len(rows), bitorder="little").view(np.uint64)

    def top(self, query: np.ndarray, k: int, skip: int = -1) -> np.ndarray:
        """All rows that may be among the k best by inner product with `query`, row `skip` left aside."""
        known = self.known.copy()
        if skip >= 0:
            known[skip // 64] &= ~(np.uint64(1) << np.uint64(skip % 64))
        slices = self._sum(query)
        # How far the dropped bits can move the scores of any two rows apart, in units of the sliced score.
        slack = int(np.abs(query).sum()) * ((1 << DROPPED) - 1) >> DROPPED
        return self._select(slices, known, k, slack + 1)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the nearest number that fits."""
        if self.largest * int(np.abs(query).sum()) < 1 << 53:
            return (self.floats[rows] @ query).astype(np.int64)
        products = self.rows[rows].astype(object) @ query.astype(object)
        return np.clip(products, -(1 << 63), (1 << 63) - 1).astype(np.int64)

    def _sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bit slices of sum(weight * attribute), up to a constant: a subtracted attribute counts down from its top value."""
        terms: dict[int, list[tuple[int, int, bool]]] = {}
        for attribute, weight in enumerate(weights.tolist()):
            place = 0
            while weight:
                if weight & 1:  # digits 1 and -1, no two side by side
                    digit = 2 - weight % 4
                    weight -= digit
                    for bit in range(self.bits):
                        terms.setdefault(place + bit, []).append((attribute, bit, digit < 0))
                weight, place = weight >> 1, place + 1
        slices, carried, place = [], [], 0
        while carried or place <= max(terms, default=-1):
            attributes, bits, down = (np.array(x, np.int64) for x in zip(*terms[place])) if place in terms else [np.zeros(0, np.int64)] * 3
            maps = self.maps[attributes, bits]
            maps ^= -down.astype(np.int64).view(np.uint64)[:, None]
            maps, carried = np.concatenate([maps, *carried]), []
            while len(maps) > 1:  # three bitmaps become a sum and a carry
                third = max(1, len(maps) // 3)
                a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                half = a ^ b
                carried.append((a & b) | (half & c) if len(c) else a & b)
                maps = np.concatenate([half ^ c if len(c) else half, maps[3 * third :]])
            slices.append(maps[0] if len(maps) else np.zeros_like(self.known))
            place += 1
        return slices

    def _select(self, slices: list[np.ndarray], known: np.ndarray, k: int, slack: int) -> np.ndarray:
        """Rows whose sliced score is at least the k-th best score less `slack`."""
        above, level, kth = np.zeros_like(known), known, 0
        for place in range(len(slices) - 1, -1, -1):  # the k-th best score, bit by bit
            upper = level & slices[place]
            if int(np.bitwise_count(above | upper).sum()) >= k:
                level, kth = upper, kth | 1 << place
            else:
                above, level = above | upper, level & ~slices[place]
        bound = max(0, kth - slack)
        above, level = np.zeros_like(known), known
        for place in range(len(slices) - 1, -1, -1):  # all rows at or over the bound
            if bound >> place & 1:
                level = level & slices[place]
            else:
                above, level = above | level & slices[place], level & ~slices[place]
        return np.flatnonzero(np.unpackbits((above | level).view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, filled up with zeros."""
    values, starts = list_values(column.combine_chunks())
    counts, out = np.diff(starts), np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), counts), ranges(np.zeros(len(column), np.int64), counts)] = values
    return out


def _search(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The k best rows of one block for each query that visits it."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if left.num_rows and right.num_rows:
        # Smaller ids first, so that a stable order settles ties.
        right = right.sort_by("vec_id")
        ids, queries = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        width = max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (left, right))
        rows, asked = _matrix(right["v"], width), _matrix(left["v"], width)
        index = BitSlices(rows)
        own = right["row"].to_numpy()
        for query, number, vector in zip(queries, left["row"].to_numpy(), asked):
            at = np.flatnonzero(own == number)
            found = index.top(vector, k, int(at[0]) if len(at) else -1)
            scores = index.scores(found, vector)
            best = np.argsort(~scores, kind="stable")[:k]  # ~x falls as x grows, without overflow
            out.append((np.full(len(best), number), np.full(len(best), query), ids[found[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with v = floor(scale * component); rows that are null or hold null or non-finite components go."""
    x = F.col("embedding")
    largest = F.lit(float(LARGEST))
    value = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, largest), -largest)).cast("long")
    sound = x.isNotNull() & F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(sound & F.col("vec_id").isNotNull()).select("vec_id", F.transform(x, value).alias("v"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each vector that `is_query` holds for, its k best others by integer inner product: query_id, rank, vec_id, score.

    Exact; ties go to the smaller vec_id. Vectors without a finite value in
    every component take no part. Repeated ids are rows of their own, each
    repeat being a candidate for the other. Shorter vectors count as filled up
    with zeros. Every block of the index is visited by every block of queries.
    """
    rows = quantised(vectors)
    total, asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, visits = -(-total // BLOCK_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    # A row's number tells repeats of an id apart.
    repeat = Window.partitionBy("vec_id").orderBy("v")
    rows = rows.withColumn("row", F.xxhash64("vec_id", F.row_number().over(repeat)))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where(is_query).withColumn("visit", F.pmod("row", F.lit(visits)).cast("int")).withColumn("block", spread(blocks))
    right = rows.withColumn("block", F.pmod(F.shiftright("row", 20), F.lit(blocks)).cast("int")).withColumn("visit", spread(visits))
    found = left.groupBy("block", "visit").cogroup(right.groupBy("block", "visit")).applyInArrow(
        lambda a, b: _search(a, b, k), "row long, query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
