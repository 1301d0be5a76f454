"""Near-duplicate vectors: a navigable small-world graph per shard, searched by every vector of the same label.

Each shard's graph is built once and kept in a table. All vectors of a label
then visit all its shards. A search widens its beam while the beam holds
nothing but links, and the graph's starting width is the first at which
vectors of its own and of another shard find the partners that an exact scan
finds, be they many or few. Beams too wide to pay give way to an exact scan.
Every reported link is checked in double precision.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.llm.arrays import list_values
from clockline.llm.components import components, forest, saved

#: Vectors per graph, and vectors that visit a graph together.
SHARD_ROWS, VISIT_ROWS = 16384, 8192
#: Links per node of the graph, and the beam width while building.
DEGREE, BUILD_WIDTH = 12, 32
#: Share of its partners that a vector finds on average in the audit, and the vectors looked at for each size of group.
AUDIT_RECALL, AUDIT_ROWS = 0.99, 128
#: Wider beams than this, or than this share of a large graph, cost more than comparing with every vector.
WIDEST, WIDEST_SHARE = 64, 1 / 64


def beam(graph: np.ndarray, vectors: np.ndarray, asked: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` most similar nodes found for each row of `asked`, best first, with their similarity (-1 and -inf: none)."""
    n, rows = len(asked), np.arange(len(asked))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    entry = entry.reshape(n, -1)
    seen[rows, entry] = True
    found = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    fresh = np.zeros((n, width), bool)
    while True:
        close = np.einsum("qmd,qd->qm", vectors[entry], asked)
        close[entry < 0] = -np.inf
        near, found = np.concatenate([near, close], 1), np.concatenate([found, entry], 1)
        fresh = np.concatenate([fresh, entry >= 0], 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        near, found, fresh = near[rows, best], found[rows, best], fresh[rows, best]
        if not fresh.any():
            return found, near
        # The best nodes not yet looked at, more at once in a wide beam.
        step = np.argsort(~fresh, axis=1, kind="stable")[:, : max(4, width // 8)]
        nodes = np.where(fresh[rows, step], found[rows, step], -1)
        fresh[rows, step] = False
        entry = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(n, -1)
        entry = np.sort(entry, axis=1)  # a node reached twice counts once
        entry[:, 1:][entry[:, 1:] == entry[:, :-1]] = -1
        entry[seen[rows, entry]] = -1
        seen[rows, entry] = True


def diverse(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, best first, those closer to the row than to any candidate kept before."""
    points = vectors[found]
    between = np.einsum("qad,qbd->qab", points, points)
    kept = np.zeros(found.shape, bool)
    for i in range(found.shape[1]):
        rival = np.where(kept, between[:, i], -np.inf).max(1)
        kept[:, i] = (found[:, i] >= 0) & (near[:, i] >= rival) & (kept.sum(1) < degree)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :degree]  # then fill up with the best of the rest
    return np.take_along_axis(found, order, 1)


class SmallWorld:
    """Layered navigable graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        draw = np.random.default_rng(seed).random(len(vectors))
        level = np.floor(-np.log(1 - draw) / np.log(DEGREE)).astype(int)
        order = np.argsort(-level, kind="stable")
        sizes = [int((level >= i).sum()) for i in range(level.max(initial=0), -1, -1)]
        self.layers: list[np.ndarray] = []  # from the top: neighbours of each node, -1 for none
        for size in [s for s in sizes if s > DEGREE] or [len(vectors)]:
            self.layers.append(self._layer(order[:size]))

    def _layer(self, nodes: np.ndarray) -> np.ndarray:
        graph = np.full((len(self.vectors), 2 * DEGREE), -1)
        for begin in range(0, len(nodes), 256):
            new = nodes[begin : begin + 256]
            points = self.vectors[new]
            inside = points @ points.T
            np.fill_diagonal(inside, -np.inf)
            top = np.argsort(-inside, axis=1)[:, :BUILD_WIDTH]
            near, found = np.take_along_axis(inside, top, 1), new[top]
            if begin:
                entry = self.descend(points) if self.layers else np.repeat(nodes[None, :1], len(new), 0)
                entry = np.where(np.isin(entry, nodes[:begin]), entry, nodes[0])
                more, close = beam(graph, self.vectors, points, entry, BUILD_WIDTH)
                near, found = np.concatenate([near, close], 1), np.concatenate([found, more], 1)
                best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
                near, found = np.take_along_axis(near, best, 1), np.take_along_axis(found, best, 1)
            found = np.where(np.isfinite(near), found, -1)
            self._link(graph, new, diverse(self.vectors, found, near, DEGREE))
        return graph

    def _link(self, graph: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Add links both ways; a node with too many keeps a diverse choice."""
        a, b = np.repeat(new, chosen.shape[1]), chosen.ravel()
        a, b = a[b >= 0], b[b >= 0]
        touched = np.unique(np.r_[a, b])
        old = graph[touched]
        pairs = np.stack([np.r_[a, b, np.repeat(touched, old.shape[1])], np.r_[b, a, old.ravel()]], 1)
        pairs = np.unique(pairs[pairs[:, 1] >= 0], axis=0)
        near = np.einsum("ij,ij->i", self.vectors[pairs[:, 0]], self.vectors[pairs[:, 1]])
        pairs, near = pairs[o := np.lexsort((-near, pairs[:, 0]))], near[o]
        first = np.searchsorted(pairs[:, 0], touched)
        rank = np.arange(len(pairs)) - first[np.searchsorted(touched, pairs[:, 0])]
        keep = rank < 4 * DEGREE
        row = np.searchsorted(touched, pairs[:, 0])
        wide, close = np.full((len(touched), 4 * DEGREE), -1), np.full((len(touched), 4 * DEGREE), -np.inf, np.float32)
        wide[row[keep], rank[keep]], close[row[keep], rank[keep]] = pairs[keep, 1], near[keep]
        full = wide[:, 2 * DEGREE] >= 0
        if full.any():
            wide[full, : 2 * DEGREE] = diverse(self.vectors, wide[full], close[full], 2 * DEGREE)
        graph[touched] = wide[:, : 2 * DEGREE]

    def descend(self, asked: np.ndarray) -> np.ndarray:
        """A close node on the last finished layer for each row."""
        entry = np.repeat(np.flatnonzero(self.layers[0][:, 0] >= 0)[None, :1], len(asked), 0)
        for graph in self.layers:
            entry = beam(graph, self.vectors, asked, entry, 4)[0][:, :1]
        return entry

    @property
    def widest(self) -> float:
        return max(WIDEST, WIDEST_SHARE * len(self.vectors))

    def links(self, asked: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of asked, node) with similarity of about `least` or more."""
        out, size = [(np.zeros(0, int), np.zeros(0, int))], len(self.vectors)
        asked, rows = asked.astype(np.float32), np.arange(len(asked))
        if size > 2 * DEGREE:  # else hardly a graph
            entry = np.full((len(asked), 1), np.flatnonzero(self.layers[0][:, 0] >= 0)[0])
        while len(rows):
            if size <= 2 * DEGREE or width > self.widest:
                out += [(rows[begin + r], c) for begin, near in self.scan(asked[rows], least) for r, c in [np.nonzero(near)]]
                break
            wide, left = width, []
            block = max(8, 256 * 32 // wide)
            for begin in range(0, len(rows), block):
                part, at = rows[begin : begin + block], entry[begin : begin + block]
                at = self.descend(asked[part]) if len(self.layers) > 1 and width < 4 * BUILD_WIDTH else at
                found, near = beam(self.layers[-1], self.vectors, asked[part], at, wide)
                over = near >= least - 1e-4
                more = over[:, -1]  # nothing but links: look further
                r, c = np.nonzero(over & ~more[:, None])
                out.append((part[r], found[r, c]))
                left.append((part[more], found[more][:, :32]))
            rows, entry = (np.concatenate(x) for x in zip(*left))
            width *= 4
        return tuple(np.concatenate(x) for x in zip(*out))

    def scan(self, asked: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks of rows of `asked`: the first row, and for each row which nodes an exact comparison links."""
        for begin in range(0, len(asked), 512):
            yield begin, asked[begin : begin + 512] @ self.vectors.T >= least - 1e-4

    def audited_width(self, least: float, guests: np.ndarray) -> int:
        """The first beam width at which vectors with partners find AUDIT_RECALL of them on average.

        The graph's own vectors and `guests`, which it does not hold, are
        judged apart, and so are members of small and of large groups: none
        can make up for what others miss. A vector is no partner of itself.
        Vectors are drawn until AUDIT_ROWS members of the smallest groups are
        found, or none are left.
        """
        samples, draw = [], np.random.default_rng(11)
        for asked, own in ((self.vectors, 1), (guests.astype(np.float32), 0)):
            drawn, partners = draw.permutation(len(asked)), np.zeros(0, int)
            for _, near in self.scan(asked[drawn], least):
                partners = np.r_[partners, near.sum(1) - own]
                if ((partners > 0) & (partners < 4)).sum() >= AUDIT_ROWS:
                    break
            size = np.where(partners > 0, np.log2(np.maximum(partners, 1)) // 2, -1)
            for group in np.unique(size[size >= 0]):
                sample = np.flatnonzero(size == group)[:AUDIT_ROWS]
                place = drawn[sample]
                samples.append((asked[place], partners[sample], place if own else np.full(len(sample), -1)))
        width = 16
        for asked, partners, place in samples:
            while width <= self.widest:
                a, b = self.links(asked, least, width)
                found = np.bincount(a[place[a] != b], minlength=len(asked))
                if np.minimum(found / partners, 1).mean() >= AUDIT_RECALL:
                    break
                width *= 2
        return width


def unit_vectors(table: pa.Table) -> np.ndarray:
    rows = list_values(table["v"].combine_chunks())[0].reshape(table.num_rows, -1).astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _build(table: pa.Table, least: float) -> pa.Table:
    table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    vectors, guest = unit_vectors(table), table["guest"].to_numpy()
    table, graph = table.filter(pa.array(~guest)), SmallWorld(vectors[~guest])
    out = io.BytesIO()
    rows = list_values(table["v"].combine_chunks())[0].reshape(table.num_rows, -1)
    np.savez(out, rows=rows, ids=table["vec_id"].to_numpy(), own=table["row"].to_numpy(), width=graph.audited_width(least, vectors[guest]), **{f"layer{i}": x.astype(np.int32) for i, x in enumerate(graph.layers)})
    return pa.table({"label": table["label"][:1], "shard": table["shard"][:1], "graph": pa.array([out.getvalue()], pa.binary())})


def _visit(graphs: pa.Table, asked: pa.Table, least: float) -> pa.Table:
    """Links of the visiting vectors in one graph, as counts per vector and a spanning forest of the links."""
    names, empty = ["row", "vec_id", "n_links", "root"], np.zeros(0, np.int64)
    if not graphs.num_rows or not asked.num_rows:
        return pa.table([empty] * 4, names=names)
    held = np.load(io.BytesIO(graphs["graph"][0].as_py()))
    graph = SmallWorld.__new__(SmallWorld)
    base = held["rows"].astype(np.float64)
    base /= np.sqrt(np.einsum("ij,ij->i", base, base))[:, None]
    graph.vectors = base.astype(np.float32)
    graph.layers = [held[f"layer{i}"].astype(np.int64) for i in range(sum(k.startswith("layer") for k in held))]
    vectors, own, ids = unit_vectors(asked), asked["row"].to_numpy(), asked["vec_id"].to_numpy()
    a, b = graph.links(vectors, least, int(held["width"]))
    sure = (np.einsum("ij,ij->i", vectors[a], base[b]) >= least) & (own[a] != held["own"][b])
    a, b = a[sure], b[sure]
    rows, at = np.unique(np.r_[own, held["own"]], return_index=True)
    names_of = np.r_[ids, held["ids"]][at]
    order = np.lexsort((rows, names_of))  # so that the smallest node is the smallest id
    place = np.empty(len(rows), np.int64)
    place[order] = np.arange(len(rows))
    left, right = place[np.searchsorted(rows, own)], place[np.searchsorted(rows, held["own"])]
    root = forest(left[a], right[b], len(rows))
    counts = np.bincount(left[a], minlength=len(rows))
    used = np.flatnonzero((counts > 0) | (root != np.arange(len(rows))))
    return pa.table([rows[order][used], names_of[order][used], counts[used], rows[order][root[used]]], names=names)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Per row of (vec_id, embedding, label): n_links, component_id and kept.

    Two vectors link when their labels are equal and not null and their cosine
    is `least` or more. Vectors that are null, zero or hold null or non-finite
    components link with nothing. component_id is the smallest vec_id that
    links reach, kept marks that vector. Repeated ids are rows of their own;
    other columns are ignored; vectors are expected to have equal lengths.
    """
    x = F.col("embedding")
    sound = x.isNotNull() & F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))) & F.exists(x, lambda c: c != 0)
    sound = F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(sound).select("vec_id", "label", F.col("embedding").alias("v"))
    # Equal rows are told apart by a number of their own.
    rows = rows.groupBy("vec_id", "label", "v").count().select(
        "vec_id", "label", "v", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")
    ).withColumn("row", F.xxhash64("vec_id", "label", "v", "copy"))
    sizes = rows.groupBy("label").count().select(
        "label", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("shards"), F.ceil(F.col("count") / VISIT_ROWS).cast("int").alias("visits")
    )
    rows = rows.join(sizes, "label")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Each shard also sees the vectors of the one before it, to measure how well its graph serves vectors that it does not hold.
    home = F.pmod("row", "shards").cast("int")
    graphs = rows.withColumn("shard", F.explode(F.array_distinct(F.array(home, F.pmod(home + 1, F.col("shards"))))))
    graphs = graphs.select("vec_id", "label", "shard", "row", "v", (F.col("shard") != home).alias("guest"))
    graphs = saved(graphs.groupBy("label", "shard").applyInArrow(lambda t: _build(t, least), "label int, shard int, graph binary"), "graphs")
    asked = rows.withColumn("visit", F.pmod(F.shiftright("row", 20), F.col("visits")).cast("int")).withColumn("shard", spread("shards"))
    places = graphs.join(sizes, "label").withColumn("visit", spread("visits")).select("label", "shard", "visit", "graph")
    keys = ["label", "shard", "visit"]
    found = places.groupBy(*keys).cogroup(asked.select(*keys, "vec_id", "row", "v").groupBy(*keys)).applyInArrow(
        lambda g, a: _visit(g, a, least), "row long, vec_id long, n_links long, root long"
    )
    found = saved(found, "vector-links")
    names = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("row", "vec_id").agg(F.sum("n_links").alias("n_links"))
    # Components are sets of row numbers; each takes the smallest id of its rows.
    member = counts.join(names, counts["row"] == names["node"]).select("vec_id", "row", "n_links", "component")
    least_id = member.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    member = member.join(least_id, "component").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("vec_id").join(member, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
