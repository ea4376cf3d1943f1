"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook; the pairs of codewords form a grid
of cells. A vector is stored in its nearest cell and visits further cells in
order of distance, as many as the target recall takes; what it meets there is
verified by cosine. Only counts and the links that hold a group together leave
a cell, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.llm.components import connected_components

COSINE = 0.93
RECALL = 0.99
CODEWORDS = 16  # of each half, at least
SAMPLE = 20_000

# Vectors of a cell are compared in blocks of about this many.
BLOCK = 2048


def codewords_for(rows: int, sample: int = SAMPLE) -> int:
    """Codewords of each half for a label of ``rows`` vectors.

    There are as many as give a cell about one block of a label, so what a
    vector meets in a cell doesn't grow with the table. A codeword needs some
    40 sample vectors to settle, which bounds their number.
    """
    return max(CODEWORDS, min(math.ceil(math.sqrt(rows / BLOCK)), sample // 40))


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how many cells a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to the codewords."""
        half = self.left.shape[1]
        return _distances(vectors[:, :half], self.left), _distances(vectors[:, half:], self.right)

    def nearest_cells(self, vectors: np.ndarray, visits: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``visits`` cells of each vector, nearest first, with their distances.

        Cells are taken from both sorted lists of codewords together: the pair
        of ranks (i, j) has (i + 1) * (j + 1) - 1 nearer ones, so only pairs
        with a small product can be among the nearest.
        """
        a, b = self.distances(vectors)
        order_a, order_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        i, j = np.meshgrid(np.arange(a.shape[1]), np.arange(b.shape[1]), indexing="ij")
        reach = (i + 1) * (j + 1) <= visits
        i, j = i[reach], j[reach]
        a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
        cells = np.empty((len(vectors), min(visits, len(i))), np.int64)
        distances = np.empty(cells.shape)
        step = max(1, 1_000_000 // len(i))
        for at in range(0, len(vectors), step):
            some = slice(at, at + step)
            sums = a[some][:, i] + b[some][:, j]
            best = np.argsort(sums, axis=1, kind="stable")[:, :visits]
            distances[some] = np.take_along_axis(sums, best, 1)
            cells[some] = np.take_along_axis(order_a[some], i[best], 1) * b.shape[1]
            cells[some] += np.take_along_axis(order_b[some], j[best], 1)
        return cells, distances

    def ranks(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each vector than the one given for it."""
        a, b = self.distances(vectors)
        rows = np.arange(len(vectors))
        limits = a[rows, cells // b.shape[1]] + b[rows, cells % b.shape[1]]
        b.sort(axis=1)
        return np.array([np.searchsorted(y, limit - x).sum() for x, y, limit in zip(a, b, limits, strict=True)], np.int64)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1)[None]


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by Lloyd's algorithm."""
    words = x[rng.choice(len(x), min(size, len(x)), replace=False)].copy()
    for _ in range(15):
        nearest = _distances(x, words).argmin(1)
        for k in range(len(words)):
            members = x[nearest == k]
            if len(members):
                words[k] = members.mean(0)
    return words


def fit_index(sample: np.ndarray, codewords: int, cosine: float, recall: float) -> MultiIndex:
    """Fit the codebooks to unit vectors and find how many cells reach the recall.

    The recall is that for pairs of exactly the threshold cosine, the hardest
    ones: each sample vector gets such a partner in a random direction.
    """
    rng = np.random.default_rng(7)
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex(_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng), 1)
    cells = len(index.left) * len(index.right)
    some = sample[rng.choice(len(sample), min(2000, len(sample)), replace=False)]
    side = rng.normal(size=some.shape)
    side -= (side * some).sum(1, keepdims=True) * some
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    partners = cosine * some + np.sqrt(1 - cosine**2) * side
    homes, _ = index.nearest_cells(partners, 1)
    visits = int(np.quantile(index.ranks(some, homes[:, 0]), recall, method="higher")) + 1
    return MultiIndex(index.left, index.right, min(visits, cells))


def _unit(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors of length 1 in double precision, padded with zeros to ``size``."""
    out = np.zeros((len(lists), size))
    lengths = lists.value_lengths().to_numpy()
    out[np.arange(size)[None] < lengths[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Links (side, place, side, place) that connect what the rows (0) and columns (1) of a matrix connect."""
    links = []
    rows_left, columns_left = linked.any(1), linked.any(0)
    while rows_left.any():
        root = int(rows_left.argmax())
        rows_left[root] = False
        queue = [(0, root)]
        while queue:
            side, at = queue.pop()
            new = np.flatnonzero(linked[at] & columns_left if side == 0 else linked[:, at] & rows_left)
            (columns_left if side == 0 else rows_left)[new] = False
            reached = [(1 - side, int(k)) for k in new]
            links += [(0, root, *node) for node in reached]
            queue += reached
    return links


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, codewords: int | None = None, sample: int = SAMPLE
) -> DataFrame:
    """Links and component of every vector of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, n_links and component_id, one row per row. Vectors link
    when their labels are equal and not null, their lengths are equal and
    their cosine is at least ``cosine``. Null and zero vectors, and those with
    null or non-finite components, link with nothing. Rows that repeat a
    vector are vectors of their own and link with each other. The codebooks
    are fitted on at most ``sample`` distinct vectors and grow with the largest
    label unless ``codewords`` is given; every vector is indexed and searched for.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        usable.alias("usable"),
        F.xxhash64(F.lit(1), "embedding").alias("h1"),
        F.xxhash64(F.lit(2), "embedding").alias("h2"),
    )
    names = ["label", "h1", "h2"]
    classes = rows.where("usable and vec_id is not null").groupBy(*names).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")
    )
    # A class needs a name of its own even where ids repeat.
    classes = stored(classes.withColumn("node", F.struct("id", "label", "h1", "h2")), "vector_classes")
    labels = classes.groupBy("label").agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("size"))
    rows_most, size = labels.agg(F.max("rows"), F.max("size")).first()
    codewords = codewords or codewords_for(rows_most or 0, sample)
    found = _linked(classes, size, cosine, recall, codewords, sample) if size else None
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("found"))
    parts = connected_components(found.where("b is not null").select("a", "b"))
    # Nodes order by id first, so the least node of a component has its least id.
    parts = parts.select("node", F.col("component.id").alias("component_id"))
    known = classes.select(*names, "node", "n", "id").join(counts, "node", "left").join(parts, "node", "left")
    known = known.select(
        *names,
        (F.coalesce("found", F.lit(0)) + F.col("n") - 1).alias("links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    joined = rows.select("vec_id", "usable", *names).join(known.withColumn("usable", F.lit(True)), ["usable", *names], "left")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _linked(classes: DataFrame, size: int, cosine: float, recall: float, codewords: int, sample: int) -> DataFrame:
    """For classes of equal vectors: (a, null, n) link counts, and (a, b, 0) links that span the components."""
    some = classes.orderBy(F.xxhash64("h1"), "h2").limit(sample).select("embedding").toArrow()
    index = fit_index(_unit(some["embedding"].combine_chunks(), size), codewords, cosine, recall)
    node = "struct<id: long, label: " + classes.schema["label"].dataType.simpleString() + ", h1: long, h2: long>"
    columns = f"node {node}, n long, embedding {classes.schema['embedding'].dataType.simpleString()}"
    n_cells = len(index.left) * len(index.right)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, 20_000 // index.visits)
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                cells, _ = index.nearest_cells(_unit(batch.column("embedding"), size), index.visits)
                take = pa.array(np.repeat(np.arange(len(batch)), index.visits + 1))
                # The first entry of each vector is its place in the index.
                cells = np.concatenate([cells[:, :1], cells], axis=1)
                visitor = np.ones(cells.shape, bool)
                visitor[:, 0] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(take) for c in ("node", "n", "embedding")]
                    + [pa.array(cells.reshape(-1).astype(np.int32)), pa.array(visitor.reshape(-1))],
                    ["node", "n", "embedding", "cell", "visitor"],
                )

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        unit = _unit(table["embedding"].combine_chunks(), size)
        visitor = table["visitor"].to_numpy()
        v, r = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        nodes, weights = table["node"].combine_chunks(), table["n"].to_numpy()
        order = pa.compute.rank(pa.compute.struct_field(nodes, "h1"), tiebreaker="dense").to_numpy().astype(np.int64)
        order = order * (len(order) + 1) + pa.compute.rank(
            pa.compute.struct_field(nodes, "h2"), tiebreaker="dense"
        ).to_numpy().astype(np.int64)
        linked = unit[v] @ unit[r].T >= cosine
        lengths = table["embedding"].combine_chunks().value_lengths().to_numpy()
        linked &= (lengths[v][:, None] == lengths[r][None]) & (order[v][:, None] != order[r][None])
        # Pairs that visit each other's cells count once, here if the visitor comes first.
        homes, home = np.unique(index.nearest_cells(unit[v], 1)[0][:, 0], return_inverse=True)
        column = np.full(n_cells, len(homes))
        column[homes] = np.arange(len(homes))
        met = np.zeros((len(v), len(r)), bool)
        some = np.flatnonzero(linked.any(0))
        for k in range(0, len(some), 1000):
            back, _ = index.nearest_cells(unit[r[some[k : k + 1000]]], index.visits)
            seen = np.zeros((len(back), len(homes) + 1), bool)
            np.put_along_axis(seen, column[back], True, 1)
            met[:, some[k : k + 1000]] = seen[:, home].T
        linked &= ~met | (order[v][:, None] < order[r][None])
        sums = [(v, linked @ weights[r]), (r, linked.T @ weights[v])]
        a, n = (np.concatenate(x) for x in zip(*sums, strict=True))
        a, n = a[n > 0], n[n > 0]
        spans = spanning_links(linked)
        sides = (v, r)
        a_links = np.array([sides[s][i] for s, i, _, _ in spans], np.int64)
        b_links = np.array([sides[s][i] for _, _, s, i in spans], np.int64)
        b = pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(b_links)])
        return pa.Table.from_arrays(
            [
                nodes.take(pa.array(np.concatenate([a, a_links]).astype(np.int64))),
                nodes.take(b),
                pa.array(np.concatenate([n, np.zeros(len(spans))]).astype(np.int64)),
            ],
            ["a", "b", "n"],
        )

    entries = classes.select("node", "n", "embedding").mapInArrow(visited, f"{columns}, cell int, visitor boolean")
    entries = stored(entries.withColumn("label", F.col("node.label")), "cell_entries")
    filled = entries.groupBy("label", "cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK).cast("int").alias("stored_blocks"),
        F.ceil(F.count_if("visitor") / BLOCK).cast("int").alias("visitor_blocks"),
    )
    placed = entries.join(filled.where("stored_blocks > 0"), ["label", "cell"])
    own = F.xxhash64("node")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    one = lambda n: F.array(F.pmod(own, F.col(n)).cast("int"))
    # Each block of visitors meets each block of stored vectors.
    placed = placed.withColumn(
        "stored_block", F.explode(F.when(F.col("visitor"), numbers("stored_blocks")).otherwise(one("stored_blocks")))
    ).withColumn(
        "visitor_block", F.explode(F.when(F.col("visitor"), one("visitor_blocks")).otherwise(numbers("visitor_blocks")))
    )
    groups = placed.groupBy("label", "cell", "stored_block", "visitor_block")
    return stored(groups.applyInArrow(compared, f"a {node}, b {node}, n long"), "vector_links")
