"""Hard negatives of anchors: the best-scoring rows of other labels inside a score window.

All rows are packed into R-trees by sort-tile-recursive: Spark cuts them into
slabs along label and first coordinate, and each slab is tiled by its further
coordinates into leaves of one label. A leaf's bounding box limits the inner
product of any of its rows with an anchor from both sides. So an anchor visits
leaves best first, and skips those that lie outside its score window or
strictly below the last row it would still return. The search is exact.

Inner products of high-dimensional vectors that are spread evenly leave wide
limits, so most leaves are then visited; clustered vectors let more be skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import stored

POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT = 30
HIGH_PERCENT = 90

LEAF = 64
# One task holds a slab of about this many rows and a block of about this many anchors.
SLAB_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 15

MOST = 2**63 - 1


def quantised(lists: pa.Array, size: int) -> np.ndarray:
    """floor(256 * x) of all components (up to 2**200), padded with zeros to ``size``.

    Doubles hold them, and all sums of their products, exactly as long as those
    stay under 2**53; beyond that Python integers do.
    """
    out = np.zeros((len(lists), size))
    lengths = lists.value_lengths().to_numpy()
    out[np.arange(size)[None] < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(256 * np.clip(out, -(2.0**200), 2.0**200))


def exact(values: np.ndarray, largest: float) -> np.ndarray:
    """``values`` in a type that sums products of components up to ``largest`` exactly."""
    return values if largest * largest * values.shape[-1] < 2**53 else np.frompyfunc(int, 1, 1)(values)


def tiles(values: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Sort-tile-recursive: ``rows`` in leaves of at most ``LEAF`` rows close in all coordinates.

    Each axis cuts into as many slices as leave equal work to the axes after
    it; ten thousand leaves need no more than a few axes.
    """
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1:
        return [rows] if len(rows) else []
    axes = min(values.shape[1] - axis, 3)
    if axes <= 1:
        ordered = rows[np.argsort(values[rows, min(axis, values.shape[1] - 1)], kind="stable")] if values.shape[1] else rows
        return [ordered[at : at + LEAF] for at in range(0, len(rows), LEAF)]
    slices = int(np.ceil(leaves ** (1 / axes)))
    ordered = rows[np.argsort(values[rows, axis], kind="stable")]
    per_slice = -(-leaves // slices) * LEAF
    found = []
    for at in range(0, len(rows), per_slice):
        found += tiles(values, ordered[at : at + per_slice], axis + 1)
    return found


@dataclass
class Tree:
    """Leaves with their rows (the last row repeated up to ``LEAF``), boxes and label."""

    ids: np.ndarray
    filled: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, leaves: pa.Table, size: int) -> Tree:
        ids = leaves["ids"].combine_chunks()
        counts = ids.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(counts) - counts
        place = np.arange(LEAF)[None]
        rows = starts[:, None] + np.minimum(place, counts[:, None] - 1)
        flat = leaves["values"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        values = flat[rows]
        return cls(
            ids.flatten().to_numpy()[rows], place < counts[:, None], values,
            values.min(1), values.max(1), leaves["label"].to_numpy(),
        )

    def limits(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each anchor can have with a row of each leaf."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class Search:
    """Best-first search of one anchor; its scores are kept for further windows."""

    def __init__(self, tree: Tree, anchor: np.ndarray, least: np.ndarray, largest: np.ndarray, own_id: int):
        self.tree, self.anchor, self.least, self.largest, self.own_id = tree, anchor, least, largest, own_id
        self.scores = np.zeros(tree.ids.shape, np.int64)
        self.seen = np.zeros(len(tree.ids), bool)

    def best(self, among: np.ndarray, low: float, high: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``wanted`` rows scoring from ``low`` to ``high``, ties by smaller id."""
        queue = np.flatnonzero(among & (self.largest >= low) & (self.least <= high))
        queue = queue[np.argsort(-self.largest[queue], kind="stable")]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 4
        while at < len(queue) and (len(ids) < wanted or self.largest[queue[at]] >= scores[-1]):
            visit = queue[at : at + step]
            at, step = at + step, 2 * step
            new = visit[~self.seen[visit]]
            products = self.tree.values[new] @ self.anchor
            self.scores[new] = np.clip(products, -MOST, MOST) if products.dtype == object else products
            self.seen[new] = True
            found = self.scores[visit]
            floor = max(low, scores[-1]) if len(ids) == wanted else low
            fits = self.tree.filled[visit] & (found >= floor) & (found <= high)
            fits &= self.tree.ids[visit] != self.own_id
            ids = np.concatenate([ids, self.tree.ids[visit][fits]])
            scores = np.concatenate([scores, found[fits]])
            if len(scores) > 4 * wanted:
                near = scores >= np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
                ids, scores = ids[near], scores[near]
            first = np.lexsort((ids, -scores))[:wanted]
            ids, scores = ids[first], scores[first]
        return ids, scores


def pack(points: DataFrame, size: int, slabs: int) -> DataFrame:
    """R-tree leaves (slab, label, ids, values) of ``points`` (id, label, embedding)."""
    label = points.schema["label"].dataType.simpleString()

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        values = quantised(table["embedding"].combine_chunks(), size)
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        leaves = [leaf for each in np.unique(labels) for leaf in tiles(values, np.flatnonzero(labels == each))]
        rows = np.concatenate(leaves)
        ends = np.cumsum([0] + [len(leaf) for leaf in leaves]).astype(np.int32)
        return pa.table(
            {
                "slab": pa.repeat(key[0], len(leaves)),
                "label": pa.array(labels[[leaf[0] for leaf in leaves]]),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[rows])),
                "values": pa.ListArray.from_arrays(pa.array(ends * size), pa.array(values[rows].reshape(-1))),
            }
        )

    # The hash cuts up runs of equal vectors, however long.
    order = [F.col("label"), F.try_element_at("embedding", F.lit(1)), F.xxhash64("id")]
    placed = stored(points.repartitionByRange(slabs, *order).withColumn("slab", F.spark_partition_id()), "slabs")
    leaves = placed.groupBy("slab").applyInArrow(
        packed, f"slab int, label {label}, ids array<long>, values array<double>"
    )
    return stored(leaves, "leaves")


def visit(leaves: DataFrame, anchors: DataFrame, size: int, blocks: int, largest: float, same_label: bool) -> DataFrame:
    """Search for each anchor (slab, id, label, embedding, windows) in its slab.

    A window is (name, low, high, wanted). Rows: anchor_id, name, id, score,
    the first ``wanted`` of each window in each slab.
    """

    def searched(leaves: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(leaves) and len(anchors):
            tree = Tree.of(leaves, size)
            tree.values, tree.low, tree.high = (exact(x, largest) for x in (tree.values, tree.low, tree.high))
            ids, labels = anchors["id"].to_pylist(), anchors["label"].to_pylist()
            vectors = exact(quantised(anchors["embedding"].combine_chunks(), size), largest)
            windows = anchors["windows"].to_pylist()
            for k in range(len(anchors)):
                if k % 256 == 0:
                    least, most = tree.limits(vectors[k : k + 256])
                search = Search(tree, vectors[k], least[k % 256], most[k % 256], ids[k])
                among = (tree.labels == labels[k]) == same_label
                for window in windows[k]:
                    found, scores = search.best(among, window["low"], window["high"], window["wanted"])
                    row = (np.full(len(found), ids[k]), np.full(len(found), window["name"]), found, scores)
                    for column, values in zip(out, row, strict=True):
                        column.append(values.astype(np.int64))
        names = ["anchor_id", "name", "id", "score"]
        return pa.table({n: pa.array(np.concatenate(c)) for n, c in zip(names, out, strict=True)})

    # Each block of anchors meets each slab that may hold something for it.
    split = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    copies = leaves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = copies.groupBy("slab", "block").cogroup(split.groupBy("slab", "block"))
    return pairs.applyInArrow(searched, "anchor_id long, name long, id long, score long")


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for each of ``anchors`` (vec_id).

    Components count as floor(256 * x), scores are integer inner products.
    An anchor's positives are its best ``positives`` other rows of the same
    label. For each of them the best ``negatives`` rows of other labels are
    returned that score from ``low_percent`` to ``high_percent`` hundredths of
    the positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Ties go to the smaller vec_id. A positive
    with a score below zero has no such rows.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part. Of rows that share a vec_id the one with the least
    label, then the least vector, counts. Shorter vectors count as ending in
    zeros. Scores beyond 64 bits count as the largest or smallest long.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    points = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct("label", "embedding")).alias("row")
    )
    points = stored(points.select("id", "row.label", "row.embedding"), "points")
    sizes = points.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x).cast("double"))))
    ).first()
    rows, size, largest = sizes[0], max(sizes[1] or 0, 1), 256 * (sizes[2] or 0) + 1
    slabs = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // SLAB_ROWS))
    leaves = pack(points, size, slabs)
    asked = points.join(anchors.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi")
    asked = stored(asked, "anchors")
    blocks = max(1, -(-asked.count() // ANCHOR_ROWS))
    contents = stored(leaves.select("slab", "label").distinct(), "slab_labels")
    last = contents.agg(F.coalesce(F.max("slab"), F.lit(0))).first()[0]

    window = lambda name, low, high, wanted: F.struct(
        *[x.cast("long").alias(n) for x, n in ((name, "name"), (low, "low"), (high, "high"), (F.lit(wanted), "wanted"))]
    )
    ranked = lambda found, by, wanted: found.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    ).where(F.col("rank") <= wanted)

    everything = asked.join(contents, "label").withColumn("windows", F.array(window(F.lit(0), F.lit(-MOST), F.lit(MOST), positives)))
    near = visit(leaves, everything, size, blocks, largest, same_label=True)
    near = stored(ranked(near, ["anchor_id"], positives).select("anchor_id", "id", "score"), "positives")

    # The window's ends in whole scores: ceil(low * p / 100) and floor(high * p / 100).
    score = F.col("score").cast("decimal(20,0)")
    low, high = F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100)
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(window(F.col("id"), low, high, negatives)).alias("windows")
    )
    others = asked.join(windows, "id").withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(last))))
    far = visit(leaves, others, size, blocks, largest, same_label=False)
    far = ranked(far, ["anchor_id", "name"], negatives)
    scores = near.select("anchor_id", F.col("id").alias("name"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor_id", "name"]).select(
        "anchor_id",
        F.col("name").alias("positive_id"),
        F.col("rank").cast("int"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
