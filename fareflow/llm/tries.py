"""The prefix trie of conversations, built from double-array tries over sorted shards.

A conversation is the sequence of its turns' digests. Spark sorts all
conversations by these sequences and cuts them into shards, so a beginning that
many share stays together, and a shard shares nodes with other shards only
along the paths of its last conversation and of the one before its first.

Each shard packs its turns, numbered densely, into a double-array trie: the
child of state s for turn t lies at BASE[s] + t, and CHECK names its parent. All
conversations walk down the arrays together, one turn at a time, and leave their
counts at the states they pass. Nodes of a single shard are then complete. The
few nodes on shared paths are merged over all shards.

Longer sequences sort before their own beginnings. So the shard in which a node
comes up first also holds its first child, if it has any: it knows whether the
node is a leaf, and each node counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import broadcast_if_small, stored

# Shards hold about this many turns, of 40 bytes each.
SHARD_TURNS = 500_000
DIGEST = 32  # characters of a turn's digest
ENDS = 1000  # ids in one piece of a list of ids
NO_IDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """BASE and CHECK arrays over dense turn ids; state 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(max(size, 16), np.int64)
        self.check = np.full(max(size, 16), -1, np.int64)
        self.check[0] = 0
        self.top = 1  # states from here on are free

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each parent, none of which has children yet, its children: distinct pairs sorted by both."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(starts, append=len(parents))
        for at, count in zip(starts[counts > 1], counts[counts > 1], strict=True):
            self._place(int(parents[at]), turns[at : at + count])
        single = starts[counts == 1]
        # An only child fits any free state.
        self._reach(self.top + len(single) + 1)
        free = np.flatnonzero(self.check < 0)[: len(single)]
        self.base[parents[single]] = free - turns[single]
        self.check[free] = parents[single]
        self.top = max(self.top, int(free[-1]) + 1 if len(free) else 0)

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Find a BASE at which all children of a parent fall on free states."""
        span = int(turns[-1] - turns[0]) + 1
        self._reach(self.top + span + 1)
        for first in [*np.flatnonzero(self.check[: self.top] < 0)[:64], self.top]:
            base = int(first) - int(turns[0])
            self._reach(base + int(turns[-1]) + 1)
            if (self.check[base + turns] < 0).all():
                self.base[parent] = base
                self.check[base + turns] = parent
                self.top = max(self.top, base + int(turns[-1]) + 1)
                return

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``states`` for ``turns``, -1 where there is none."""
        found = self.base[states] + turns
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[found * inside] == states), found, -1)


class Shard:
    """One shard's conversations in sorted order, as a double-array trie with counts at its states."""

    def __init__(self, names: list[str], sizes: np.ndarray, lengths: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        self.names, self.ids = names, ids
        self.starts = np.cumsum(sizes) - sizes
        digests = pa.array([name[k : k + DIGEST] for name in names for k in range(0, len(name) - 1, DIGEST)], pa.string())
        turns = digests.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        trie = self.trie = DoubleArray(len(turns) + 16)
        at = np.zeros(len(names), np.int64)  # the state each conversation has reached
        self.levels = [np.zeros(1, np.int64)]
        self.passed = [(at.copy(), np.arange(len(names)))]
        text = np.zeros(16, np.int64)
        for depth in range(int(sizes.max(initial=0))):
            going = np.flatnonzero(sizes > depth)
            step = turns[self.starts[going] + depth]
            trie.add(*np.divmod(np.unique(at[going] * (len(turns) + 1) + step), len(turns) + 1))
            at[going] = trie.step(at[going], step)
            if len(text) < len(trie.check):
                text = np.concatenate([text, np.zeros(len(trie.check) - len(text), np.int64)])
            text[at[going]] = lengths[self.starts[going] + depth]
            self.levels.append(np.unique(at[going]))
            self.passed.append((at[going], going))
        self.ends = at
        size = len(trie.check)
        self.text = np.concatenate([text, np.zeros(max(0, size - len(text)), np.int64)])
        self.members = np.zeros(size, np.int64)
        self.least = np.full(size, np.iinfo(np.int64).max)
        for states, which in self.passed:
            np.add.at(self.members, states, weights[which])
            counted = weights[which] > 0
            np.minimum.at(self.least, states[counted], ids[which[counted]])

    def path(self, conversation: int) -> list[int]:
        """The states from the root to the end of a conversation."""
        states = [int(self.ends[conversation])]
        while states[-1]:
            states.append(int(self.trie.check[states[-1]]))
        return states[::-1]

    def totals(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves below and tokens saved below, counting nodes marked ``new`` only once over all shards."""
        children = np.zeros(len(new), np.int64)
        saved = (self.members - new) * self.text
        leaves = np.zeros(len(new), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            states = self.levels[depth]
            leaves[states] += new[states] & (children[states] == 0)
            if depth:
                parents = self.trie.check[states]
                np.add.at(children, parents, new[states])
                np.add.at(leaves, parents, leaves[states])
                np.add.at(saved, parents, saved[states])
        return children, leaves, saved


NODE = (
    "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, shard int, piece int, ends string"
)


def nodes_of_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """All nodes of a shard; those on shared paths have a key and are merged with other shards' later."""
    table = table.combine_chunks().sort_by([("path", "ascending"), ("conv_id", "ascending")])
    names, ids = table["path"].to_pylist(), table["conv_id"].to_numpy()
    sizes = table["lengths"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    lengths = table["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    before = table["before"].to_numpy(zero_copy_only=False)
    shard = Shard(names, sizes, lengths, ids, (~before).astype(np.int64))
    states = np.concatenate(shard.levels)
    depths = np.repeat(np.arange(len(shard.levels)), [len(s) for s in shard.levels])
    new = np.zeros(len(shard.members), bool)
    new[states] = True
    keys: dict[int, str] = {}
    for conversation in ([0] if before[0] else []) + [len(names) - 1]:
        digest = hashlib.md5()
        for depth, state in enumerate(shard.path(conversation)):
            if depth:
                digest.update(names[conversation][(depth - 1) * DIGEST : depth * DIGEST].encode())
            keys[state] = f"{depth}-{digest.hexdigest()}"
            if before[conversation]:
                new[state] = False
    children, leaves, saved = shard.totals(new)
    here = shard.members[states] > 0
    states, depths = states[here], depths[here]
    parents = shard.trie.check[states]
    # Conversations that end at one node stand together, in order of their ids.
    last = np.flatnonzero(~before)
    cuts = np.flatnonzero(np.diff(shard.ends[last])) + 1
    ended = {int(shard.ends[run[0]]): ids[run].tolist() for run in np.split(last, cuts) if len(run)}
    listed = {s: hashlib.sha256(",".join(map(str, e)).encode()).hexdigest() for s, e in ended.items() if s not in keys}
    parent_keys = [keys.get(int(p)) if d else None for p, d in zip(parents, depths, strict=True)]
    rows = {
        "key": [keys.get(s) for s in states.tolist()],
        "parent_key": parent_keys,
        "conv_id": shard.least[states],
        "depth": depths,
        "parent_conv_id": pa.array(shard.least[parents], mask=np.array([k is not None for k in parent_keys]) | (depths == 0)),
        "n_convs": shard.members[states],
        "n_children": children[states],
        "n_leaves": leaves[states],
        "saved_tokens": saved[states],
        "ends_sha256": [None if s in keys else listed.get(s, NO_IDS) for s in states.tolist()],
    }
    pieces = [(keys[s], k, e[at : at + ENDS]) for s, e in ended.items() if s in keys for k, at in enumerate(range(0, len(e), ENDS))]
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}[t]) for n, t in map(str.split, NODE.split(", "))]
    )
    blank = lambda n, names: {name: pa.nulls(n, schema.field(name).type) for name in schema.names if name not in names}
    nodes = pa.table({**rows, **blank(len(states), rows)}).select(schema.names).cast(schema)
    lists = {
        "key": pa.array([p[0] for p in pieces], pa.string()),
        "shard": pa.array([key[0].as_py()] * len(pieces), pa.int32()),
        "piece": pa.array([p[1] for p in pieces], pa.int32()),
        "ends": pa.array([",".join(map(str, p[2])) for p in pieces], pa.string()),
    }
    return pa.concat_tables([nodes, pa.table({**lists, **blank(len(pieces), lists)}).select(schema.names).cast(schema)])


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, joined by commas; pieces come in order, one key after another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if name == key:
                digest.update(b"," + ends.encode())
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = name, hashlib.sha256(ends.encode())
        yield _digests(done)
    if key is not None:
        yield _digests([(key, digest.hexdigest())])


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(2)]
    return pa.RecordBatch.from_arrays(columns, ["key", "ends_sha256"])


def sequences(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """For each conversation: conv_id, path (its turns' digests and a mark that sorts last) and its turns' lengths."""
    text = lambda name: F.coalesce(name, F.lit(""))
    whole = F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))
    turn = F.struct(
        "turn", text("role").alias("role"), F.md5(whole.cast("binary")).alias("name"), F.length(text("text")).alias("length")
    )
    lists = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if members is not None:
        lists = members.where("conv_id is not null").distinct().join(lists, "conv_id", "left")
    return lists.select(
        F.col("conv_id").cast("long"),
        F.concat(F.coalesce(F.array_join("turns.name", ""), F.lit("")), F.lit("g")).alias("path"),
        F.coalesce(F.col("turns.length"), F.array().cast("array<int>")).alias("lengths"),
    )


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    Every distinct sequence of the first d turns of a conversation is a node of
    depth d; the root (depth 0) stands for all. ``members`` may name further
    conversations (conv_id), which have no turns. Turns go by number, null
    first, then by role and by a digest of both texts; null role and text are
    empty. Rows without a conv_id are left out. No conversations, no nodes.

    Returns for each node conv_id (its least member), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in its subtree, itself included), saved_tokens (characters that its
    subtree stores once instead of once per member) and ends_sha256 (SHA-256
    hex of the ascending conv_ids, joined by commas, of the members that end
    there). A conversation's digests have to fit in a task; texts need not.
    """
    lists = stored(sequences(turns, members), "sequences")
    n_turns = lists.agg(F.coalesce(F.sum(F.size("lengths")), F.lit(0))).first()[0]
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, -(-n_turns // SHARD_TURNS))
    placed = stored(
        lists.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "trie_shards"
    )
    # Each shard also gets the last conversation of the shard before it.
    last = placed.groupBy("shard").agg(F.max(F.struct("path", "conv_id", "lengths")).alias("last"))
    last = stored(last, "last_paths")
    # This window sees one number per shard.
    following = last.select("shard", F.lead("shard").over(Window.orderBy("shard")).alias("next")).dropna()
    before = last.join(following, "shard").select(F.col("next").alias("shard"), "last.*", F.lit(True).alias("before"))
    rows = placed.withColumn("before", F.lit(False)).unionByName(before)
    nodes = stored(rows.groupBy("shard").applyInArrow(nodes_of_shard, NODE), "trie_nodes")

    pieces = nodes.where("ends is not null").select("key", "shard", "piece", "ends")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "shard", "piece")
    digests = pieces.mapInArrow(joined_digests, "key string, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null and ends is null").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums
    )
    shared = shared.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))
    shared = stored(shared.withColumn("parent_conv_id", F.lit(None).cast("long")), "shared_nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    complete = nodes.where("key is null").select("parent_key", *columns)
    above = broadcast_if_small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    found = complete.unionByName(shared.select("parent_key", *columns)).join(above, "parent_key", "left")
    return found.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
