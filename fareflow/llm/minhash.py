"""Near-duplicate texts: circulant MinHash, banding, exact Jaccard checks and components.

The signature of a text needs two permutations only (see ``shingles``). Texts
with equal shingle sets form one class, so copies cost one signature. Classes
whose signatures agree in a band are candidates; each is checked on its full
shingle set against the others that met the same leader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from fareflow.llm import encoding, shingles
from fareflow.llm.common import broadcast_if_small, stored
from fareflow.llm.components import connected_components

PERCENT = 75
BANDS = 32
ROWS = 4  # 32 bands of 4 miss a pair of similarity 0.75 five times in a million

# Candidates of one leader are compared in blocks of about this many texts, or shingles.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 21
# Groups of several blocks get a new leader for what is far from the last one, up to this many in all.
ELECTIONS = 4


def signatures(units: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """For each (id, text): id, n_shingles, set_name (null without words) and the band keys."""
    schema = StructType([units.schema["id"]]).add("n_shingles", LongType()).add("set_name", BinaryType())
    schema = schema.add("bands", ArrayType(LongType()))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            sets = shingles.shingle_sets(texts)
            filled = [s for s in sets if len(s)]
            keys = shingles.band_keys(shingles.circulant_signatures(filled, bands * rows), rows)
            ends = np.cumsum([0] + [bands if len(s) else 0 for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([shingles.digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1), pa.int64())),
                ],
                ["id", "n_shingles", "set_name", "bands"],
            )

    return units.select("id", "text").mapInArrow(signed, schema)


def shingle_table(units: DataFrame) -> DataFrame:
    """For each (id, text): id and shingles, the sorted 64-bit hashes of its set as bytes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            sets = [s.tobytes() for s in shingles.shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return units.select("id", "text").mapInArrow(hashed, StructType([units.schema["id"]]).add("shingles", BinaryType()))


def links_in_block(
    sets: list[np.ndarray], outside: np.ndarray, percent: int
) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Links that connect everything connectable among ``sets``, and which sets are between or far from set 0.

    Set 0, the leader, is compared with all. Sets still apart from it are then
    compared with every set of another component. With ``outside`` marking
    some sets, only pairs with a marked one are compared. Far sets are apart
    from the leader and more than twice the distance of a link from it; by the
    triangle inequality of the Jaccard distance they link with none of the
    leader's own links. Sets neither far nor linked with it directly are between.
    """
    n = len(sets)
    component = np.arange(n)
    links = []
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0] + [len(s) for s in sets])
    sizes = np.diff(starts)

    def compare(i: int) -> tuple[np.ndarray, np.ndarray]:
        flags = np.zeros(len(values), np.int64)
        flags[numbers[starts[i] : starts[i + 1]]] = 1
        common = np.add.reduceat(flags[numbers], starts[:-1])
        either = sizes + sizes[i] - common
        near = 100 * common >= percent * either
        for j in np.flatnonzero(near & (component != component[i])):
            if component[j] != component[i]:
                links.append((i, int(j)))
                component[component == component[j]] = component[i]
        return near, 100 * common < (2 * percent - 100) * either

    if outside.any():
        for i in np.flatnonzero(outside):
            compare(int(i))
        return links, np.zeros(n, bool), np.zeros(n, bool)
    near, distant = compare(0)
    for i in range(1, n):
        if component[i] != component[0]:
            compare(i)
    far = distant & (component != component[0])
    return links, ~near & ~far, far


def _compare_blocks(groups: DataFrame, percent: int) -> DataFrame:
    """Compare within each (leader, block); rows are the links, and the members between or far from their leader (b null)."""
    kind = groups.schema["id"].dataType
    schema = StructType().add("leader", kind).add("a", kind).add("b", kind).add("between", "boolean")

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        # The leader first, then in any order.
        first = pa.compute.sort_indices(table, [("is_leader", "descending"), ("outside", "ascending")])
        table = table.take(first)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        outside = table["outside"].to_numpy()
        links, between, far = links_in_block(sets, outside, percent)
        left = np.flatnonzero(between | far)
        ids = table["id"].combine_chunks()
        a = pa.array([i for i, _ in links] + left.tolist(), pa.int64())
        b = pa.array([j for _, j in links] + [None] * len(left), pa.int64())
        leaders = table["leader"].combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
        between = pa.array([None] * len(links) + between[left].tolist(), pa.bool_())
        return pa.Table.from_arrays([leaders, ids.take(a), ids.take(b), between], ["leader", "a", "b", "between"])

    return groups.groupBy("leader", "block").applyInArrow(compared, schema)


def _blocks(rows: Column) -> Column:
    """Blocks for the ``rows`` of a group, so that each holds few texts and few shingles; no more blocks than rows."""
    shingles_in = F.coalesce(F.sum(F.when(rows, F.col("n_shingles"))), F.lit(0))
    wanted = F.greatest(F.count_if(rows) / BLOCK, shingles_in / BLOCK_SHINGLES)
    return F.least(F.ceil(wanted), F.count_if(rows)).cast("long")


def _members(pairs: DataFrame) -> DataFrame:
    """Place the candidates (leader, id, n_shingles) of each leader in blocks; the leader joins every block."""
    groups = pairs.groupBy("leader").agg(_blocks(F.lit(True)).alias("blocks"))
    members = pairs.join(groups, "leader").select(
        "leader", "id", "n_shingles", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "blocks", F.lit(False).alias("is_leader")
    )
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    none = F.lit(None).cast("long").alias("n_shingles")
    return members.union(groups.select("leader", F.col("leader").alias("id"), none, block, "blocks", F.lit(True)))


def similar_links(
    classes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], percent: int = PERCENT
) -> DataFrame:
    """Links (a, b) between classes (id, n_shingles, bands) that connect all of them whose sets are similar.

    ``texts_of`` gives the texts (id, text) for a table of ids. Classes that
    share a band key meet its leader, the least id with the key. Every
    candidate pair ends up connected, was compared on full sets, or is ruled
    out by its distances to a leader. A group of several blocks so takes work
    in proportion to its size, unless many of its texts are neither near nor
    far from its leaders; those meet the others in pairs of blocks.
    """
    keys = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(leaders, "key").where("id <> leader").select("leader", "id", "n_shingles").distinct()
    pairs = stored(pairs, "candidates")
    wanted = pairs.select("id").union(pairs.select("leader")).distinct()
    wanted = broadcast_if_small(stored(wanted, "wanted"))
    sets = stored(shingle_table(texts_of(wanted)), "shingles")
    found = []
    for election in range(1, ELECTIONS + 1):
        members = stored(_members(pairs), "members")
        # Members are short rows and sets are long, so the sets stay where they are if they can.
        met = sets.join(broadcast_if_small(members.drop("n_shingles")), "id").withColumn("outside", F.lit(False))
        found.append(stored(_compare_blocks(met, percent), "found"))
        left = found[-1].where("b is null").select("leader", F.col("a").alias("id"), "between")
        if election == ELECTIONS:
            left = left.withColumn("between", F.lit(True))
        several = members.where("blocks > 1 and not is_leader").select("leader", "id", "n_shingles")
        several = stored(several.join(left, ["leader", "id"], "left"), "several")
        between, far = several.agg(F.count_if("between"), F.count_if(~F.col("between"))).first()
        if between:
            visits = several.withColumn("between", F.coalesce("between", F.lit(False)))
            meeting = broadcast_if_small(stored(_meetings(visits), "meeting"))
            found.append(_compare_blocks(sets.join(meeting, "id").withColumn("is_leader", F.lit(False)), percent))
        if not far:
            break
        # Far members have met all but one another: they go on with a leader of their own.
        far = several.where(~F.col("between"))
        chosen = far.groupBy("leader").agg(F.min_by("id", F.xxhash64("id", F.lit(election))).alias("next"))
        pairs = far.join(chosen, "leader").where("id <> next").select(F.col("next").alias("leader"), "id", "n_shingles")
        pairs = pairs.distinct()
    return reduce(DataFrame.union, found).where("b is not null").select("a", "b")


def _meetings(members: DataFrame) -> DataFrame:
    """Pairs of blocks in which all ``members`` (leader, id, n_shingles, between) that are between meet all others of their leader.

    Members that are between have blocks of their own. Each of these meets
    itself and every other block, so no group holds more than two blocks.
    """
    sizes = members.groupBy("leader").agg(
        _blocks(F.col("between")).alias("visiting"), _blocks(~F.col("between")).alias("resident")
    )
    placed = members.join(sizes.where("visiting > 0"), "leader")
    # Blocks of members that are between are numbered first.
    place = F.xxhash64(F.lit(1), "id")
    own = F.when(F.col("between"), F.pmod(place, "visiting")).otherwise(F.col("visiting") + F.pmod(place, "resident"))
    total = F.col("visiting") + F.col("resident")
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("between"), total).otherwise(F.col("visiting")) - 1)
    placed = placed.withColumn("own", own).withColumn("other", F.explode(others))
    block = F.least("own", "other") * total + F.greatest("own", "other")
    return placed.select("leader", "id", block.alias("block"), (F.col("own") <= F.col("other")).alias("outside"))


def near_duplicates(units: DataFrame, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Component of every text: id, n_shingles, component_id, one row per row of ``units`` (id, text).

    A component holds the texts connected by links of at least ``percent``
    hundredths Jaccard similarity between their five-word shingle sets;
    ``component_id`` is its least id. Null, empty and wordless texts are their
    own component. Rows that share an id are one node with the links of all
    their texts. A row with a null id belongs to the component of the rows with
    its shingles, or to none (null).
    """
    signed = stored(signatures(units, bands, rows), "signatures")
    return components_of(signed, lambda ids: units.join(ids, "id", "left_semi"), percent)


def components_of(signed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``near_duplicates`` for a stored table of signatures; columns beside the signatures are kept."""
    named = signed.where("set_name is not null and id is not null")
    classes = named.groupBy("set_name").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "classes")
    parts = connected_components(similar_links(classes.drop("set_name"), texts_of, percent))
    component = classes.select("set_name", "id").join(parts.withColumnRenamed("node", "id"), "id", "left")
    component = component.select("set_name", F.coalesce("component", "id").alias("_component"))
    return signed.join(component, "set_name", "left").select(
        *[c for c in signed.columns if c not in ("set_name", "bands")],
        F.coalesce("_component", "id").alias("component_id"),
    )
