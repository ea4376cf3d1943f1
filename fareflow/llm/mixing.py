"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Every document of a source should be taken target / size times, a fraction in
general. Whole copies are certain; the fractional parts are rounded in duels:
two documents trade words until one of them is in or out for good, and the
other carries the rest into its next duel. A trade keeps the words of the
source constant, so the mix misses a target by half a document at most. Duels
run in small groups; what a group has left meets the rest of its source on the
next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import WORD_CLASS, broadcast_if_small, numbered, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0

# Documents that duel in one group; a group is one row.
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Size and target of each source of ``sizes`` (source, size).

    Sources take the weights in turn, by code point with null last. Targets
    share ``share`` times all sizes by weight; a target that would exceed
    ``most`` times its source's size stops there, and the others share the
    rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    placed = numbered(sources.withColumn("absent", F.col("source").isNull()), ["absent", "source"], "place")
    turn = F.pmod(F.col("place"), F.lit(len(weights))).cast("int")
    placed = stored(placed.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)), "sources")
    limit = F.lit(most) * F.col("source_size")
    level = 0.0
    while True:
        # Words per weight for the sources that have not reached their limit.
        full = limit < F.lit(level) * F.col("weight")
        row = placed.agg(
            (F.lit(share) * F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0))).alias("words"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        raised = float(row.words) / row.weight if row.weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(limit, F.lit(level) * F.col("weight"))
    return placed.select("source", "source_size", "n_docs", target.cast("double").alias("target"))


def _duel(carry: Column, other: Column, seed: int) -> Column:
    """Both sides after one trade of words; one of them has share 0 or 1 then.

    Either the carried document gains ``up`` and the other pays, or it gives
    ``down``; the odds keep every document's expected share.
    """
    ratio = other["size"] / carry["size"]
    up = F.least(1 - carry["share"], other["share"] * ratio)
    down = F.least(carry["share"], (1 - other["share"]) * ratio)
    draw = F.shiftrightunsigned(F.xxhash64(carry["id"], other["id"], F.lit(seed)), 11) / F.lit(float(1 << 53))
    gains = draw * (up + down) < down

    def side(document: Column, share: Column) -> Column:
        # Rounding errors must not leave a crumb of a share.
        whole = F.when(share < 1e-9, 0.0).when(share > 1 - 1e-9, 1.0).otherwise(share)
        return F.struct(document["id"].alias("id"), document["size"].alias("size"), whole.alias("share"))

    return F.when(
        gains, F.struct(side(carry, carry["share"] + up).alias("x"), side(other, other["share"] - up / ratio).alias("y"))
    ).otherwise(
        F.struct(side(carry, carry["share"] - down).alias("x"), side(other, other["share"] + down / ratio).alias("y"))
    )


def _duels(units: DataFrame, seed: int) -> DataFrame:
    """Round the shares of each (source, bucket): settled units, and at most one open unit."""
    unit = F.struct("id", "size", "share")
    groups = units.groupBy("source", "bucket").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), unit.alias("unit")))).alias("units")
    )
    first = F.get("units", F.lit(0))["unit"]
    empty = F.slice(F.transform("units", lambda u: u["unit"]), 1, 0)

    def step(state: Column, entry: Column) -> Column:
        # Inside the one-element array the duel's result has a name and is computed once.
        after = F.transform(F.array(_duel(state["carry"], entry["unit"], seed)), lambda d: F.struct(
            F.when((d["x"]["share"] > 0) & (d["x"]["share"] < 1), d["x"]).otherwise(d["y"]).alias("carry"),
            F.when((d["x"]["share"] > 0) & (d["x"]["share"] < 1), d["y"]).otherwise(d["x"]).alias("done"),
        ))
        settled = (state["carry"]["share"] <= 0) | (state["carry"]["share"] >= 1)
        after = F.when(
            settled, F.array(F.struct(entry["unit"].alias("carry"), state["carry"].alias("done")))
        ).otherwise(after)
        return F.transform(
            after, lambda a: F.struct(a["carry"].alias("carry"), F.concat(state["done"], F.array(a["done"])).alias("done"))
        )[0]

    rounded = groups.select(
        "source",
        F.aggregate(
            F.slice("units", F.lit(2), F.size("units")),
            F.struct(first.alias("carry"), empty.alias("done")),
            step,
            lambda s: F.concat(s["done"], F.array(s["carry"])),
        ).alias("units"),
    )
    return rounded.select("source", F.inline("units"))


def copies_to_take(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target and copies, one
    row per row. Copies are the two whole numbers around target / source_size,
    so none exceeds ``most`` when that is whole. Rows that share doc_id and
    source are taken together; null texts have size 0. Reruns give the same
    mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_CLASS)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = stored(source_targets(sizes, weights, share, most), "targets")
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "share", F.greatest(F.lit(0.0), ratio - F.col("whole"))
    )
    # Documents without words weigh nothing and are taken the whole number of times.
    units = sizes.where("size > 0").groupBy("source", F.col("doc_id").alias("id")).agg(F.sum("size").alias("size"))
    open_units = units.join(sources.select(F.col("source").alias("s"), "share"), F.expr("source <=> s")).drop("s")
    open_units = open_units.where("share > 0").select("source", "id", "size", "share")
    settled = []
    while True:
        open_units = stored(open_units, "open")
        per_source = open_units.groupBy("source").agg(F.count("*").alias("n"))
        most_units = per_source.agg(F.max("n")).first()[0] or 0
        if most_units <= 1:
            break
        level = len(settled) + seed * 1000
        buckets = per_source.select(F.col("source").alias("s"), F.ceil(F.col("n") / GROUP).alias("buckets"))
        bucketed = open_units.join(buckets, F.expr("source <=> s")).withColumn(
            "bucket", F.pmod(F.xxhash64("id", F.lit(level)), F.col("buckets"))
        )
        rounded = stored(_duels(bucketed, level), "rounded")
        settled.append(rounded.where("share = 0 or share = 1"))
        open_units = rounded.where("share > 0 and share < 1")
    # The last document of a source has no partner; it goes to the nearer side.
    taken = open_units.withColumn("share", (F.col("share") >= 0.5).cast("double"))
    for part in settled:
        taken = taken.union(part.select("source", "id", "size", "share"))
    extra = taken.where("share = 1").select(F.col("source").alias("t"), F.col("id"), F.lit(1).alias("extra"))
    result = sizes.join(sources.withColumnRenamed("source", "s"), F.expr("source <=> s"))
    result = result.join(extra, F.expr("source <=> t and doc_id <=> id"), "left")
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``copies_to_take`` says; columns stay as they are."""
    copies = mixed.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies")).distinct()
    copies = broadcast_if_small(stored(copies, "copies"))
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
    repeats = F.array_repeat(F.lit(1), copies["copies"].cast("int"))
    return docs.join(copies, same).select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.explode(repeats)).select("_row.*")
