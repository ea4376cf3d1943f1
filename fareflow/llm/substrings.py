"""Remove long byte strings that already occur earlier in the corpus, exactly.

A string counts as repeated when its 100 bytes also start earlier. Sorting the
suffixes of a whole corpus takes many bytes of shuffle for each byte of text,
so text is cut into phrases at points that depend on its content only:
every 100-byte string has one anchor, the 40-byte string inside it with the
least hash, and the strings that share an anchor form a phrase. Equal strings
have equal anchors. So phrases with a unique anchor hold no repeats, and equal
phrases repeat as a whole. Phrases that share an anchor but differ lie at the
edge of a repeat. They are cut again, with anchors of 80 bytes and then of
100, where each phrase is a single string and no doubt is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm import encoding
from fareflow.llm.common import broadcast_if_small, stored
from fareflow.llm.shingles import _INVERSE, _PRIME, _powers, mix64

WIDTH = 100
# Bytes of an anchor in each pass. The last must be WIDTH: it compares single strings.
ANCHORS = (40, 80, WIDTH)
# Texts are cut into phrases in stretches of this many strings.
STRETCH = 1 << 20

_random = np.random.default_rng(77)
_VALUES = _random.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
# A phrase's place holds its start, and in the last 8 bits its width less 100.
PHRASE = "anchor long, phrase long, doc_id long, mark int, place long"


def _sums(data: np.ndarray, table: int) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[table][data] * _powers(_PRIME, len(data)))])


def _names(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between starts and ends."""
    return mix64((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def phrases(
    data: np.ndarray,
    ends: np.ndarray,
    anchor: int,
    string: int = WIDTH,
    sums: Callable[[np.ndarray, int], np.ndarray] = _sums,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, phrase hash, start and width of all phrases of texts that lie end to end in ``data``.

    Phrases consist of strings of ``string`` items, by default bytes; ``sums``
    gives the running sums that items are hashed by.
    """
    out = [tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))]
    # Strings that start in the last items of a text would reach into the next one.
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, np.maximum(ends - string + 1, np.concatenate([[0], ends[:-1]])), 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside) == 0
    for base in range(0, len(data) - string + 1, STRETCH):
        part = data[base : base + STRETCH + string - 1]
        first, second = sums(part, 0), sums(part, 1)
        at = np.arange(len(part) - anchor + 1)
        hashes = _names(first, at, at + anchor)
        # The hash decides, then the position: the leftmost of equal ones.
        low = (hashes >> np.uint64(22) << np.uint64(22)) | at.astype(np.uint64)
        reach = 1
        span = string - anchor + 1
        while 2 * reach <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        rest = span - reach
        low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
        anchors = (low & np.uint64((1 << 22) - 1)).astype(np.int64)
        whole = inside[base : base + len(anchors)]
        starts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])]))
        ends_at = np.append(starts[1:], len(anchors)) - 1 + string
        starts, ends_at = starts[whole[starts]], ends_at[whole[starts]]
        offset = (anchors[starts] - starts).astype(np.uint64)
        names = _names(second, starts, ends_at) + offset * np.uint64(1000) + (ends_at - starts).astype(np.uint64)
        out.append((hashes[anchors[starts]], mix64(names), starts + base, ends_at - starts))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each starts and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def _bytes_of(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = _text_bytes(texts)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield data[a:b]


def _stretches(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and width in bytes of the phrases listed per row; neighbours, which overlap, form one stretch."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    listed = spans.flatten()
    starts = listed.field("start").to_numpy()
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    after = starts + listed.field("width").to_numpy()[order] - WIDTH + 1
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] != after[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    return rows[first], starts[first], after[last] + WIDTH - 1 - starts[first]


def corpus_phrases(docs: DataFrame, anchor: int) -> DataFrame:
    """The phrases of ``docs`` (doc_id, mark, text), or of the spans listed in a column ``spans``."""
    listed = "spans" in docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            data, offsets = _text_bytes(texts)
            if listed:
                rows, starts, widths = _stretches(batch.column("spans"))
            else:
                rows, starts, widths = np.arange(len(texts)), np.zeros(len(texts), np.int64), np.diff(offsets)
            # The stretches are laid end to end, so that one pass cuts them all.
            ends = np.cumsum(widths)
            shift = offsets[rows] + starts - (ends - widths)
            joined = data[np.arange(widths.sum()) + np.repeat(shift, widths)]
            anchors, names, at, widths = phrases(joined, ends, anchor)
            stretch = np.searchsorted(ends, at, "right")
            places = (at + shift[stretch] - offsets[rows[stretch]]) * 256 + widths - WIDTH
            rows = pa.array(rows[stretch])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array(names.view(np.int64)),
                    batch.column("doc_id").cast(pa.int64()).take(rows),
                    batch.column("mark").take(rows),
                    pa.array(places),
                ],
                ["anchor", "phrase", "doc_id", "mark", "place"],
            )

    return docs.mapInArrow(cut, PHRASE)


def _span(place: Column) -> Column:
    """Start and width of a phrase."""
    width = (place.bitwiseAND(F.lit(255)) + WIDTH).cast("int")
    return F.struct(F.shiftright(place, 8).alias("start"), width.alias("width"))


SAME = "doc_id <=> _id and mark = _mark"


def _spans_of(places: DataFrame, name: str) -> DataFrame:
    """The phrases of each document in one row: _id, _mark, spans."""
    spans = F.collect_list(_span(F.col("place"))).alias("spans")
    return stored(places.groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(spans), name)


def _listed(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """The documents that ``spans`` lists (left_semi) or doesn't (left_anti), found by their names alone."""
    return docs.join(broadcast_if_small(spans.select("_id", "_mark")), F.expr(SAME), how)


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Phrases of ``docs`` (doc_id, mark, text) that occur earlier: doc_id, mark, place; they may overlap."""
    repeated, texts = None, docs
    for anchor in ANCHORS:
        found = corpus_phrases(texts, anchor)
        if texts is not docs:
            found = stored(found, "edge_phrases")
        shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
        # Phrases whose anchor occurs once hold no repeats; most go here.
        found = stored(found.join(shared, "anchor", "left_semi"), "phrases")
        first = F.min(F.struct("doc_id", "place", "mark")).alias("first")
        kinds = stored(found.groupBy("anchor", "phrase").agg(first, F.count("*").alias("n")), "phrase_kinds")
        later = ~F.struct("doc_id", "place").eqNullSafe(F.struct("first.doc_id", "first.place"))
        whole = found.join(kinds.where("n > 1"), ["anchor", "phrase"]).where(later).select("doc_id", "mark", "place")
        repeated = whole if repeated is None else repeated.union(whole)
        if anchor < WIDTH:
            several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
            edges = _spans_of(kinds.join(several, "anchor", "left_semi").select("first.*"), "edges")
            texts = _listed(docs, edges, "left_semi").join(edges, F.expr(SAME)).select("doc_id", "mark", "text", "spans")
    return repeated


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte of ``docs`` (doc_id, text) that a 100-byte string covers which also starts earlier.

    Earlier means at a smaller doc_id (null is the smallest) or earlier in the
    same text. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept, the remaining bytes, one row per row. Null texts count as
    empty. Rows that share a doc_id have no order among them: what starts at
    the same byte of both stays in both.
    """
    marked = docs.select("doc_id", F.hash("text").alias("mark"), "text")
    spans = _spans_of(repeated_phrases(marked), "repeats")
    # Texts without repeats need not be shuffled to meet their spans.
    joined = _listed(marked, spans, "left_semi").join(spans, F.expr(SAME)).select("doc_id", "text", "spans")
    clean = _listed(marked, spans, "left_anti").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = joined.union(clean)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            spans = batch.column("spans")
            rows = []
            for row, data in enumerate(_bytes_of(texts)):
                depth = np.zeros(len(data) + 1, np.int64)
                if spans[row].is_valid:
                    own = spans[row].values
                    starts = own.field("start").to_numpy()
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + own.field("width").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
