"""Remove paragraphs that repeat across documents, exactly or nearly, and long passages wherever they stand.

Paragraphs (lines) of enough words get MinHash signatures; colliding ones are
compared on their full five-word shingle sets, and each component of similar
paragraphs keeps its first one. Passages of 50 words that occur earlier are
found word by word, so they may lie inside a longer line or run over several
short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from fareflow.llm.common import WORD_CLASS, broadcast_if_small, stored, words_of
from fareflow.llm.minhash import components_of, signatures
from fareflow.llm.passages import SAME, WORDS, repeated_passages

PERCENT = 75
MIN_WORDS = 25
RECALL = 0.999


def tuned_bands(percent: int, recall: float, rows: int = 3) -> tuple[int, int]:
    """The fewest bands of ``rows`` coordinates that find a pair of the given similarity with ``recall``."""
    collide = (percent / 100) ** rows
    bands = 1
    while 1 - (1 - collide) ** bands < recall:
        bands += 1
    return bands, rows


def words_to_cut(lines: np.ndarray, repeated: np.ndarray, min_words: int) -> np.ndarray:
    """Which words of a text go, given each word's line number and whether a repeated passage covers it.

    Lines inside a passage go whole. Where a passage covers a line in part,
    that part stays if cutting it would leave a scrap of fewer than
    ``min_words`` words, unless the passage would then stay whole.
    """
    gone = np.zeros(len(lines), bool)
    left = np.bincount(lines, ~repeated)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    for start, end in edges.reshape(-1, 2).tolist():
        # Occurrences that overlap in one text are fewer words; they count as one.
        if end - start >= WORDS:
            own = lines[start:end]
            cut = (left[own] == 0) | (left[own] >= min_words) | (np.bincount(own)[own] >= WORDS)
            gone[start:end] = cut | ~cut.any()
    return gone


def kept_spans(
    text: str, removed_lines: set[int], passages: list[tuple[int, int]], min_words: int
) -> tuple[list[tuple[int, int]], int]:
    """The stretches of characters (start, length) that stay of a text, and how many lines were dropped or cut."""
    places, numbers, bounds = [], [], []
    at = 0
    for number, line in enumerate(text.split("\n")):
        bounds.append((at, at + len(line), len(places)))
        places += [(at + m.start(), at + m.end()) for m in re.finditer(WORD_CLASS, line)]
        numbers += [number] * (len(places) - len(numbers))
        at += len(line) + 1
    repeated = np.zeros(len(places), bool)
    for start, end in passages:
        repeated[start:end] = True
    gone = words_to_cut(np.array(numbers, np.int64), repeated, min_words).tolist()
    spans: list[tuple[int, int]] = []
    n_removed = 0
    for number, (begin, end, first) in enumerate(bounds):
        last = bounds[number + 1][2] if number + 1 < len(bounds) else len(places)
        own = gone[first:last]
        if number in removed_lines or (own and all(own)):
            n_removed += 1
            continue
        n_removed += any(own)
        # The line break before a line stays with it, except before the first line that stays.
        begin -= bool(spans)
        for word in range(first, last):
            if gone[word] and (word == first or not gone[word - 1]):
                # Words go with the blanks after them, or at the end of a line with those before.
                after = next((k for k in range(word, last) if not gone[k]), None)
                stop = places[word][0] if after is not None else places[word - 1][1]
                spans.append((begin, stop - begin))
                begin = places[after][0] if after is not None else places[last - 1][1]
        spans.append((begin, end - begin))
    return spans, n_removed


def remove_repeated_paragraphs(
    docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, recall: float = RECALL
) -> DataFrame:
    """Drop paragraphs and long passages of ``docs`` (doc_id, text and more) that occur earlier.

    Earlier means in a smaller doc_id or before in the same text. A paragraph
    of at least ``min_words`` words goes if an earlier one is similar. A
    passage of at least 50 words goes if it occurs earlier word for word,
    wherever lines break; see ``words_to_cut`` for lines that it covers in part.

    Rows and other columns stay as they are; ``n_removed`` counts the lines
    dropped or cut. Identical rows count as one document and keep the same
    text. Null and empty texts are returned unchanged. A column n_removed is
    replaced.
    """
    docs = docs.drop("n_removed")
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    lines = _repeated_lines(marked, percent, min_words, recall)
    passages = repeated_passages(marked)
    cuts = lines.select("doc_id", "mark", "line", F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))
    cuts = cuts.union(passages.select("doc_id", "mark", F.lit(None).cast("int"), "start", "end"))
    cuts = cuts.groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.collect_set("line").alias("lines"),
        F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("passages"),
    )
    cuts = stored(cuts, "paragraph_cuts")
    texts = marked.join(broadcast_if_small(cuts.select("_id", "_mark")), F.expr(SAME), "left_semi")
    texts = texts.join(cuts, F.expr(SAME)).select("_id", "_mark", "text", "lines", "passages")
    schema = StructType([cuts.schema["_id"], cuts.schema["_mark"]])
    span = StructType().add("start", IntegerType()).add("length", IntegerType())
    schema = schema.add("_kept", ArrayType(span)).add("_n", IntegerType())

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for row in range(len(batch)):
                text, lines, passages = (batch.column(c)[row].as_py() for c in ("text", "lines", "passages"))
                spans, n = kept_spans(text, set(lines), [(p["start"], p["end"]) for p in passages], min_words)
                kept.append([{"start": start + 1, "length": length} for start, length in spans])
                counts.append(n)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            columns = [batch.column("_id"), batch.column("_mark"), pa.array(kept, kind), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    plans = texts.mapInArrow(planned, schema).where("_n > 0").dropDuplicates(["_id", "_mark"])
    plans = broadcast_if_small(stored(plans, "kept_spans"))
    same = docs["doc_id"].eqNullSafe(plans["_id"]) & (F.xxhash64(docs["text"]) == plans["_mark"])
    left = F.transform(plans["_kept"], lambda s: F.substring(docs["text"], s["start"], s["length"]))
    text = F.when(plans["_kept"].isNull(), docs["text"]).otherwise(F.array_join(left, ""))
    return docs.join(plans, same, "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(plans["_n"], F.lit(0)).alias("n_removed"),
    )


def _repeated_lines(docs: DataFrame, percent: int, min_words: int, recall: float) -> DataFrame:
    """Lines of ``docs`` (doc_id, mark, text) that are similar to an earlier one: doc_id, mark, line."""
    lines = docs.select("doc_id", "mark", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    lines = lines.where(F.size(words_of(F.col("paragraph"))) >= min_words)
    place = F.struct("doc_id", "mark", "line")
    units = lines.select(place.alias("id"), F.col("paragraph").alias("text"))
    signed = signatures(units, *tuned_bands(percent, recall)).withColumnRenamed("id", "place")
    # Short ids keep the shuffles of band keys small; stored, they stay the same.
    signed = stored(signed.withColumn("id", F.monotonically_increasing_id()), "paragraph_signatures")

    def texts_of(ids: DataFrame) -> DataFrame:
        places = broadcast_if_small(stored(signed.join(ids, "id", "left_semi").select("id", "place.*"), "places"))
        same = [lines[c].eqNullSafe(places[c]) for c in ("doc_id", "mark", "line")]
        return lines.join(places, same[0] & same[1] & same[2]).select("id", F.col("paragraph").alias("text"))

    found = stored(components_of(signed, texts_of, percent), "paragraph_components")
    first = found.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return found.join(first, "component_id").where("place <> first").select("place.*").distinct()
