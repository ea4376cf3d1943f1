"""Find passages of many words that already occur earlier in a corpus, wherever their lines break.

As in ``substrings``, texts are cut into phrases at points that depend on
their content only, here word by word: every 50-word string has one anchor,
the 16 words inside it with the least hash, and neighbouring strings with the
same anchor form a phrase. Equal phrases repeat as a whole. Phrases that share
an anchor but differ lie at the edge of a repeat; their strings are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from fareflow.llm import encoding
from fareflow.llm.common import broadcast_if_small, stored
from fareflow.llm.shingles import _PRIME, _powers, mix64, word_hashes
from fareflow.llm.substrings import _names, phrases

WORDS = 50
ANCHOR = 16

_SALTS = np.random.default_rng(50).integers(1, 2**63, 2, dtype=np.uint64)
SAME = "doc_id <=> _id and mark = _mark"


def _sums(words: np.ndarray, table: int) -> np.ndarray:
    values = mix64(words ^ _SALTS[table]) * _powers(_PRIME, len(words))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


def _strings(words: np.ndarray, starts: np.ndarray, spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Both hashes, start and width of every 50-word string in the spans listed per text."""
    texts = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    listed = spans.flatten()
    counts = listed.field("width").to_numpy().astype(np.int64) - WORDS + 1
    first = starts[texts] + listed.field("start").to_numpy()
    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    names = [_names(_sums(words, table), at, at + WORDS) for table in (0, 1)]
    return *names, at, np.full(len(at), WORDS)


def corpus_phrases(docs: DataFrame) -> DataFrame:
    """The phrases of ``docs`` (doc_id, mark, text), or all strings of the spans listed in a column ``spans``."""
    listed = "spans" in docs.columns
    schema = StructType().add("anchor", LongType()).add("phrase", LongType()).add(docs.schema["doc_id"])
    schema = schema.add("mark", LongType()).add("start", IntegerType()).add("width", IntegerType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoding.text_groups(batches, "text"):
            words, starts = word_hashes(texts)
            if listed:
                anchors, names, at, widths = _strings(words, starts, batch.column("spans"))
            else:
                anchors, names, at, widths = phrases(words, starts[1:], ANCHOR, WORDS, _sums)
            rows = np.searchsorted(starts, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array(names.view(np.int64)),
                    batch.column("doc_id").take(pa.array(rows)),
                    batch.column("mark").take(pa.array(rows)),
                    pa.array((at - starts[rows]).astype(np.int32)),
                    pa.array(widths.astype(np.int32)),
                ],
                schema.names,
            )

    return docs.select("doc_id", "mark", "text", *["spans"] * listed).mapInArrow(cut, schema)


def _later(found: DataFrame, kinds: DataFrame) -> DataFrame:
    """The phrases that are not the first of their kind, without words that the first one holds itself."""
    joined = found.join(kinds.where("n > 1"), ["anchor", "phrase"])
    joined = joined.where(~F.struct("doc_id", "mark", "start").eqNullSafe(F.col("first")))
    own = F.expr("doc_id <=> first.doc_id and mark = first.mark")
    begin = F.when(own, F.greatest("start", F.col("first.start") + WORDS)).otherwise(F.col("start"))
    return joined.select("doc_id", "mark", begin.alias("start"), (F.col("start") + F.col("width")).alias("end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans of words that 50-word strings cover which occur earlier: doc_id, mark, start, end; they may overlap.

    ``docs`` holds doc_id, mark (a hash of the text) and text. Earlier means at
    a smaller (doc_id, mark), null first, or earlier in the same text. White
    space and the case of A-Z don't matter.
    """

    def kinds_of(found: DataFrame, name: str) -> DataFrame:
        first = F.min(F.struct("doc_id", "mark", "start")).alias("first")
        width = F.first("width").alias("width")
        return stored(found.groupBy("anchor", "phrase").agg(first, width, F.count("*").alias("n")), name)

    found = corpus_phrases(docs)
    # Phrases whose anchor occurs once hold no repeats; most go here.
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(found.join(shared, "anchor", "left_semi"), "passage_phrases")
    kinds = kinds_of(found, "passage_kinds")
    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = kinds.join(several, "anchor", "left_semi").groupBy(
        F.col("first.doc_id").alias("_id"), F.col("first.mark").alias("_mark")
    ).agg(F.collect_list(F.struct("first.start", "width")).alias("spans"))
    edges = stored(edges, "passage_edges")
    texts = docs.join(broadcast_if_small(edges.select("_id", "_mark")), F.expr(SAME), "left_semi")
    strings = stored(corpus_phrases(texts.join(edges, F.expr(SAME))), "passage_strings")
    whole = _later(found, kinds.drop("width"))
    return whole.union(_later(strings, kinds_of(strings, "string_kinds").drop("width")))
