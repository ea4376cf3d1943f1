"""Token counts from an exact histogram of document lengths.

Every document is encoded once; only its length is kept. Sums over the longer
lengths then answer, for every context limit, how many documents fit, how many
tokens remain after truncation and where each quantile lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm import encoding
from fareflow.llm.common import stored

# Lengths are summed in blocks of this many neighbouring values.
BLOCK = 4096


def token_lengths(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """One row per document: n_tokens, the number of ids of its whole text (null or empty: 0)."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.worker_encoder(definition)
        for _, texts in encoding.text_groups(batches, text):
            _, starts = encoder.encode(texts)
            yield pa.RecordBatch.from_pydict({"n_tokens": np.diff(starts).astype(np.int64)})

    return docs.select(F.col(text)).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Aggregate ``n_tokens`` into one row per distinct length, with sums over the lengths from there on.

    Columns: n_tokens; n_docs of that length; docs_at_least and
    tokens_at_least over documents of that length or longer; truncated_total,
    the tokens left when every document is cut to that length; and
    quantile_from and quantile_to, the share of documents shorter than the
    length and the share up to it, so quantile q is the row with
    quantile_from < q <= quantile_to. A limit between two lengths L has
    truncated total ``total - tokens_at_least + L * docs_at_least`` of the
    next longer row. No documents give no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    # Stored, because the counts are read twice and the texts must not be encoded twice.
    counts = stored(counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "length_counts")
    tokens = F.col("n_docs") * F.col("n_tokens")
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("b_docs"), F.sum(tokens).alias("b_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("b_docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("b_tokens").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("b_docs").over(everything).alias("docs"),
        F.sum("b_tokens").over(everything).alias("tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    summed = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(inside) + F.col("docs_after")).alias("docs_at_least"),
        (F.sum(tokens).over(inside) + F.col("tokens_after")).alias("tokens_at_least"),
        "docs",
        "tokens",
    )
    shorter = F.col("docs") - F.col("docs_at_least")
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (F.col("tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias(
            "truncated_total"
        ),
        (shorter / F.col("docs")).alias("quantile_from"),
        ((shorter + F.col("n_docs")) / F.col("docs")).alias("quantile_to"),
    )
