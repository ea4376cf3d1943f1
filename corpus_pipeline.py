"""Corpus preparation from raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it left (doc_id, text,
lang, source, n_chars) and is written as a table before the next one starts,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import lexicon, minhash, mixing, paragraphs, quality_rules
from fareflow.llm.common import broadcast_if_small, read_documents, stored
from fareflow.llm.queries import BYTE_BPE, definition_of


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each near-duplicate group.

    Of rows that share a doc_id one stays. Rows without a doc_id all stay,
    since a group can't name them.
    """
    found = stored(minhash.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text")), "components")
    rows = found.where("id is not null").groupBy(F.col("id").alias("doc_id")).agg(
        F.count("*").alias("n"), F.max(F.col("id") == F.col("component_id")).alias("kept")
    )
    gone = broadcast_if_small(stored(rows.where("n > 1 or not kept"), "not_single"))
    repeated = gone.where("kept").select("doc_id")
    single = docs.join(gone, "doc_id", "left_anti")
    return single.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut paragraphs that an earlier document has too; documents left without text go."""
    left = paragraphs.remove_repeated_paragraphs(docs).where("n_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their target weights."""
    return mixing.take_copies(docs, mixing.copies_to_take(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every text by its token ids."""
    definition = definition_of(BYTE_BPE)
    return lexicon.encode_documents(docs, definition, lexicon.build_lexicon(docs, definition))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
