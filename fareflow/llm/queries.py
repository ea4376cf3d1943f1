"""Corpus queries: each applies one operator to its whole table, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import languages, lexicon, minhash, mixing, paragraphs, pu_quality, quality_rules, substrings, token_counts, token_files, vectors
from fareflow.llm.common import read_documents
from fareflow.llm.encoding import tokenizer_path
from fareflow.session import run_folder

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2  # closes each document in token files


def definition_of(name: str) -> str:
    """The JSON text of a tokenizer; executors get it with the task, not from their disks."""
    return Path(tokenizer_path(name)).read_text()


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    lengths = token_counts.token_lengths(read_documents(spark, data_dir), definition_of(BYTE_BPE))
    return token_counts.length_histogram(lengths)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    definition = definition_of(BYTE_BPE)
    encoded = lexicon.encode_documents(docs, definition, lexicon.build_lexicon(docs, definition), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list every document in them."""
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(read_documents(spark, data_dir), definition_of(WORD_BPE), folder, END_ID)
    return token_files.checksums(token_files.read_token_files(spark, folder, as_bytes=True))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the least doc_id of each is kept."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    found = minhash.near_duplicates(docs)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that the mix of all sources takes."""
    mixed = mixing.copies_to_take(read_documents(spark, data_dir))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source")


def repeated_paragraph_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the paragraphs that an earlier document has too."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return paragraphs.remove_repeated_paragraphs(docs).select("doc_id", "n_removed", "text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the least vec_id of each component is kept."""
    found = vectors.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    model = pu_quality.train(docs.where(~held_out), trusted)
    return pu_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    left = substrings.remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = languages.train(docs.where(~held_out & F.col("doc_id").isNotNull()).select("text", "lang"))
    found = languages.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
