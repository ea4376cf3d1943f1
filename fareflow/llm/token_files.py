"""Token files: all ids of a corpus in document order, entropy-coded in independent blocks.

A corpus folder holds two Parquet tables:

* ``table``: id, frequency. One static frequency table, summing to 2**20,
  shared by all blocks and made from the counts over the whole corpus.
* ``blocks/part=N``: one row per block, ascending in ``start`` (the number of
  ids before it) within a part and across parts. A block holds whole
  documents (``doc_ids``, ``doc_tokens``), and its ids are spread over 2048
  interleaved lanes of a range asymmetric numeral system. ``checkpoints``
  hold the lanes' states and the payload position every 2**17 ids, so a long
  block can be decoded from any of them; ``crc32`` guards the decoded ids.

Blocks don't depend on each other: any of them can be decoded alone, in
parallel, from the shared table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fareflow.llm import encoding
from fareflow.llm.common import stored

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
LANES = 2048
BLOCK_IDS = 1 << 18
CHECKPOINT_IDS = 1 << 17
TEXT_BYTES = 1 << 22  # texts encoded together; words that repeat among them are encoded once
LOW = 1 << 31  # lane states stay in [2**31, 2**63)

BLOCK_SCHEMA = (
    "part int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, crc32 long, "
    "checkpoints array<struct<word: long, states: binary>>, payload binary"
)


def scaled_frequencies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts scaled to integers of at least 1 that sum to 2**20 (for up to 2**19 ids)."""
    total = int(counts.sum())
    shares = [int(c) * (SCALE - len(ids)) // total for c in counts]
    frequencies = np.array(shares, np.int64) + 1
    frequencies[np.argmax(counts)] += SCALE - int(frequencies.sum())
    return frequencies


class Coder:
    """Encodes and decodes runs of ids with one frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        size = int(ids.max()) + 1 if len(ids) else 1
        self.frequency = np.zeros(size, np.uint64)
        self.frequency[ids] = frequencies
        self.base = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(size, dtype=np.uint32), self.frequency.astype(np.int64))
        self.pad = int(ids[np.argmax(frequencies)]) if len(ids) else 0

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[tuple[int, bytes]]]:
        """The payload (32-bit words) and the checkpoints (word position, lane states), first one at id 0."""
        rows = -(-len(ids) // LANES)
        grid = np.full(rows * LANES, self.pad, np.int64)
        grid[: len(ids)] = ids
        grid = grid.reshape(rows, LANES)
        frequency, base = self.frequency[grid], self.base[grid]
        state = np.full(LANES, LOW, np.uint64)
        words: list[np.ndarray] = []
        marks: list[tuple[int, bytes]] = []
        written = 0
        for row in range(rows - 1, -1, -1):
            f = frequency[row]
            full = state >= f << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
                written += len(words[-1])
                state[full] >>= np.uint64(32)
            quotient = state // f
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * f) + base[row]
            if row % (CHECKPOINT_IDS // LANES) == 0:
                marks.append((written, state.astype("<u8").tobytes()))
        payload = np.concatenate(words[::-1]).tobytes() if words else b""
        return payload, [(written - at, states) for at, states in reversed(marks)]

    def decode(self, payload: bytes, checkpoint: tuple[int, bytes], n: int) -> np.ndarray:
        """The ``n`` ids that follow a checkpoint."""
        at, states = checkpoint
        words = np.frombuffer(payload, "<u4").astype(np.uint64)
        state = np.frombuffer(states, "<u8").astype(np.uint64)
        rows = -(-n // LANES)
        out = np.empty((rows, LANES), np.uint32)
        for row in range(rows):
            slot = state & np.uint64(SCALE - 1)
            ids = self.symbol[slot]
            out[row] = ids
            state = self.frequency[ids] * (state >> np.uint64(SCALE_BITS)) + slot - self.base[ids]
            low = np.flatnonzero(state < LOW)
            if len(low):
                state[low] = (state[low] << np.uint64(32)) | words[at : at + len(low)]
                at += len(low)
        return out.reshape(-1)[:n]


def id_type(definition: str, end_id: int) -> np.dtype:
    """The narrower of two unsigned integer types that holds every id of a tokenizer and ``end_id``."""
    known = encoding.load_tokenizer(definition).get_vocab().values()
    return np.dtype("<u2" if max(end_id, *known, 0) < 1 << 16 else "<u4")


def ids_in(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """All ids of a binary column without nulls, in order."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(kind)


def packed(ids: np.ndarray, bounds: np.ndarray, kind: np.dtype) -> pa.Array:
    """A binary column of id runs between ``bounds``, one integer of type ``kind`` per id."""
    ends = (bounds * kind.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))]
    )


def encode_ordered(docs: DataFrame, definition: str, end_id: int, kind: np.dtype) -> DataFrame:
    """Token ids of every document, ranged by ``doc_id``: part, doc_id, start (within the part), n_ids, ids.

    ``ids`` are bytes, one integer of type ``kind`` per id: Spark moves them as
    a whole, not one by one. ``end_id`` closes each document. Null texts count
    as empty; rows with a null ``doc_id`` come first, and rows that share one
    follow each other.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.worker_encoder(definition)
        part, start = TaskContext.get().partitionId(), 0
        for batch, texts in encoding.text_groups(batches, "text", TEXT_BYTES):
            ids, starts = encoder.encode(texts)
            closed = np.insert(ids, starts[1:], end_id)
            bounds = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(batch), part, np.int32)),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(start + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    packed(closed, bounds, kind),
                ],
                ["part", "doc_id", "start", "n_ids", "ids"],
            )
            start += len(closed)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encoded, "part int, doc_id long, start long, n_ids long, ids binary")


def count_ids(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each id occurs: id, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(ids_in(batch.column(0), kind))
            if len(found) > len(total):
                found, total = total, found
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids.astype(np.int64), "n": total[ids].astype(np.int64)})

    return encoded.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files to the new folder ``folder``."""
    spark = docs.sparkSession
    kind = id_type(definition, end_id)
    encoded = stored(encode_ordered(docs, definition, end_id, kind), "token_ids")
    # One row per id of the vocabulary, whatever the corpus holds.
    counts = count_ids(encoded, kind).orderBy("id").toPandas()
    ids, frequencies = counts["id"].to_numpy(np.int64), np.zeros(0, np.int64)
    if len(ids):
        frequencies = scaled_frequencies(ids, counts["n"].to_numpy(np.int64))
    rows = [(int(i), int(f)) for i, f in zip(ids, frequencies, strict=True)]
    spark.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{folder}/table")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ids, frequencies)

        def block(documents: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(documents).select(["part", "doc_id", "start", "n_ids"])
            run = np.concatenate([ids_in(rows.column("ids"), kind) for rows in documents])
            payload, marks = coder.encode(run)
            record = {
                "part": table["part"][0].as_py(),
                "start": table["start"][0].as_py(),
                "n_ids": len(run),
                "doc_ids": table["doc_id"].to_pylist(),
                "doc_tokens": table["n_ids"].to_pylist(),
                "crc32": zlib.crc32(run.astype("<u4").tobytes()),
                "checkpoints": [{"word": at, "states": states} for at, states in marks],
                "payload": payload,
            }
            return pa.RecordBatch.from_pylist([record], schema=arrow_schema)

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            lengths = batch.column("n_ids").to_numpy()
            begin = 0
            for row, length in enumerate(lengths):
                # A block ends before it grows too long, and with its part.
                here = batch.column("part")[row].as_py() if row == begin else here
                if held and row == begin and held[-1].column("part")[0].as_py() != here:
                    yield block(held)
                    held, size = [], 0
                size += int(length)
                last = row + 1 == len(lengths)
                if size >= BLOCK_IDS or last or batch.column("part")[row + 1].as_py() != here:
                    held.append(batch.slice(begin, row + 1 - begin))
                    begin = row + 1
                    if size >= BLOCK_IDS:
                        yield block(held)
                        held, size = [], 0
        if held:
            yield block(held)

    arrow_schema = pa.schema(
        [
            ("part", pa.int32()),
            ("start", pa.int64()),
            ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())),
            ("crc32", pa.int64()),
            ("checkpoints", pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary())]))),
            ("payload", pa.binary()),
        ]
    )
    # Where each part starts: one total per part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = encoded.groupBy("part").agg(F.sum("n_ids").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.mapInArrow(blocks, BLOCK_SCHEMA).join(F.broadcast(bases), "part")
    placed = placed.withColumn("start", F.col("start") + F.col("base")).drop("base")
    placed.sortWithinPartitions("part", "start").write.partitionBy("part").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Decode token files: one row per document with doc_id, start and ids.

    ``start`` counts the ids of all documents before it. With ``as_bytes``,
    ``ids`` are not an array but bytes, a little-endian 32-bit integer per id.
    A block whose ids don't match its checksum raises an error.
    """
    table = spark.read.parquet(f"{folder}/table").toPandas()
    ids, frequencies = table["id"].to_numpy(np.int64), table["frequency"].to_numpy(np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ids, frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                marks, left = block["checkpoints"], block["n_ids"]
                runs = []
                for mark in marks:
                    runs.append(coder.decode(block["payload"], (mark["word"], mark["states"]), min(left, CHECKPOINT_IDS)))
                    left -= len(runs[-1])
                run = np.concatenate(runs)
                if zlib.crc32(run.astype("<u4").tobytes()) != block["crc32"]:
                    raise ValueError(f"damaged block at id {block['start']}")
                bounds = np.cumsum([0] + block["doc_tokens"])
                if as_bytes:
                    lists = packed(run, bounds, np.dtype("<u4"))
                else:
                    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(run.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["start"] + bounds[:-1]),
                        lists,
                    ],
                    ["doc_id", "start", "ids"],
                )

    stored_blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    kind = "binary" if as_bytes else "array<int>"
    return stored_blocks.drop("part").mapInArrow(documents, f"doc_id long, start long, ids {kind}")


def checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by n_tokens and ids_crc32, the CRC of the ids as little-endian 32-bit integers.

    Ids may be arrays or those integers' bytes, which Spark sums up itself.
    """
    if isinstance(documents.schema["ids"].dataType, BinaryType):
        n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
        return documents.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
            bounds = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("start"),
                    pc.list_value_length(lists).cast(pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
