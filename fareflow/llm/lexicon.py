"""BPE encoding through a word lexicon: a minimal acyclic transducer with id outputs.

The most frequent pieces of the corpus (see ``encoding``) are compiled into an
automaton that shares prefixes and suffixes. Outputs on its arcs add up to the
place of the accepted piece in a table of token ids. The file is shipped once
to every executor, which memory-maps it; pieces it does not hold are merged by
the tokenizer itself, so ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from fareflow.llm import encoding
from fareflow.llm.common import stored

LEXICON_WORDS = 100_000
MAX_WORD_BYTES = 32


@dataclass(frozen=True)
class Automaton:
    """Arcs sorted by (state, byte), with target and output; ids of entry k are ids[starts[k]:starts[k + 1]]."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """The entry number of each word, -1 for words it does not hold; walks all words together."""
        offsets = words.offsets.to_numpy() if hasattr(words, "offsets") else None
        if offsets is None:
            offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        found = np.full(len(words), -1, np.int64)
        if not len(words) or not len(self.keys):
            return found
        data = np.frombuffer(words.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        active = np.flatnonzero((lengths > 0) & (lengths <= MAX_WORD_BYTES))
        state = np.zeros(len(active), np.int64)
        total = np.zeros(len(active), np.int64)
        for step in range(MAX_WORD_BYTES):
            key = (state << 8) | data[offsets[active] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            live = self.keys[arc] == key
            active, arc = active[live], arc[live]
            state, total = self.targets[arc].astype(np.int64), total[live] + self.outputs[arc]
            ends = lengths[active] == step + 1
            done = ends & self.final[state].astype(bool)
            found[active[done]] = total[done]
            active, state, total = active[~ends], state[~ends], total[~ends]
            if not len(active):
                break
        return found


def compile_automaton(words: list[bytes], ids: list[list[int]]) -> Automaton:
    """The minimal acyclic automaton of distinct ``words`` in byte order, with their ids in the same order.

    States are shared as soon as no later word can change them. An arc's
    output is the number of words before its branch, so outputs along a word
    sum to the word's place in the sorted list.
    """
    register: dict[tuple, int] = {}
    states: list[tuple] = []
    counts: list[int] = []

    def frozen(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            counts.append(node[0] + sum(counts[t] for _, t in node[1]))
        return register[key]

    path: list[list] = [[0, []]]  # open states of the last word: [is final, arcs]
    last = b""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        while len(path) > shared + 1:
            child = frozen(path.pop())
            path[-1][1].append((last[len(path) - 1], child))
        path.extend([0, []] for _ in word[shared:])
        path[-1][0] = 1
        last = word
    while len(path) > 1:
        child = frozen(path.pop())
        path[-1][1].append((last[len(path) - 1], child))
    root = frozen(path[0])
    # The start state gets number 0.
    number = lambda s: 0 if s == root else s + 1
    arcs = []
    for s, (final, edges) in enumerate(states):
        before = final
        for byte, target in edges:
            arcs.append((number(s) << 8 | byte, number(target), before))
            before += counts[target]
    arcs.sort()
    final = np.zeros(len(states) + 1, np.int32)
    for s, (is_final, _) in enumerate(states):
        final[number(s)] = is_final
    table = np.array(arcs, np.int64).reshape(-1, 3)
    starts = np.cumsum([0] + [len(x) for x in ids])
    return Automaton(
        keys=table[:, 0].copy(),
        targets=table[:, 1].astype(np.int32),
        outputs=table[:, 2].astype(np.int32),
        final=final,
        starts=starts.astype(np.int64),
        ids=np.array([i for x in ids for i in x], np.int32),
    )


def save(automaton: Automaton, path: str) -> None:
    """One file: a JSON line with the layout, then the arrays."""
    arrays = {name: getattr(automaton, name) for name in Automaton.__dataclass_fields__}
    layout, at = {}, 0
    for name, array in arrays.items():
        layout[name] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    header = json.dumps(layout).encode()
    header += b" " * (-(len(header) + 1) % 8) + b"\n"
    with open(path, "wb") as file:
        file.write(header)
        for array in arrays.values():
            file.write(array.tobytes() + b"\0" * (-array.nbytes % 8))


def load(path: str) -> Automaton:
    """Memory-map a saved automaton; processes of one machine share its pages."""
    with open(path, "rb") as file:
        header = file.readline()
    layout = json.loads(header)
    return Automaton(
        **{
            name: np.memmap(path, dtype, "r", len(header) + at, (n,)) if n else np.zeros(0, dtype)
            for name, (dtype, at, n) in layout.items()
        }
    )


def count_pieces(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each piece of at most 32 bytes occurs in all texts: piece, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            table = pa.concat_tables(held).group_by("piece").aggregate([("n", "sum")])
            table = table.select(["piece", "n_sum"]).rename_columns(["piece", "n"]).combine_chunks()
            return table

        for _, texts in encoding.text_groups(batches, text):
            words, codes, _ = encoding.pieces(texts)
            table = pa.table({"piece": words, "n": np.bincount(codes, minlength=len(words)).astype(np.int64)})
            held.append(table.filter(pa.compute.less_equal(pa.compute.binary_length(words), MAX_WORD_BYTES)))
            size += len(words)
            if size > 2_000_000:
                table = merged()
                held, size = [table], len(table)
                if size > 1_000_000:
                    yield from _plain(table)
                    held, size = [], 0
        if held:
            yield from _plain(merged())

    def _plain(table: pa.Table) -> list[pa.RecordBatch]:
        return table.cast(pa.schema([("piece", pa.string()), ("n", pa.int64())])).to_batches(100_000)

    partial = docs.select(F.col(text)).mapInArrow(counted, "piece string, n long")
    return partial.groupBy("piece").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, definition: str, words: int = LEXICON_WORDS, text: str = "text") -> str:
    """Compile the ``words`` most frequent pieces; returns the name of the file shipped to the executors.

    At most ``words`` pieces of at most 32 bytes reach the driver.
    """
    top = count_pieces(docs, text).orderBy(F.desc("n"), "piece").limit(words)
    # Collected directly, every task would send its own most frequent pieces to the driver.
    top = stored(top.select("piece"), "frequent_pieces")
    chosen = sorted(row.piece.encode() for row in top.collect())
    tokenizer = encoding.load_tokenizer(definition)
    encoded = tokenizer.encode_batch_fast([w.decode() for w in chosen], add_special_tokens=False)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    save(compile_automaton(chosen, [e.ids for e in encoded]), path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


class LexiconEncoder(encoding.CachedEncoder):
    """Encodes texts through a shipped lexicon and merges the words it does not hold."""

    def __init__(self, definition: str, automaton: Automaton):
        super().__init__(definition)
        self.automaton = automaton
        self.table = pa.LargeListArray.from_arrays(
            pa.array(np.asarray(automaton.starts)), pa.array(np.asarray(automaton.ids))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, starts = encoding.pieces(texts)
        place = self.automaton.places(words)
        unseen = np.flatnonzero(place < 0)
        merged = self.lists_of(words.take(pa.array(unseen)))
        place[unseen] = len(self.table) + np.arange(len(unseen))
        lists = pa.concat_arrays([self.table, merged])
        return encoding.joined(lists, place[codes], starts)


@lru_cache(maxsize=1)
def worker_encoder(definition: str, lexicon: str) -> LexiconEncoder:
    """The encoder that all tasks of one Python worker share, with the words it remembers."""
    return LexiconEncoder(definition, load(SparkFiles.get(lexicon)))


def encode_documents(
    docs: DataFrame, definition: str, lexicon: str, text: str = "text", decoded: bool = False
) -> DataFrame:
    """Replace the text column of ``docs`` by ``ids``, the token ids of the whole text (null: none).

    Other columns and all rows are kept as they are; a column ids is replaced.
    With ``decoded``, the text column holds what the tokenizer makes of the ids,
    special tokens included; null texts come back empty.
    """
    kept = [c for c in docs.columns if c not in (text, "ids")]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("ids", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add(text, StringType())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition, lexicon)
        spelled = token_bytes(encoder.tokenizer) if decoded else None
        for batch, texts in encoding.text_groups(batches, text):
            ids, starts = encoder.encode(texts)
            columns = [batch.column(c) for c in kept]
            columns.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)))
            if decoded:
                columns.append(decode(ids, starts, spelled))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(encoded, schema)


def decode(ids: np.ndarray, starts: np.ndarray, spelled: pa.Array) -> pa.Array:
    """The texts of id runs that begin at ``starts`` (one more entry at the end); invalid bytes become U+FFFD."""
    data = spelled.take(pa.array(ids))
    ends = np.frombuffer(data.buffers()[1], np.int64)
    view = memoryview(data.buffers()[2] or b"")
    bounds = ends[starts].tolist()
    return pa.array([str(view[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())


def token_bytes(tokenizer) -> pa.Array:
    """The bytes each id of a byte-level vocabulary stands for."""
    byte_of = {character: byte for byte, character in enumerate(encoding.byte_characters())}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    spelled = []
    for i in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(i) or ""
        spelled.append(special[i] if i in special else bytes(byte_of[c] for c in token))
    return pa.array(spelled, pa.large_binary())
