"""Language of whole texts by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of some labelled
text. A text is parsed greedily into the longest phrases that occur there. The
language that it takes the fewest phrases for wins; since a phrase points into
the labelled text, each counts with the logarithm of that text's length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.llm.encoding import text_groups

UNKNOWN = "und"

# What a model is fitted on, per language: passages of this many characters from this many distinct texts.
PASSAGE = 400
TEXTS = 100
# States of all automata together; a state's number takes two bytes.
STATES = 1 << 19
LETTERS = 80  # letters with a symbol of their own
SCRIPTS = 16  # symbols that rarer letters share by Unicode block

# Texts are parsed in pieces of this many characters, many at a time.
PIECE = 256
GROUP_BYTES = 1 << 20


@functools.cache
def letter_classes() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its lower-case form."""
    points = range(0x110000)
    lower = [ord(c) if len(c := chr(p).lower()) == 1 else p for p in points]
    return np.array([chr(p).isalpha() for p in points]), np.array(lower, np.uint32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def symbol_table(samples: list[str]) -> np.ndarray:
    """A symbol for each code point: 0 outside letters, one for each frequent letter, some for the rest."""
    letter, lower = letter_classes()
    share: dict[int, float] = {}
    for sample in samples:
        points = lower[code_points(sample)]
        found, counts = np.unique(points[letter[points]], return_counts=True)
        for point, count in zip(found.tolist(), counts.tolist(), strict=True):
            share[point] = max(share.get(point, 0), count / counts.sum())
    frequent = sorted(share, key=lambda p: (-share[p], p))[:LETTERS]
    symbols = np.arange(0x110000) // 128 % SCRIPTS + 1 + len(frequent)
    symbols[frequent] = np.arange(len(frequent)) + 1
    return np.where(letter, symbols[lower], 0).astype(np.uint8)


def suffix_automaton(symbols: np.ndarray, width: int, states: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; 0 is both the start and no transition.

    It ends where ``states`` would be exceeded.
    """
    after: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        if len(after) + 2 > states:
            break
        new = len(after)
        after.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = after[at][symbol]
            if length[target] > length[at] + 1:
                # The target also ends longer strings, so the shorter ones get a state of their own.
                split = len(after)
                after.append(dict(after[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and after[at].get(symbol) == target:
                    after[at][symbol] = split
                    at = link[at]
                link[target] = split
                target = split
            link[new] = target
        last = new
    table = np.zeros((len(after), width), np.uint16)
    for state, edges in enumerate(after):
        table[state, list(edges)] = list(edges.values())
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Symbols, and per language its automaton (all below each other) and the cost of a phrase."""

    languages: list[str]
    symbols: np.ndarray
    tables: np.ndarray
    starts: np.ndarray
    costs: np.ndarray

    def folded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, any run of other characters as one, and the place where each text begins."""
        whole = self.symbols[code_points("".join(texts.to_pylist()))]
        sizes = pc.utf8_length(texts).to_numpy()
        begins = np.cumsum(sizes) - sizes
        keep = whole != 0
        keep[1:] |= whole[:-1] != 0
        keep[begins[sizes > 0]] = True
        return whole[keep], np.concatenate([[0], np.cumsum(keep)])[begins]

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """How many phrases each text takes in each language."""
        symbols, begins = self.folded(texts)
        sizes = np.diff(begins, append=len(symbols))
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = begins[owner] + nth * PIECE
        left = np.minimum(sizes[owner] - nth * PIECE, PIECE)
        # Longest pieces first, so that those still going stand at the front.
        order = np.argsort(-left, kind="stable")
        owner, at, left = owner[order], at[order], left[order]
        going = np.searchsorted(-left, -np.arange(PIECE), side="left")
        state = np.zeros((len(self.languages), len(at)), np.int64)
        count = np.zeros(state.shape, np.int64)
        first = self.starts[:, None]
        flat, width = self.tables.reshape(-1), self.tables.shape[1]
        for step in range(PIECE):
            n = going[step]
            if not n:
                break
            symbol = symbols[at[:n] + step].astype(np.int64)
            now = state[:, :n]
            after = flat[(now + first) * width + symbol]
            ended = (after == 0) | (now == 0)
            count[:, :n] += ended
            state[:, :n] = np.where(after == 0, flat[first * width + symbol], after)
        return np.stack([np.bincount(owner, weights=c, minlength=len(texts)) for c in count], axis=1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text (-1: no letters), and by what share it beats the next one."""
        costs = self.phrases(texts) * self.costs
        best = costs.argmin(1)
        ordered = np.sort(costs, axis=1)
        second = ordered[:, 1] if costs.shape[1] > 1 else np.full(len(costs), np.inf)
        score = 1 - ordered[:, 0] / np.maximum(second, 1e-9)
        return best, np.clip(score, 0, 1)


def train(docs: DataFrame, texts: int = TEXTS, passage: int = PASSAGE) -> LanguageModel | None:
    """Fit a model to ``docs`` (text, lang); None if no row has both a language and letters.

    Each language is learned from passages of ``passage`` characters of at most
    ``texts`` distinct texts, chosen by hash, so repeated texts count once.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    named = labelled.select("lang", F.xxhash64("text").alias("name")).distinct()
    # First among the texts of each of some parts, so that no task sees many texts of a frequent language.
    chosen = named.withColumn("part", F.pmod("name", F.lit(64)))
    for key in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*key).orderBy("name")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts)
    chosen = chosen.select("lang", "name")
    chosen = F.broadcast(stored(chosen, "chosen_texts"))
    some = labelled.withColumn("name", F.xxhash64("text")).join(chosen, ["lang", "name"])
    begin = F.pmod("name", F.greatest(F.length("text") - passage, F.lit(0)) + 1) + 1
    some = some.groupBy("lang", "name").agg(F.min(F.substring("text", begin.cast("int"), F.lit(passage))).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in some.orderBy("lang", "name").collect():
        samples.setdefault(row.lang, []).append(row.text)
    if not samples:
        return None
    languages = sorted(samples)
    joined = ["\n".join(samples[lang]) for lang in languages]
    symbols = symbol_table(joined)
    states = min(1 << 16, STATES // len(languages))
    tables, costs = [], []
    for text in joined:
        known = symbols[code_points(text)]
        known = known[(known != 0) | np.concatenate([[True], known[:-1] != 0])]
        tables.append(suffix_automaton(known, int(symbols.max()) + 1, states))
        costs.append(np.log2(len(known) + 1))
    starts = np.cumsum([0] + [len(t) for t in tables[:-1]])
    return LanguageModel(languages, symbols, np.concatenate(tables), starts, np.array(costs))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` (text and any other columns).

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0. The score is the share by which the language beats
    the next best; on a tie the first in alphabetical order wins with score 0.
    A text of any length is parsed whole.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches, "text", GROUP_BYTES):
            best, score = model.predict(texts)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            readable = batch.column("_readable")
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "_readable")}
            columns["lang_pred"] = pc.if_else(readable, names, UNKNOWN)
            columns["score"] = pc.if_else(readable, pa.array(score), 0.0)
            yield pa.RecordBatch.from_pydict(columns)

    rest = [c for c in others if c != "text"]
    out = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*rest, "text", readable.alias("_readable")).mapInArrow(predicted, out)
