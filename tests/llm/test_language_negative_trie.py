"""Language prediction, hard negatives and conversation tries against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from fareflow.llm import languages, negatives, tries

# ---------------------------------------------------------------- languages


def invented_language(rng: random.Random, syllables: list[str], n: int) -> str:
    """Text made up for the tests from the syllables of one language."""
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


SYLLABLES = {"aa": ["th", "er", "in", "on", "ed"], "bb": ["eau", "ou", "é", "re", "le"], "cc": ["жа", "но", "ми", "ст", "ро"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(i, invented_language(rng, SYLLABLES[lang], 40), lang) for i in range(60) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", "cc"), (903, "word", None), (None, None, None)]
    rows += [rows[0]] * 5
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def cross_phrases(text: str, sample: str) -> int:
    """Phrases of a greedy parse of ``text`` into substrings of ``sample``."""
    at = phrases = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at += size
        phrases += 1
    return phrases


def test_phrases_equal_a_greedy_parse():
    rng = random.Random(1)
    samples = ["".join(rng.choice("abc ") for _ in range(300)), "".join(rng.choice("abcd") for _ in range(200))]
    samples = [" ".join(s.split()) for s in samples]
    symbols = languages.symbol_table(samples)
    tables = [languages.suffix_automaton(symbols[languages.code_points(s)], int(symbols.max()) + 1, 1 << 16) for s in samples]
    starts = np.array([0, len(tables[0])])
    model = languages.LanguageModel(["x", "y"], symbols, np.concatenate(tables), starts, np.ones(2))
    texts = ["".join(rng.choice("abcde") for _ in range(n)) for n in (0, 1, 2, 50, 255, 256, 0, 200)] + ["zz", "abc ABC"]
    got = model.phrases(pa.array(texts, pa.large_string()))
    assert got.tolist() == [[cross_phrases(t.lower(), s) for s in samples] for t in texts]
    # Long texts are parsed in pieces.
    long = "".join(rng.choice("abcd") for _ in range(1000))
    pieces = [long[k : k + languages.PIECE] for k in range(0, 1000, languages.PIECE)]
    got = model.phrases(pa.array([long, "a"], pa.large_string()))
    assert got[0].tolist() == [sum(cross_phrases(p, s) for p in pieces) for s in samples]


def test_automaton_knows_exactly_the_substrings():
    rng = random.Random(2)
    text = [rng.randint(1, 3) for _ in range(60)]
    table = languages.suffix_automaton(np.array(text), 5, 1 << 16)
    known = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, 61)}
    for _ in range(2000):
        word = tuple(rng.randint(1, 4) for _ in range(rng.randint(1, 7)))
        state = 0
        for symbol in word:
            state = table[state, symbol]
            if not state:
                break
        assert bool(state) == (word in known)


def test_predicted_languages(spark, labelled):
    model = languages.train(labelled.where("doc_id % 2 = 0"))
    assert model.languages == ["aa", "bb", "cc"]
    found = languages.predict(labelled.withColumnRenamed("lang", "score"), model).collect()
    assert len(found) == labelled.count()
    truth = {(r.doc_id, r.text): r.lang for r in labelled.collect()}
    texts = {r.doc_id: r.text for r in labelled.where("doc_id >= 900").collect()}
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in texts and r.doc_id != 903} == {900: "und", 901: "und", 902: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    counts = {(lang, r.lang_pred) for r in found if r.doc_id is not None and r.doc_id < 60 for lang in SYLLABLES if truth}
    assert {pred for _, pred in counts} == set(SYLLABLES)
    kept = labelled.where("doc_id % 2 = 1 and doc_id < 900").select("doc_id", "text", labelled.lang.alias("want"))
    assert languages.predict(kept, model).where("lang_pred <> want").count() == 0


def test_languages_without_training_text(spark, labelled):
    assert languages.train(labelled.where("text is null or doc_id > 900")) is None
    none = languages.predict(labelled.select("doc_id", "text"), None)
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}
    model = languages.train(labelled)
    assert languages.predict(labelled.where("false"), model).count() == 0


# ---------------------------------------------------------------- hard negatives


def plain_negatives(rows: list[tuple], anchors: set[int], positives=5, negatives=10, low=30, high=90) -> list[tuple]:
    score = lambda a, b: sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(a, b, strict=False))
    out = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-score(vector, v), i, lab) for i, lab, v in rows)
        near = [(i, -s) for s, i, lab in scored if lab == label and i != a][:positives]
        for p, s in near:
            fits = [(i, -t) for t, i, lab in scored if lab != label and low * s <= -100 * t <= high * s][:negatives]
            out += [(a, p, k + 1, i, s, t) for k, (i, t) in enumerate(fits)]
    return sorted(out)


VECTORS = "vec_id long, label int, embedding array<float>, score int"


def test_hard_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 7))
    vectors = [(centres[i % 6] + 0.3 * rng.normal(size=7)).astype(np.float32).tolist() for i in range(400)]
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    # A third of all rows share one vector; one vector is shorter; one label has two rows only.
    rows = [(i, lab, vectors[0] if i % 3 == 0 else v) for i, lab, v in rows]
    rows += [(500, 1, [0.5, 0.25]), (501, 9, vectors[4]), (502, 9, vectors[5]), (503, 8, [0.0] * 7)]
    odd = [(600, None, vectors[1]), (601, 1, None), (602, 1, [None] * 7), (603, 1, [float("nan")] * 7), (None, 1, vectors[2])]
    odd += [(604, 1, [float("inf")] + [0.0] * 6), rows[7], rows[7]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], VECTORS).repartition(3)
    anchors = table.where("vec_id % 20 = 0 or vec_id > 499")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, anchors).collect())
    assert got == plain_negatives(rows, {i for i, _, _ in rows if i % 20 == 0 or i > 499})
    assert negatives.hard_negatives(table.where("false"), anchors).count() == 0
    assert negatives.hard_negatives(table, anchors.where("false")).count() == 0


def test_scores_beyond_exact_doubles(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 2, (2.0**18 * rng.random(4)).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, table.where("vec_id < 9")).collect())
    assert got == plain_negatives(rows, set(range(9)))
    huge = spark.createDataFrame([(i, i % 2, [1e300, float(i)]) for i in range(4)], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(huge, huge).count() == 0


def test_boxes_skip_distant_leaves():
    rng = np.random.default_rng(6)
    values = np.floor(256 * np.concatenate([rng.random((2000, 3)), 20 + rng.random((64, 3))]))
    leaves = negatives.tiles(values, np.arange(len(values)))
    assert sorted(np.concatenate(leaves)) == list(range(len(values))) and max(map(len, leaves)) <= negatives.LEAF
    rows = np.concatenate(leaves)
    ends = pa.array(np.cumsum([0] + [len(x) for x in leaves]).astype(np.int32))
    table = pa.table(
        {
            "label": pa.array([0] * len(leaves)),
            "ids": pa.ListArray.from_arrays(ends, pa.array(rows)),
            "values": pa.ListArray.from_arrays(pa.array(3 * ends.to_numpy()), pa.array(values[rows].reshape(-1))),
        }
    )
    tree = negatives.Tree.of(table, 3)
    anchor = np.full(3, 256.0)
    least, largest = tree.limits(anchor[None])
    search = negatives.Search(tree, anchor, least[0], largest[0], -1)
    ids, _ = search.best(np.ones(len(leaves), bool), -negatives.MOST, negatives.MOST, 5)
    assert set(ids) <= set(range(2000, 2064)) and search.seen.sum() < len(leaves) / 2


# ---------------------------------------------------------------- conversation tries


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
        ends.setdefault(turns, []).append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


# Chat turns made up for the tests.
TURNS = [("user", "hi"), ("user", "hi there"), ("", "hi"), ("bot", ""), ("bot", "é中\n"), ("u", "serhi")]


@pytest.mark.parametrize("shard_turns", [tries.SHARD_TURNS, 30])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tries, "ENDS", 3)
    rng = random.Random(8)
    conversations = {c: [rng.choice(TURNS) for _ in range(rng.randint(1, 5))] for c in range(0, 240, 2)}
    # Many copies of one conversation, one long one, and some without turns.
    conversations |= {c: TURNS[:3] for c in range(1, 161, 2)} | {900: TURNS * 30, -5: [], 901: []}
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(c, None if t == 0 else t, r or None, x or None, e) for c, t, r, x, e in rows] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    members = spark.createDataFrame([(c,) for c in (-5, 901, 4, 4, None)], "conv_id long")
    members = members.union(table.select("conv_id"))
    got = sorted((tuple(r) for r in tries.prefix_trie(table, members).collect()), key=repr)
    assert got == plain_trie(conversations)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert tries.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Repeated rows are turns of their own.
    twice = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a")], schema)
    assert [r.depth for r in tries.prefix_trie(twice).orderBy("depth").collect()] == [0, 1, 2]


def test_double_array_has_only_its_children():
    trie = tries.DoubleArray(4)
    trie.add(np.zeros(3, int), np.array([2, 5, 9]))
    children = trie.step(np.zeros(12, int), np.arange(12))
    assert np.flatnonzero(children >= 0).tolist() == [2, 5, 9]
    trie.add(np.repeat(children[[2, 9]], 2), np.array([1, 7, 1, 7]))
    below = trie.step(children[[2, 2, 9, 9, 5]], np.array([1, 7, 1, 7, 1]))
    assert len(set(below[:4].tolist())) == 4 and (below[:4] > 0).all() and below[4] == -1
