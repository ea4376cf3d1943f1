"""Each corpus operator against a plain version of what it computes, on rows with every odd case."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import (
    encoding,
    lexicon,
    minhash,
    mixing,
    paragraphs,
    passages,
    pu_quality,
    quality_rules,
    substrings,
    token_counts,
    token_files,
    vectors,
)
from fareflow.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def definition(name: str) -> str:
    return Path(encoding.tokenizer_path(name)).read_text()


def components(nodes, links) -> dict:
    """The least node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_quality_measures(docs, no_docs, rows):
    got = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in quality_rules.judge(docs).collect()
    )
    want = Counter()
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        measures = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        want[(doc_id, *measures)] += 1
    assert got == want
    assert quality_rules.judge(no_docs).count() == 0


# Clean and bad texts written for the test.
CLEAN = {
    "english": "THE harbour was quiet when the first boats came in, and the crews sat down to mend their nets before noon.",
    "italian": "La mattina il fornaio apre la bottega molto presto, poi serve i clienti che aspettano davanti alla porta con pazienza e parlano del tempo.",
    "polish": "Rano piekarz otwiera sklep bardzo wcześnie, a potem podaje chleb ludziom, którzy czekają przed drzwiami i rozmawiają o pogodzie na dziś wieczór.",
    "greek": "Το πρωί ο φούρναρης ανοίγει το μαγαζί πολύ νωρίς και μετά δίνει ψωμί στους ανθρώπους που περιμένουν μπροστά στην πόρτα και μιλούν για τον καιρό.",
}
BAD = {
    "keywords": "cheap flights hotel deals discount voucher rental luxury resort booking travel insurance airport parking transfer shuttle cruise vacation package holiday offer",
    "symbols": "## the ** of && and || to $$ in %% is ## that ** for && it || with $$ as %% was ## on ** be",
    "shouting": "THE BEST OFFER OF THE YEAR IS HERE AND IT IS ONLY FOR YOU SO BUY IT NOW AND TELL ALL OF YOUR FRIENDS",
    "short": "The end of it.",
}


def test_rules_keep_clean_text_of_any_language(spark):
    table = spark.createDataFrame([*CLEAN.items(), *BAD.items(), ("none", None)], "name string, text string")
    assert {r.name for r in quality_rules.judge(table).where("kept").collect()} == set(CLEAN)


def test_words_change_the_quality_features(no_docs):
    texts = [f"The doctor gave {word} advice about the flu vaccine." for word in ("clear", "awful")]
    a, b = pu_quality.text_features(encoding.pa.array(texts, encoding.pa.large_string()))
    assert (a != b).any()
    model = pu_quality.train(no_docs, no_docs)
    assert pu_quality.score(no_docs, model).count() == 0


def test_near_duplicates_match_all_pairs(docs, no_docs, rows):
    sets = defaultdict(list)
    for doc_id, text, _ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        if doc_id is not None:
            sets[doc_id].append(shingles)
    links = [
        (a, b)
        for a in sets
        for b in sets
        for x in sets[a]
        for y in sets[b]
        if a < b and x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    want = components(sets, links)
    found = minhash.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text")).collect()
    assert len(found) == len(rows)
    assert {r.id: r.component_id for r in found if r.id is not None} == want
    assert minhash.near_duplicates(no_docs.select(F.col("doc_id").alias("id"), "text")).count() == 0


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    """A chain of small edits stays one component when its group is split into many blocks."""
    monkeypatch.setattr(minhash, "BLOCK", 4)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(30):
        words[i * 4] = f"changed{i}"
        texts.append((i, " ".join(words)))
    found = minhash.near_duplicates(spark.createDataFrame(texts, "id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_texts_apart_from_their_leader_meet_in_blocks(spark, monkeypatch):
    """An unrelated text leads a chain of small edits; no comparison may hold the whole chain."""
    monkeypatch.setattr(minhash, "BLOCK", 8)
    compare, largest = minhash._compare_blocks, []

    def measured(groups, percent):
        largest.append(groups.groupBy("leader", "block").count().agg(F.max("count")).first()[0])
        return compare(groups, percent)

    monkeypatch.setattr(minhash, "_compare_blocks", measured)
    words = [f"w{i}" for i in range(240)]
    texts = [(0, "a text that has nothing in common with the others")]
    for i in range(1, 60):
        words[i * 4] = f"changed{i}"
        texts.append((i, " ".join(words)))
    units = spark.createDataFrame(texts, "id long, text string")
    links = minhash.similar_links(same_key(units), lambda ids: units.join(ids, "id", "left_semi")).collect()
    assert set(components(range(60), links).values()) == {0, 1}
    assert len(largest) > 1 and max(largest) <= 4 * minhash.BLOCK


def same_key(units):
    """Classes that all share one band key, so every text is a candidate of every other."""
    n_shingles = F.greatest(F.size(F.split("text", " ")) - 4, F.lit(1)).cast("long")
    return units.select("id", n_shingles.alias("n_shingles"), F.array(F.lit(7).cast("long")).alias("bands"))


def test_far_texts_get_a_leader_of_their_own(spark, monkeypatch):
    """Two large groups of near copies under an unrelated leader: rows compared grow with the group, not its square."""
    compare, rows = minhash._compare_blocks, []

    def measured(groups, percent):
        rows.append(groups.count())
        return compare(groups, percent)

    monkeypatch.setattr(minhash, "_compare_blocks", measured)
    monkeypatch.setattr(minhash, "BLOCK", 8)
    texts = [(0, "a text that has nothing in common with the others")]
    for i in range(1, 201):
        words = [f"{'even' if i % 2 == 0 else 'odd'}{n}" for n in range(100)]
        words[i % 100] = f"changed{i}"
        texts.append((i, " ".join(words)))
    units = spark.createDataFrame(texts, "id long, text string")
    links = minhash.similar_links(same_key(units), lambda ids: units.join(ids, "id", "left_semi")).collect()
    assert set(components(range(201), links).values()) == {0, 1, 2}
    assert sum(rows) <= 4 * len(texts)


def test_blocks_hold_few_shingles(spark, monkeypatch):
    """Long texts fill a block sooner than short ones; links across such blocks are found all the same."""
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(20):
        words[i * 5] = f"changed{i}"
        texts.append((i, " ".join(words)))
    units = spark.createDataFrame(texts, "id long, text string")
    pairs = same_key(units).where("id > 0").select(F.lit(0).cast("long").alias("leader"), "id", "n_shingles")
    assert minhash._members(pairs).select("block").distinct().count() > 5
    links = minhash.similar_links(same_key(units), lambda ids: units.join(ids, "id", "left_semi")).collect()
    assert set(components(range(20), links).values()) == {0}


def test_repeated_strings_match_a_scan(docs, no_docs, rows):
    want, seen = Counter(), {}
    keyed = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc_id, text, _ in keyed:
        data = (text or "").encode()
        for i in range(len(data) - 99):
            place = (doc_id is not None, doc_id or 0, i)
            seen[data[i : i + 100]] = min(seen.get(data[i : i + 100], place), place)
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if seen[data[i : i + 100]] != (doc_id is not None, doc_id or 0, i):
                gone[i : i + 100] = True
        want[(doc_id, len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in substrings.remove_repeats(docs).collect())
    assert got == want
    assert substrings.remove_repeats(no_docs).count() == 0


def test_repeated_paragraphs_stay_once(docs, no_docs, rows):
    found = paragraphs.remove_repeated_paragraphs(docs)
    assert found.columns == [*docs.columns, "n_removed"]
    left = found.collect()
    assert len(left) == len(rows)
    unique = {(r.doc_id, r.text) for r in left}
    long = Counter(p for _, text in unique for p in (text or "").split("\n") if len(WORD.findall(p)) >= 25)
    assert max(long.values()) == 1
    before = {p for _, text, _ in rows for p in (text or "").split("\n") if len(WORD.findall(p)) < 25}
    assert before == {p for r in left for p in (r.text or "").split("\n") if len(WORD.findall(p)) < 25}
    assert paragraphs.remove_repeated_paragraphs(no_docs).count() == 0


def test_repeated_passages_go_wherever_lines_break(spark):
    """Passages inside a longer line, over short lines and over parts of two lines; the words are made up."""
    passage = [f"p{i}" for i in range(53)]
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    short_lines = "\n".join(" ".join(passage[i : i + 9]) for i in range(0, 53, 9))
    halves = f"{own('g', 5)} {' '.join(passage[:26])}\n{' '.join(passage[26:])} {own('h', 5)}"
    texts = [
        (1, f"{own('a', 30)} {' '.join(passage)} {own('b', 34)}"),
        (2, f"{own('c', 40)} {' '.join(passage)} {own('d', 3)}\nend"),
        (3, f"{own('e', 4)}\n{short_lines}\n{own('f', 4)}"),
        (4, halves),
        (5, " ".join(passage[:49])),
        (6, "x " * 400 + "y"),
    ]
    found = paragraphs.remove_repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string"))
    left = {r.doc_id: r.text for r in found.collect()}
    assert left == {
        1: texts[0][1],
        2: f"{own('c', 40)} {own('d', 3)}\nend",
        3: f"{own('e', 4)}\n{own('f', 4)}",
        4: f"{own('g', 5)}\n{own('h', 5)}",
        5: texts[4][1],
        6: "x " * 50 + "y",
    }


def test_passages_match_a_scan(docs, rows):
    texts = {(r[0] is not None, r[0] or 0, r[1] or "") for r in rows}
    words = {t[:2]: WORD.findall(t[2].translate(LOWER)) for t in texts}
    seen, want = {}, set()
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first = seen.setdefault(tuple(words[doc][i : i + 50]), (doc, i))
            begin = max(i, first[1] + 50) if first[0] == doc else i
            if first != (doc, i):
                want |= {(doc, k) for k in range(begin, i + 50)}
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    found = passages.repeated_passages(marked).collect()
    assert {((r.doc_id is not None, r.doc_id or 0), k) for r in found for k in range(r.start, r.end)} == want


def test_mix_meets_its_targets(docs, no_docs, rows):
    mixed = mixing.copies_to_take(docs).toPandas()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    assert len(mixed) == len(rows)
    assert mixed.groupby("source", dropna=False).source_size.first().sum() == sum(sizes.values())
    targets = mixed.groupby("source", dropna=False).target.first()
    assert targets.sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert mixed.copies.max() <= 2
    for source, group in mixed.groupby("source", dropna=False):
        taken = (group.copies * group["size"]).sum()
        assert abs(taken - group.target.iloc[0]) <= group["size"].max() / 2 + 1, source
    again = mixing.copies_to_take(docs.repartition(5)).toPandas()
    order = ["doc_id", "source", "size", "copies"]
    assert sorted(map(str, again[order].values.tolist())) == sorted(map(str, mixed[order].values.tolist()))
    assert mixing.copies_to_take(no_docs).count() == 0


@pytest.mark.parametrize("words", [5, 1000])
def test_lexicon_gives_the_tokenizers_ids_and_text(docs, no_docs, rows, words):
    name = definition("byte_bpe_50k.json")
    tokenizer = encoding.load_tokenizer(name)
    source = docs.select("doc_id", "text")
    shipped = lexicon.build_lexicon(source, name, words)
    encoded = lexicon.encode_documents(source, name, shipped, decoded=True)
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    ids = Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect())
    assert ids == Counter((row[0], tuple(i)) for row, i in zip(rows, want, strict=True))
    decoded = Counter((r.doc_id, r.text) for r in encoded.collect())
    texts = [tokenizer.decode(i, skip_special_tokens=False) for i in want]
    assert decoded == Counter((row[0], text) for row, text in zip(rows, texts, strict=True))
    assert lexicon.encode_documents(no_docs, name, lexicon.build_lexicon(no_docs, name)).count() == 0
    # Extra columns stay, and a column named like the result is replaced.
    clashing = docs.select("doc_id", "text", "kept", F.lit("old").alias("ids"))
    assert lexicon.encode_documents(clashing, name, shipped).columns == ["doc_id", "kept", "ids"]


def test_decoding_marks_broken_characters():
    tokenizer = encoding.load_tokenizer(definition("byte_bpe_50k.json"))
    spelled = lexicon.token_bytes(tokenizer)
    ids = tokenizer.encode("é中", add_special_tokens=False).ids
    runs = [ids, ids[:-1], ids[1:], []]
    starts = np.cumsum([0] + [len(r) for r in runs])
    got = lexicon.decode(np.array(sum(runs, [])), starts, spelled).to_pylist()
    assert got == [tokenizer.decode(r, skip_special_tokens=False) for r in runs]


def test_texts_of_several_groups_are_encoded_whole(spark, monkeypatch):
    monkeypatch.setattr(encoding, "GROUP_BYTES", 64)
    name = definition("byte_bpe_50k.json")
    tokenizer = encoding.load_tokenizer(name)
    texts = [f"Words of text {i}, " * (i % 9) for i in range(80)]
    batch = encoding.pa.RecordBatch.from_arrays([encoding.pa.array(texts)], ["text"])
    encoder = encoding.CachedEncoder(name, remember=200)
    got = []
    for _, group in encoding.text_groups(iter([batch]), "text", 64):
        ids, starts = encoder.encode(group)
        got += [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_automaton_finds_its_words_only():
    words = sorted({w.encode() for w in "tap taps top tops stop stops a an and été".split()})
    automaton = lexicon.compile_automaton(words, [[k] for k in range(len(words))])
    asked = [*words, b"ta", b"tapsx", b"x", b"stopsa"]
    places = automaton.places(encoding.pa.array([w.decode() for w in asked], encoding.pa.large_string()))
    assert places.tolist() == [*range(len(words)), -1, -1, -1, -1]


def test_length_histogram(docs, no_docs, rows):
    name = definition("byte_bpe_50k.json")
    tokenizer = encoding.load_tokenizer(name)
    lengths = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for _, text, _ in rows]
    found = token_counts.length_histogram(token_counts.token_lengths(docs, name)).collect()
    assert {r.n_tokens: r.n_docs for r in found} == Counter(lengths)
    for r in found:
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= r.n_tokens)
        assert r.quantile_to == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert token_counts.length_histogram(token_counts.token_lengths(no_docs, name)).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, rows):
    name = definition("word_bpe_49k.json")
    tokenizer = encoding.load_tokenizer(name)
    folder = run_folder(spark, "token_files_test")
    token_files.write_token_files(docs, name, folder, 2)
    found = sorted(token_files.checksums(token_files.read_token_files(spark, folder)).collect(), key=lambda r: r.start)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[(doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found[:-1]]).tolist()
    order = [r.doc_id for r in found if r.doc_id is not None]
    assert order == sorted(order)
    empty = run_folder(spark, "token_files_test")
    token_files.write_token_files(no_docs, name, empty, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_give_ids_as_bytes(spark, docs):
    name = definition("word_bpe_49k.json")
    folder = run_folder(spark, "token_files_test")
    token_files.write_token_files(docs, name, folder, 2)
    arrays = token_files.read_token_files(spark, folder)
    packed = token_files.read_token_files(spark, folder, as_bytes=True)
    want = Counter((r.doc_id, r.start, np.array(r.ids, "<u4").tobytes()) for r in arrays.collect())
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in packed.collect()) == want
    assert Counter(token_files.checksums(packed).collect()) == Counter(token_files.checksums(arrays).collect())
    assert token_files.id_type(name, 2).itemsize == 2
    assert token_files.id_type(name, 1 << 16).itemsize == 4


def test_words_that_differ_in_case_or_blanks_are_encoded_once():
    encoder = encoding.worker_encoder.__wrapped__(definition("word_bpe_49k.json"))
    encoder.encode(encoding.pa.array(["Été the The\nTHE été"], encoding.pa.large_string()))
    assert sorted(encoder.places) == ["the", "été"]


def test_folded_words_keep_the_ids_of_the_tokenizer():
    # Texts made up for this test, with special tokens, combining marks and symbols among the words.
    texts = [
        "", "Straße STRASSE ÿ Ÿ ß ẞ İstanbul ısı Æther ×2 ÷3 Ø ªb º µm",
        "don't DON'T we'LL it's' 'tis o'clock rock'n'roll", "a### b$$$ (c) \"d\" e&f g*h 100%x x%y#z!?",
        "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>The end|> of<| text", "H\u0331 A\u030a e\u0301t i\u0307 Cafe\u0301s",
        "two  blanks\ttab\r\nline\u00a0hard \u2003wide", "Привет Мир ΣΑΣ 中文 字 🙂🙂 a🙂b", "x" * 3000 + " " + "É" * 700, "word",
    ]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = encoding.load_tokenizer(definition(name))
        encoder = encoding.worker_encoder.__wrapped__(definition(name))
        for _ in range(2):
            ids, starts = encoder.encode(encoding.pa.array(texts, encoding.pa.large_string()))
            got = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_coder_starts_from_any_checkpoint():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 300_000), 5000).astype(np.int64)
    known, counts = np.unique(ids, return_counts=True)
    coder = token_files.Coder(known, token_files.scaled_frequencies(known, counts))
    payload, marks = coder.encode(ids)
    for k, mark in enumerate(marks):
        run = ids[k * token_files.CHECKPOINT_IDS :][: token_files.CHECKPOINT_IDS]
        assert (coder.decode(payload, mark, len(run)) == run).all()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 12))
    near = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 12)), base[:5]])
    data = [(i, [float(x) for x in v], i % 2 if i < 40 else (i - 40) % 20 % 2) for i, v in enumerate(near)]
    odd = [(90, None, 1), (91, [0.0] * 12, 1), (92, [float("nan")] * 12, 1), (93, [None] * 12, 0), (94, data[0][1], None), (95, [], 1)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int")
    unit = np.float32(near).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([d[2] for d in data])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None]) & ~np.eye(len(unit), dtype=bool)
    least = components(range(len(unit)), np.argwhere(linked).tolist())
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    want = {i: (int(linked[i].sum()), least[i]) for i in range(len(unit))} | {i: (0, i) for i, _, _ in odd}
    assert found == want
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_larger_codebooks_keep_the_recall_and_compare_a_smaller_share(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 16))
    near = np.concatenate([base, base[:250] + 0.25 * rng.normal(size=(250, 16))])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table, codewords=30).collect()}
    assert all(found[i] <= n for i, n in enumerate(linked))
    assert linked.sum() > 300 and sum(found.values()) >= 0.95 * linked.sum()

    assert vectors.codewords_for(1000) < vectors.codewords_for(10**7) < vectors.codewords_for(10**8)
    small, large = (vectors.fit_index(unit, k, 0.93, 0.99) for k in (8, 30))
    assert large.visits / 30**2 < small.visits / 8**2


def test_classifier_separates_unseen_junk(spark, docs, rows):
    # Junk made up for the test: symbols after every word.
    lines = [line for _, text, _ in rows[:60] for line in text.split("\n") if len(line) > 60]
    lines = [lines[i % len(lines)] + " " + lines[7 * i % 311] for i in range(2000)]
    texts = list(enumerate(lines)) + [(5000 + i, re.sub(r"\b ", "### ", line)) for i, line in enumerate(lines)]
    both = spark.createDataFrame(texts, "doc_id long, text string")
    train = both.where("doc_id % 2 = 0")
    model = pu_quality.train(train, train.where("doc_id < 1000").select("doc_id"))
    scores = {r.doc_id: r.score for r in pu_quality.score(both.where("doc_id % 2 = 1"), model).collect()}
    right = sum((s >= 0.5) == (i < 5000) for i, s in scores.items())
    assert right >= 0.95 * len(scores)
    assert pu_quality.score(docs, model).where("score between 0 and 1").count() == len(rows)
    untrained = pu_quality.train(train, train.where("false").select("doc_id"))
    assert pu_quality.score(train, untrained).where("score <> 0.5").count() == 0
