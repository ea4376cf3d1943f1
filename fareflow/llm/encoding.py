"""Encode whole texts with a BPE tokenizer, each distinct word once per batch.

A text is cut before every single blank or line break that stands between two
ordinary characters, and between a letter and a punctuation mark. BPE
tokenizers always cut there too, so the ids of a text are those of its pieces
in order. Cuts are skipped wherever that is not certain (runs of blanks,
control characters, rare Unicode spaces); pieces then hold more than one word
and stay exact.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are encoded in groups of about this many bytes, however long a batch is.
GROUP_BYTES = 1 << 20
ENCODED_WORDS = 5000  # distinct words encoded at a time
WORD_OVERHEAD = 150  # bytes that a remembered word takes beside its text and ids

# Words of Latin letters, whose lower case and composed form are one character each.
_LATIN_WORD = "^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LOWER_WORD = "^[a-zß-öø-ÿ]+$"

# The rules of tokenizers that lower-case texts and drop all blanks between words.
_FOLDING = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORDS_ONLY = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}

_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
# No mark that starts a contraction or stands within a special token.
_MARK[list(b'.,;:!?#$%&*()"')] = True
_LETTER[list(range(65, 91)) + list(range(97, 123))] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def byte_characters() -> str:
    """The character that byte-level vocabularies spell each of the 256 bytes with.

    Bytes that are printable in Latin-1 stand for themselves, the others for
    the characters from U+0100 on in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def text_groups(
    batches: Iterator[pa.RecordBatch], text: str, size: int = GROUP_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with their texts (null as empty), of bounded size or one row."""
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            base = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(at, end - at), texts.slice(at, end - at)
            at = end


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece numbers in order, and where each text starts among them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets = offsets - first
    ascii_char = (data > 32) & (data < 127)
    # Two-byte characters from U+00C0 on hold no white space.
    wide = (data >= 0xC3) & (data <= 0xDF)
    before = ascii_char.copy()
    before[1:] |= wide[:-1]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & before[:-2] & (ascii_char | wide)[2:]
    # Letters (ASCII, and U+00C0 to U+00FF but for two signs) end before a punctuation mark.
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= _MARK[data[1:]] & letter[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[starts] = True
    at = np.flatnonzero(cut)
    bounds = np.append(at, len(data)).astype(np.int64)
    array = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data))
    coded = array.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(at, offsets)


def id_lists(encodings: list) -> pa.Array:
    """The ids of encodings as a list array."""
    ids = [e.ids for e in encodings]
    ends = np.cumsum([0] + [len(x) for x in ids])
    flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat))


def joined(lists: pa.Array, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, and where each text's ids start (one more entry at the end)."""
    taken = lists.take(pa.array(codes))
    ends = taken.offsets.to_numpy()
    return taken.flatten().to_numpy(), (ends - ends[0])[starts]


class CachedEncoder:
    """Encodes texts with a tokenizer and remembers the ids of recent words, in about ``remember`` bytes."""

    def __init__(self, definition: str, remember: int = 32 << 20):
        self.tokenizer = load_tokenizer(definition)
        self.remember = remember
        self.places: dict[str, int] = {}
        self.lists = id_lists([])
        self.size = 0

    def encoded(self, words: list[str]) -> pa.Array:
        """The id lists of words, straight from the tokenizer."""
        return id_lists(self.tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def lists_of(self, words: pa.Array) -> pa.Array:
        """The id lists of distinct words."""
        texts = words.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(self.places.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(place < 0)
        if len(new):
            unseen = [texts[k] for k in new]
            # An encoding takes about a kilobyte until its ids are taken out.
            parts = [unseen[at : at + ENCODED_WORDS] for at in range(0, len(unseen), ENCODED_WORDS)]
            lists = pa.concat_arrays([self.encoded(part) for part in parts])
            size = lists.nbytes + sum(map(len, unseen)) + WORD_OVERHEAD * len(unseen)
            if self.size + size > self.remember:
                # Keep the words of this group only; memory stays bounded.
                known = np.flatnonzero(place >= 0)
                self.lists = self.lists.take(pa.array(place[known]))
                place[known] = np.arange(len(known))
                self.places = {texts[k]: at for at, k in enumerate(known)}
                self.size = self.lists.nbytes + sum(map(len, self.places)) + WORD_OVERHEAD * len(known)
            place[new] = len(self.lists) + np.arange(len(new))
            self.places.update(zip(unseen, place[new].tolist(), strict=True))
            self.lists = pa.concat_arrays([self.lists, lists])
            self.size += size
        return self.lists.take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order and the start of each text's ids."""
        words, codes, starts = pieces(texts)
        return joined(self.lists_of(words), codes, starts)


class FoldingEncoder(CachedEncoder):
    """A cached encoder for tokenizers that lower-case texts and mark where words end.

    To such a tokenizer a piece of Latin letters only is its lower-case form,
    whatever blank stands before it. These words need no normalising and no
    splitting: the tokenizer merges thousands of them in one call, and the
    marks tell their ids apart. All other pieces go the tokenizer's whole way.
    """

    def __init__(self, definition: str, remember: int = 32 << 20):
        super().__init__(definition, remember)
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        model = self.tokenizer.model
        self.merger = Tokenizer(model)
        self.merger.pre_tokenizer = Split(" ", "removed")
        self.spelling = byte_characters()[:32] + " " + byte_characters()[33:]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.last[number] = token.endswith(model.end_of_word_suffix)

    @staticmethod
    def fits(definition: str) -> bool:
        """Whether a tokenizer works that way and knows every byte, within words and as their end.

        Its added tokens must not look like words, or parts of words would be taken for them.
        """
        rules = json.loads(definition)
        model = rules["model"]
        suffix = model.get("end_of_word_suffix")
        return (
            (rules.get("normalizer"), rules.get("pre_tokenizer")) == (_FOLDING, _WORDS_ONLY)
            and bool(suffix)
            and not any(model.get(rule) for rule in ("dropout", "continuing_subword_prefix", "ignore_merges"))
            and not any(re.search(_LATIN_WORD, token["content"]) for token in rules.get("added_tokens") or [])
            and all(c in model["vocab"] and c + suffix in model["vocab"] for c in byte_characters())
        )

    def encoded(self, words: list[str]) -> pa.Array:
        lower = np.asarray(pc.match_substring_regex(pa.array(words, pa.large_string()), _LOWER_WORD))
        simple, others = np.flatnonzero(lower), np.flatnonzero(~lower)
        lists = super().encoded([words[k] for k in others])
        if len(simple):
            line = codecs.charmap_decode(" ".join([words[k] for k in simple]).encode(), "strict", self.spelling)[0]
            ids = np.array(self.merger.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int32)
            ends = np.append(0, np.flatnonzero(self.last[ids]) + 1)
            lists = pa.concat_arrays([lists, pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids))])
        return lists.take(pa.array(np.argsort(np.concatenate([others, simple]))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, starts = pieces(texts)
        lower = pc.utf8_lower(pc.utf8_ltrim(words, " \n"))
        folded = pc.if_else(pc.match_substring_regex(words, _LATIN_WORD), lower, words).dictionary_encode()
        return joined(self.lists_of(folded.dictionary), folded.indices.to_numpy()[codes], starts)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachedEncoder:
    """The encoder that all tasks of one Python worker share, with the words it remembers."""
    return (FoldingEncoder if FoldingEncoder.fits(definition) else CachedEncoder)(definition)
