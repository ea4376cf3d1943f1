"""Sets of five-word shingles as sorted 64-bit hashes, and circulant MinHash signatures of them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 2**64))
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that scatters its input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry at the end).

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    ``texts`` is a large_string array without nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets = offsets - first
    inside = ~_SPACE[data]
    start, end = inside.copy(), np.zeros(len(data) + 1, bool)
    start[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    start[cuts] = inside[cuts]  # a text starts a word of its own
    end[1:-1] = inside[:-1] & (~inside[1:] | start[1:])
    end[-1] = inside[-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    # A word's hash is the polynomial of its bytes, from one running sum over
    # the buffer, shifted back by the word's position.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_PRIME, len(data)))])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return mix64(hashes ^ (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = _TABLES.get(int(base))
    if table is None or len(table) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        table = np.ones(1, np.uint64)
        step = base
        while len(table) < size:
            table = np.concatenate([table, table * step])
            step = np.uint64(int(step) ** 2 % 2**64)
        _TABLES[int(base)] = table
    return table[:n]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text of fewer than five words has one shingle, the whole sequence; a
    text without words has none.
    """
    words, starts = word_hashes(texts)
    with np.errstate(over="ignore"):
        grams = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            grams += words[k : k + len(grams)] * _PLACE[k]
    grams = mix64(grams)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(grams[a : b - SHINGLE_WORDS + 1])
            keep = np.ones(len(found), bool)
            keep[1:] = found[1:] != found[:-1]
            sets.append(found[keep])
        elif b > a:
            short = int((words[a:b] * _PLACE[: b - a]).sum()) + b - a
            sets.append(mix64(np.array([short % 2**64], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def digest(found: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def circulant_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """MinHash signatures, one row of ``size`` coordinates per non-empty set.

    The first permutation scatters the shingles over the 32-bit integers;
    coordinate k is the least value the second permutation gives them after a
    circular shift by k. Two permutations so serve all coordinates.
    """
    spread = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    spread = (mix64(spread ^ _PRIME) >> np.uint64(32)).astype(np.uint32)
    bounds = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), size), np.uint32)
    # Blocks of sets that fit the processor's cache.
    at = 0
    while at < len(sets):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 16384)))
        first, last = int(bounds[at]), int(bounds[end]) if end < len(sets) else len(spread)
        block, starts = spread[first:last], bounds[at:end] - first
        x, y = np.empty_like(block), np.empty_like(block)
        for k in range(size):
            np.subtract(block, np.uint32(k), out=x)
            for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
                np.right_shift(x, np.uint32(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(factor), out=x)
            np.right_shift(x, np.uint32(16), out=y)
            np.bitwise_xor(x, y, out=x)
            out[at:end, k] = np.minimum.reduceat(x, starts)
        at = end
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; keys of different bands differ."""
    n, size = signatures.shape
    bands = signatures.reshape(n, size // rows, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(size // rows, dtype=np.uint64), (n, size // rows)).copy()
    for k in range(rows):
        keys = mix64(keys * _PRIME + bands[:, :, k])
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[place] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
