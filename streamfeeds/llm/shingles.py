"""Hash the words of texts, and runs of words, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from streamfeeds.llm.tasks import text_bytes

SHINGLE_WORDS = 5

_random = np.random.default_rng(17)
#: A random number for each byte, with A-Z like a-z, and for each place in a shingle.
_BYTES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(257, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; no two numbers become equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the n + 1 bounds of each text's words."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = offsets[:-1][offsets[:-1] < len(data)]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letters = np.flatnonzero(inside)
    word_of = np.cumsum(first)[letters] - 1
    place = letters - starts[word_of]
    powers = np.cumprod(np.full(place.max() + 1, _BASE))
    bounds = np.searchsorted(word_of, np.arange(len(starts)))
    hashes = np.add.reduceat(_BYTES[data[letters]] * powers[place], bounds)
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A text of fewer than five words has one shingle, all its words; one
    without words, or null, has none.
    """
    hashes, bounds = words(texts)
    full = len(hashes) - SHINGLE_WORDS + 1
    runs = np.zeros(max(full, 0), np.uint64)
    for i in range(SHINGLE_WORDS if full > 0 else 0):
        runs += hashes[i : i + full] * _PLACES[i]
    runs = mix(runs)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
        else:
            few = hashes[start:end]
            yield mix((few * _PLACES[: len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))[: len(few)]
