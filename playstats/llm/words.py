"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes that the given byte table does not map to 0. All
texts of an Arrow column are handled together, without a Python object per word.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK_BYTES = 1 << 18
SLICE_BYTES = 1 << 18


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """What each byte counts as: 0 for separators, lower case for A-Z if ``fold_case``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
EXACT = byte_table(WHITE_SPACE, fold_case=False)
FOLDED = byte_table(WHITE_SPACE, fold_case=True)
LETTERS_AND_DIGITS = byte_table(PUNCTUATION, fold_case=True)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, BLOCK_BYTES), _powers(BASE_INVERSE, BLOCK_BYTES)


class Words(NamedTuple):
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``.

    ``starts`` and ``ends`` are byte places in ``data``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins and ends in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def in_slices(texts: pa.Array, size: int = SLICE_BYTES):
    """Cut a column into runs of texts of about ``size`` bytes, which fit the processor's cache."""
    _, bounds = bytes_of(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield texts.slice(i, j - i)
        i = j


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """Split and hash the words of each text; a null text has none."""
    data, bounds = bytes_of(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(table[data], 0, out=inside[:-1])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[bounds] = inside[bounds]
    before = bounds[bounds > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        n = int(ends[j - 1] - low)
        powers, inverses = _block_powers() if n <= BLOCK_BYTES else (_powers(BASE, n), _powers(BASE_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[low:low + n]] * powers[:n], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[b] - sums[a]) * inverses[a]
        i = j
    return Words(mixed(hashes), np.searchsorted(starts, bounds), starts, ends, data)


def rolling(hashes: np.ndarray, weights: list[int]) -> np.ndarray:
    """A hash of every run of ``len(weights)`` words; words of weight 0 do not count."""
    n = len(hashes) - len(weights) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for j, weight in enumerate(weights if n > 0 else []):
        if weight:
            total += hashes[j:n + j] * np.uint64(weight)
    return mixed(total)


def places_within(words: Words, span: int) -> np.ndarray:
    """The places at which a run of ``span`` words starts and ends in the same text."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return np.flatnonzero(text[:max(len(text) - span + 1, 0)] == text[span - 1:])


def windows(words: Words, weights: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of words that stay in one text, and their places in ``words.hashes``."""
    places = places_within(words, len(weights))
    return rolling(words.hashes, weights)[places], places


def odd_weights(n: int, seed: int = 1) -> list[int]:
    """``n`` fixed odd 64-bit multipliers."""
    x = mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2 * seed + 1) * BASE)
    return [int(v) | 1 for v in x]
