"""Hashes of all words in a batch of texts at once, over the batch's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Bytes of text handled at once; a longer text is handled alone.
CHUNK = 1 << 20


class Words(NamedTuple):
    """Hash, first byte and end byte of each word; words of text i are those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit values with every bit of the input spread over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(BASE)
    return (x ^ (x >> np.uint64(29))) * np.uint64(STEP)


@lru_cache(2)
def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 in 64-bit arithmetic."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(1)
def letter_values() -> np.ndarray:
    """A random value for each byte; A-Z count as a-z."""
    values = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of a string column: first and last row, their bytes, and where each text begins and ends in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def hash_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words are runs of bytes for which ``in_word`` holds; none crosses from one text to the next."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    size = 1 << max(20, len(data).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letter_values()[data] * powers(BASE, size)[: len(data)], dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts]
    return Words(scrambled(hashes + (ends - starts).astype(np.uint64)), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For every position, one hash of the words at the given places after it."""
    n = max(0, len(hashes) - places[-1])
    total = np.zeros(n, np.uint64)
    for k, place in enumerate(places):
        total = scrambled(total + hashes[place : place + n] + np.uint64(k))
    return total
