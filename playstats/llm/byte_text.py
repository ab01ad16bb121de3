"""Numpy helpers over the UTF-8 bytes of texts, used inside Spark tasks.

Texts reach a task as Arrow arrays. Each one is handled on its own as an
array of bytes, so a task needs memory in proportion to its longest text.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd factors of the window hash, one for each place in a window.
_FACTORS = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, so that its powers repeat as late as possible
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 256))


def byte_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text, without copies."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1].tolist()
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in zip(bounds, bounds[1:]):
        yield flat[start:end]


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``in_word`` holds."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(in_word.tobytes()), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``n`` positions."""
    return _powers(1 << max(16, int(n).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` derives the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in each span; equal bytes hash alike wherever they stand."""
    content = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(content + (ends - starts).astype(np.uint64) * _FACTORS[0])


def word_hashes(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    starts, ends = word_spans(data, in_word)
    return span_hashes(prefix_sums(data), starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count] * _FACTORS[0]
    for k in range(1, size):
        total += words[k:k + count] * _FACTORS[k]
    return mix(total)


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    ranked = np.sort(values)
    return is_in(values, ranked[1:][ranked[1:] == ranked[:-1]])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    ranked = np.sort(values)
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return ranked[new]


def is_in(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether each value occurs in ``ranked``, which is sorted."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the stretches of ``length`` from ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:n]) > 0
