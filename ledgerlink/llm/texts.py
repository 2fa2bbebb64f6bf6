"""Words, shingles and their 64-bit hashes, as numpy arrays over one text at a time.

A word is a run of bytes other than space and the controls 0x09-0x0D. Hashes depend
only on the bytes, so every executor and every run gives the same ones.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2)
_BYTE_VALUE += np.uint64(1)
_BYTE_VALUE[_SEPARATOR] = 0

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the longest text seen so far."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, 2 * len(_powers), 4096)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverses")):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """The UTF-8 bytes of a text (none for a null), A-Z in lower case on request."""
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    return _LOWER[data] if lower else data


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word: a polynomial in its bytes, shifted to the word's start."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(data))
    return mix(np.add.reduceat(_BYTE_VALUE[data] * powers[: len(data)], starts) * inverses[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words[i : i + count]
    return mix(total + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` lower-cased words.

    A text with fewer words has its whole sequence as one shingle; without words it
    has none.
    """
    data = text_bytes(text, lower=True)
    words = word_hashes(data, word_spans(data)[0])
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
