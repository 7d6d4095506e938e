"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(size, dtype=np.uint64)
    powers[1:] = base
    return np.multiply.accumulate(powers)


_LENGTH = 1 << 16
_UP, _DOWN = _powers(_BASE, _LENGTH), _powers(pow(_BASE, -1, 1 << 64), _LENGTH)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word; words end at ASCII white space, and A-Z are lower-cased."""
    global _LENGTH, _UP, _DOWN
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    if len(data) >= _LENGTH:
        _LENGTH = 2 * len(data)
        _UP, _DOWN = _powers(_BASE, _LENGTH), _powers(pow(_BASE, -1, 1 << 64), _LENGTH)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, ascending; with fewer words, the whole sequence is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    found = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        found = mixed(found * np.uint64(_BASE) + words[at : at + len(found)])
    return np.unique(found)
