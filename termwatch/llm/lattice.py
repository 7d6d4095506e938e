"""Lattices of vocabulary pieces over many words at once.

The edges of a word's lattice are the pieces found in it.  Words of equal
length are laid out as one matrix of characters, so that numpy finds the
edges of all of them together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: How SentencePiece vocabularies write a space.
SPACE = "▁"
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_WORDS_AT_ONCE = 20_000
#: Leading bits of a hash that tell most substrings from every piece.
_LEADING_BITS = 20


class Pieces:
    """A vocabulary with a fast search for its pieces inside words."""

    def __init__(self, pieces: dict[str, int]):
        self.longest = max(map(len, pieces), default=1)
        self.powers = np.array([pow(_BASE, k, 1 << 64) for k in range(self.longest + 1)], dtype=np.uint64)
        keys = [(self._hash(text), at) for text, at in pieces.items()]
        keys.sort()
        self.keys = np.array([k for k, _ in keys] or [0], dtype=np.uint64)
        self.ids = np.array([at for _, at in keys] or [-1], dtype=np.int32)
        leading = self.keys >> np.uint64(64 - _LEADING_BITS)
        starts = np.flatnonzero(np.diff(leading, prepend=~leading[:1]))
        #: For leading bits the first key that has them, or -1; and how many keys share theirs at most.
        self.first = np.full(1 << _LEADING_BITS, -1, dtype=np.int32)
        self.first[leading[starts]] = starts
        self.alike = int(np.diff(starts, append=len(leading)).max())

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * _BASE + (ord(c) + 1) * 0xBF58476D1CE4E5B9) & _MASK
        return value

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(hashes.shape, -1, dtype=np.int32)
        at = self.first[hashes >> np.uint64(64 - _LEADING_BITS)]
        likely = np.nonzero(at >= 0)
        at, some = at[likely], hashes[likely]
        for _ in range(self.alike - 1):
            at += self.keys[at] < some
            np.minimum(at, len(self.keys) - 1, out=at)
        found[likely] = np.where(self.keys[at] == some, self.ids[at], -1)
        return found

    def edges(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Groups of words of one length L: their indexes, and for each piece length l a matrix of piece ids.

        Entry ``[l - 1][w, i]`` is the piece that covers characters i to i+l of word w, or -1.
        """
        by_length: dict[int, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            by_length[len(word)].append(at)
        for length, members in by_length.items():
            for first in range(0, len(members) if length else 0, _WORDS_AT_ONCE):
                group = members[first : first + _WORDS_AT_ONCE]
                text = "".join([words[at] for at in group]).encode("utf-32-le", "surrogatepass")
                codes = np.frombuffer(text, dtype="<u4").reshape(len(group), length).astype(np.uint64)
                codes = (codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
                window, found = np.zeros((len(group), length + 1), dtype=np.uint64), []
                for size in range(1, min(self.longest, length) + 1):
                    # The hash of each substring of this size, from that of the one a character shorter.
                    window = window[:, :-1] * np.uint64(_BASE) + codes[:, size - 1 :]
                    found.append(self._find(window))
                yield np.array(group), found
