"""Vectorised words, word hashes and prefixes of a batch of texts."""

from __future__ import annotations

import numpy as np

# A word byte is an ASCII letter or any byte of a non-ASCII character.
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("a"):ord("z") + 1] = True
_IS_WORD[0x80:] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_UNFACTOR = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
# Bytes that are read one by one; longer words add a hash of all their bytes.
STEPPED_BYTES = 32


class Words:
    """The lower-cased words of a batch of texts as flat arrays.

    ``doc`` gives each word's text, ``start`` and ``length`` its bytes in
    ``data``.  Null texts count as empty and have no words.
    """

    def __init__(self, texts):
        parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        self.n_docs = len(parts)
        self.data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
        inside = np.empty(len(self.data) + 1, dtype=bool)
        inside[0] = False
        np.take(_IS_WORD, self.data, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start = edges[0::2]
        self.length = edges[1::2] - self.start
        ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, self.n_docs))
        self.doc = np.searchsorted(ends, self.start, side="right")
        self.counts = np.bincount(self.doc, minlength=self.n_docs)

    def hashes(self, prefixes=()):
        """A 64-bit hash of each word, preceded by one of each prefix length.

        A word no longer than a prefix hashes as itself there.
        """
        h = np.full(len(self.start), 7, dtype=np.uint64)
        kept = {}
        alive = np.arange(len(h))
        for j in range(STEPPED_BYTES):
            if j in prefixes:
                kept[j] = h.copy()
            alive = alive[self.length[alive] > j]
            if not len(alive):
                break
            h[alive] = (h[alive] ^ self.data[self.start[alive] + j]) * _FACTOR
        long = np.flatnonzero(self.length > STEPPED_BYTES)
        if len(long):
            h[long] = (h[long] ^ run_hashes(self.data, self.start[long], self.length[long])) * _FACTOR
        return [mixed(kept.get(p, h)) for p in prefixes] + [mixed(h)]

    def grams(self, sizes):
        """(text numbers, hashes) of the overlapping character n-grams, for each n in ``sizes``.

        Only words with two neighbouring non-ASCII characters have them: in
        scripts without spaces such a word is a whole sentence.
        """
        lead = np.flatnonzero(self.data >= 0xC0)
        paired = lead[:-1][lead[1:] == lead[:-1] + _WIDTH[self.data[lead[:-1]]]]
        word = np.unique(np.searchsorted(self.start, paired, side="right") - 1)
        length = self.length[word]
        owner = np.repeat(word, length)
        at = np.arange(len(owner)) + np.repeat(self.start[word] - (np.cumsum(length) - length), length)
        first = _WIDTH[self.data[at]] > 0
        at, owner = at[first], owner[first]
        end = at + _WIDTH[self.data[at]]
        out = []
        for n in sizes:
            whole = np.flatnonzero(owner[n - 1:] == owner[:max(len(owner) - n + 1, 0)])
            start = at[whole]
            out.append((self.doc[owner[whole]], run_hashes(self.data, start, end[whole + n - 1] - start)))
        return out


def run_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each run, from running sums, so that long runs cost no more steps."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    powers = np.full((2, len(data)), 1, dtype=np.uint64)
    powers[0, 1:], powers[1, 1:] = _FACTOR, _UNFACTOR
    np.multiply.accumulate(powers, axis=1, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_HASH[data] * powers[0], out=sums[1:])
    return mixed((sums[start + length] - sums[start]) * powers[1, start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the high bits of ``h`` over all bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


_BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
# Bytes of the character that a byte begins; 0 inside a character.
_WIDTH = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])
