"""White-space separated words of a batch of texts as flat arrays of hashes."""

from __future__ import annotations

import numpy as np

from halfstar.llm.words import mixed, run_hashes

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Tokens:
    """The words of texts, runs of anything but ASCII white space.

    ``hashes`` has one 64-bit hash for each word, the same for equal words, and
    ``ends`` the place in it where each text's words end.  A null text has none.
    """

    def __init__(self, texts, lower: bool = False):
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        if lower:
            parts = [p.lower() for p in parts]  # of bytes: A to Z only
        data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
        inside = np.empty(len(data) + 1, dtype=bool)
        inside[0] = False
        np.logical_not(_IS_SPACE[data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, stop = edges[0::2], edges[1::2]
        self.hashes = run_hashes(data, self.start, stop - self.start)
        text_ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
        self.ends = np.searchsorted(self.start, text_ends)
        self.counts = np.diff(self.ends, prepend=0)

    def doc(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def shingle_sets(texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct shingles of ``words`` words, sorted by both.

    Words count in lower case for A to Z.  A text with fewer words has one
    shingle, all of them; one without words has none.
    """
    tokens = Tokens(texts, lower=True)
    h, doc = tokens.hashes, tokens.doc()
    total = np.zeros(len(h), dtype=np.uint64)
    short = tokens.counts < words
    for k in range(words):
        # A short text's shingle starts at its first word and ends with it.
        shifted = np.zeros(len(h), dtype=np.uint64)
        if len(h) > k:
            shifted[:len(h) - k] = h[k:]
            shifted[:len(h) - k][doc[k:] != doc[:len(h) - k]] = 0
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + shifted)
    first = tokens.ends - tokens.counts
    place = np.arange(len(h)) - first[doc]
    whole = np.where(short[doc], place == 0, place <= tokens.counts[doc] - words)
    doc, total = doc[whole], total[whole]
    order = np.lexsort((total, doc))
    doc, total = doc[order], total[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (total[1:] != total[:-1])
    return doc[new], total[new]
