"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest hashes of a text's distinct shingles, in order.
Sketches of parts merge into the sketch of the whole, and two sketches tell how
alike their texts are, how much of one lies in the other, and how many distinct
shingles a text has.  Everything here is a column expression.

Results for odd input: null, empty and blank texts have an empty sketch; two
empty sketches are fully alike, and an empty one is unlike any other.  A text
shorter than a shingle is one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_HASHES = 2.0 ** 64


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct 64-bit hashes of the text's shingles, rising."""
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.size(h) - words
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(last < 0, F.array(F.xxhash64(h))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])))

    # A one-element array names its element for the next step, so the words are hashed once.
    each = F.transform(F.array(hashed), shingles)[0]
    return F.slice(F.array_sort(F.array_distinct(each)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts' union."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(_HASHES / 2)) / F.lit(_HASHES)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has too."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
