"""String expressions over catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SEPARATOR = "|"
# Stands in the catalog for a movie without genres.
NO_GENRE = "(genre unknown)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(genres) -> Column:
    """Number of ``|`` characters plus one; an empty string counts one."""
    g = _col(genres)
    return (F.length(g) - F.length(F.replace(g, F.lit(GENRE_SEPARATOR), F.lit("")))
            + F.lit(1)).cast("int")


def first_token(genres) -> Column:
    """Text before the first ``|``, or the whole string."""
    return F.substring_index(_col(genres), GENRE_SEPARATOR, 1)


def genre_words(genres) -> Column:
    """The distinct words between ``|``, as written; empty ones are left out."""
    return F.array_distinct(F.filter(F.split(_col(genres), r"\|"), lambda w: w != ""))


def release_year(title) -> Column:
    """Characters 5th-last to 2nd-last as a year when they are ASCII digits.

    ``Heat (1995)`` gives 1995; a title without a year, or ending in a
    space, gives null.
    """
    t = _col(title)
    four = F.substring(t, -5, 4)
    return F.when((F.length(t) >= 5) & four.rlike(r"\A[0-9]{4}\z"), four.cast("int"))


def strip_one_trailing_cr(value) -> Column:
    """Remove a single carriage return at the very end of a line."""
    return F.regexp_replace(_col(value), "\\r\\z", "")


def trim_blanks(value) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.btrim(_col(value), F.lit(" \t"))


def split_fixed(value, sep: str, n: int) -> list[Column]:
    """Split into exactly ``n`` fields; the last keeps the remainder.

    Missing fields are empty strings.
    """
    parts = F.split(_col(value), sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def positive_bigint(text) -> Column:
    """The value of an all-ASCII-digit string in 1..2^63-1, else null."""
    t = _col(text)
    v = t.try_cast("bigint")
    return F.when(t.rlike(r"\A[0-9]+\z") & (v >= 1), v)
