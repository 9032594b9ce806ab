"""Parsers for raw ``::`` text deliveries stored one line per row.

Each line is validated with column expressions only; invalid lines are kept,
with a reason, in a quarantine frame instead of being dropped, so valid,
quarantined and skipped lines always add up to the delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import positive_bigint, split_fixed, strip_one_trailing_cr, trim_blanks

# The header line that starts each rating delivery file.
RATING_HEADER = "userId::movieId::rating::timestamp"


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Cut ``item::title::genres`` lines at their first two ``::``.

    One trailing carriage return is removed; blank lines give no row.  The
    id is trimmed and must be digits in 1..2^63-1; title and genres stay as
    written.  ``valid`` needs an id and a title that is not blank.
    """
    value = strip_one_trailing_cr(F.col("value"))
    fields = split_fixed(F.col("v"), "::", 3)
    parsed = (lines.select("line_no", value.alias("v"))
              .where(trim_blanks(F.col("v")) != "")
              .select("line_no", *[f.alias(n) for f, n in zip(fields, ["id_text", "title", "genres"])]))
    item_id = positive_bigint(trim_blanks(F.col("id_text")))
    return parsed.select(
        "line_no", item_id.alias("item_id"), "title", "genres",
        (item_id.isNotNull() & (trim_blanks(F.col("title")) != "")).alias("valid"),
        F.col("id_text"))


def catalog_line_reason():
    return (F.when(F.col("item_id").isNull(), F.lit("bad_item_id"))
            .when(trim_blanks(F.col("title")) == "", F.lit("empty_title")))


@dataclass
class IngestResult:
    """Valid typed rows, quarantined lines with a reason, and skipped lines."""

    valid: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


def _rating_value(text):
    """A plain decimal on the half-star scale 0.5..5, else null."""
    ok = text.rlike(r"\A0*(0\.50*|[1-4](\.[05]0*)?|5(\.0+)?)\z")
    return F.when(ok, text.try_cast("double"))


def ingest_rating_lines(lines: DataFrame) -> IngestResult:
    """Parse ``user::item::rating::epoch`` lines into typed ratings.

    Header and blank lines are skipped.  A line is valid when it has exactly
    four fields which, trimmed of spaces and tabs, are a positive id, a
    positive id, a half-star rating written as a plain decimal, and an
    all-digit epoch second that fits a bigint.
    """
    value = strip_one_trailing_cr(F.col("value"))
    staged = lines.select("line_no", "value", value.alias("v"))
    skip = (trim_blanks(F.col("v")) == "") | (F.col("v") == RATING_HEADER)
    skipped = staged.where(skip).select("line_no", "value")
    body = staged.where(~skip)
    parts = F.split(F.col("v"), "::")
    field = [trim_blanks(F.get(parts, i)) for i in range(4)]
    ts_text = field[3]
    checked = body.select(
        "line_no", "value", F.size(parts).alias("n_fields"),
        positive_bigint(field[0]).alias("user_id"),
        positive_bigint(field[1]).alias("item_id"),
        _rating_value(field[2]).alias("rating"),
        F.when(ts_text.rlike(r"\A[0-9]+\z"), ts_text.try_cast("bigint")).alias("ts"))
    reason = (F.when(F.col("n_fields") != 4, F.lit("field_count"))
              .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
              .when(F.col("item_id").isNull(), F.lit("bad_item_id"))
              .when(F.col("rating").isNull(), F.lit("bad_rating"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    checked = checked.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select("line_no", "user_id", "item_id", "rating", "ts")
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")
    return IngestResult(valid=valid, quarantine=quarantine, skipped=skipped)
