"""Arrow batches cut into slices of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Characters of text that a task expands into arrays at a time.  A single
# longer text still makes one slice, so texts are always seen whole.
SLICE_CHARS = 1 << 19


def slices(texts, limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first position, texts) of consecutive runs of about ``limit`` characters; null is empty."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield first, run
            run, size, first = [], 0, i
        run.append(text)
        size += len(text)
    if run:
        yield first, run


# Rows that a task exchanges with Python at a time: few if they hold texts, many if they hold numbers.
TEXT_ROWS = 1_000
NUMBER_ROWS = 4_000
# Bytes that it exchanges at a time at most, but for a single longer row.
EXCHANGE_BYTES = 2 << 20


def exchange_rows(spark: SparkSession, rows: int) -> None:
    """Set how many rows the session's next jobs send to Python at a time; it stays so until set again."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", EXCHANGE_BYTES)
