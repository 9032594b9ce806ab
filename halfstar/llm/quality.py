"""Document quality: Gaussian-kernel ridge regression over document statistics.

Random Fourier features approximate the kernel, so the fit needs only the
normal equations, which every partition sums over its own labelled rows.
Isotonic calibration then turns the ridge output into a probability.

Results for odd input: null and empty texts are scored like any other, with
all statistics zero.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.labels import remainder
from halfstar.llm.words import run_hashes
from halfstar.session import materialize

FREQUENCIES = 256
CALIBRATION_BINS = 2048

# Kinds of bytes: 0 symbol, 1 letter, 2 capital, 3 digit, 4 punctuation, 5 white space.
_KIND = np.zeros(256, dtype=np.int8)
_KIND[0x80:] = 1
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = 4
_KIND[[ord(c) for c in " \t\r\n\v\f"]] = 5

STATISTICS = ("symbols", "letters", "capitals", "digits", "punctuation", "spaces", "log_words", "word_length",
              "word_length_spread", "short_words", "symbol_words", "capital_words", "repeats", "distinct_words")


def statistics(texts) -> np.ndarray:
    """One row of the named statistics for each text."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    n = len(parts)
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    kind = _KIND[data]
    shares = np.bincount(owner * 6 + kind, minlength=6 * n).reshape(n, 6) / sizes[:, None]

    inside = np.concatenate([[False], kind != 5])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, last = edges[0::2], edges[1::2] - 1
    length = last - start + 1
    doc = owner[start]
    words = np.bincount(doc, minlength=n)

    def mean(values):
        return np.bincount(doc, values, n) / np.maximum(words, 1)

    h = run_hashes(data, start, length)
    repeat = np.zeros(len(h))
    repeat[1:] = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
    key = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
    distinct = np.bincount((key >> np.uint64(40)).astype(np.int64), minlength=n)
    average = mean(length)
    return np.column_stack([
        shares, np.log1p(words), np.log1p(average),
        np.log1p(np.sqrt(np.maximum(mean(length ** 2) - average ** 2, 0))),
        mean(length <= 3), mean(kind[last] == 0), mean(kind[start] == 2), mean(repeat),
        np.log1p(distinct) / np.maximum(np.log1p(words), 1)])


@dataclass
class QualityModel:
    """Standardisation, random frequencies, ridge weights and the calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        z = np.clip((stats - self.centre) / self.spread, -8, 8) @ self.frequencies + self.phases
        return np.column_stack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.edges, self.levels)

    def score(self, text: Column) -> Column:
        """The calibrated probability that a text is of good quality."""
        model = self

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(np.concatenate(
                [np.zeros(0)] + [model.calibrated(model.raw(statistics(part))) for _, part in slices(texts)]))

        return quality(text)


def _summed(rows: DataFrame, summary, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all rows of ``summary(statistics, labels)``, an array of the given shape.

    Every partition sums its own rows.  Spark then adds up the partitions'
    arrays cell by cell, so the driver gets one array however many there are.
    """
    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += summary(np.stack(batch["statistics"]), batch["label"].to_numpy())
        yield pd.DataFrame({"cells": [total.ravel()]})

    cells = (rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
             .mapInPandas(partial, "cells array<double>")
             .select(F.posexplode("cells").alias("at", "value"))
             .groupBy("at").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(shape[0] * shape[1])
    total[cells["at"]] = cells["value"]
    return total.reshape(shape)


def pooled_steps(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Isotonic regression on ordered bins: the non-decreasing rates nearest to good / total."""
    blocks: list[list[float]] = []
    for g, t in zip(good, total):
        blocks.append([g, t, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g1, t1, n1 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g1, blocks[-1][1] + t1, blocks[-1][2] + n1]
    return np.concatenate([np.full(int(n), g / t) for g, t, n in blocks])


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document."""
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([row for _, part in slices(texts) for row in statistics(part)], dtype=object)

    return documents.select("doc_id", describe("text").alias("statistics"))


def fit_quality(rows: DataFrame, *, ridge: float = 1e-2, width: float = 4.0, seed: int = 11) -> QualityModel:
    """Fit on all (statistics, label) rows, however many.

    Three passes over these short rows: moments, normal equations, and the
    calibration counts.  ``width`` is the kernel's width in standard deviations.
    """
    d = len(STATISTICS)
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(d), np.ones(d), rng.normal(size=(d, FREQUENCIES)) / width,
                         rng.uniform(0, 2 * np.pi, FREQUENCIES), np.zeros(FREQUENCIES + 1),
                         np.array([0.0]), np.array([0.5]))
    count, total, squares = _summed(rows, lambda x, y: np.stack(
        [np.full(d, len(x)), x.sum(axis=0), (x ** 2).sum(axis=0)]), (3, d))
    if not count.any():
        return model
    model.centre = total / count
    model.spread = np.sqrt(np.maximum(squares / count - model.centre ** 2, 1e-6))

    def equations(x, y):
        z = model.features(x)
        return np.column_stack([z.T @ z, z.T @ y])

    sums = _summed(rows, equations, (FREQUENCIES + 1, FREQUENCIES + 2))
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(len(sums)), sums[:, -1])

    def bins(x, y):
        at = np.clip((model.raw(x) + 0.5) / 2 * CALIBRATION_BINS, 0, CALIBRATION_BINS - 1).astype(int)
        return np.stack([np.bincount(at, y, CALIBRATION_BINS), np.bincount(at, minlength=CALIBRATION_BINS)])

    good, seen = _summed(rows, bins, (2, CALIBRATION_BINS))
    filled = np.flatnonzero(seen)
    model.edges = (filled + 0.5) * 2 / CALIBRATION_BINS - 0.5
    model.levels = pooled_steps(good[filled], seen[filled])
    return model


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every document with a quality label.

    Statistics are computed before the join, so that it moves short rows only.
    They are written once, as the fit reads them three times.
    """
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit_quality(materialize(with_statistics(documents).join(known, "doc_id").select("statistics", "label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, fitted on three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels the fit never sees.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder(4) != 2)
    model = fit_on_labels(documents, labels)
    return (documents.select("doc_id", (remainder(4) == 2).alias("held_out"),
                             model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
