"""Pearson correlation, correlation matrices and least-squares trends.

All statistics are aggregates, optionally per group, so one job covers every
segment of a large table.  Undefined values (constant columns, too few rows)
are null rather than errors, whatever the session's ANSI setting.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.stats import t_quantile, t_two_sided_p


def pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation; null when either column is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    return df.groupBy(*by).agg(F.count("*").alias("n"), pearson(x, y).alias("r"))


def correlation_matrix(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Long-form matrix (x, y, r) over every ordered pair of ``columns``.

    ``columns`` maps output names to column names.  One aggregate computes
    all deviations and covariances; the diagonal is exactly 1 for a
    non-constant column and null for a constant one.
    """
    names = list(columns)
    aggs = [F.stddev_samp(columns[n]).alias(f"sd_{i}") for i, n in enumerate(names)]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i < j:
                aggs.append(F.covar_samp(columns[a], columns[b]).alias(f"cov_{i}_{j}"))
    stats = df.agg(*aggs)
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            sd_ok = (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0)
            if i == j:
                r = F.when(sd_ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.when(sd_ok, F.try_divide(F.col(f"cov_{lo}_{hi}"),
                                               F.col(f"sd_{i}") * F.col(f"sd_{j}")))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*cells)))


@F.pandas_udf(T.DoubleType())
def _t_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for rv, nv in zip(r, n):
        if pd.isna(rv) or pd.isna(nv) or nv < 3 or abs(rv) >= 1.0:
            out.append(None)
            continue
        t = rv * ((nv - 2) / (1.0 - rv * rv)) ** 0.5
        out.append(t_two_sided_p(t, nv - 2))
    return pd.Series(out, dtype="float64")


def linear_trend(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with r and the p-value of r.

    Slope and intercept are null for a constant ``x``, r also for a constant
    ``y``, and the p-value where r is, below three rows, and for a perfect fit.
    The p-value is two-sided under Student's t with n - 2 degrees of freedom;
    it is computed on the one-row-per-group summary only.
    """
    by = list(by or [])
    summary = df.groupBy(*by).agg(
        F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        pearson(x, y).alias("r"),
    )
    return summary.select(
        *by, F.col("n").cast("bigint").alias("n"),
        "slope", "intercept", "r",
        _t_p_value(F.col("r"), F.col("n").cast("double")).alias("p_value"),
    )


@F.pandas_udf(T.DoubleType())
def _t_band_point(n: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(0.975, v - 2) if v >= 3 else None for v in n], dtype="float64")


def trend_band(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """The least-squares line of each group at every value of ``x``, with its 95% confidence band.

    Groups are few: their one-row summaries are broadcast.
    """
    summary = df.groupBy(*by).agg(
        F.count("*").cast("double").alias("n"), F.avg(x).alias("mx"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))
    left = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy"))
    summary = summary.withColumn("s", F.when(F.col("n") >= 3, F.sqrt(F.try_divide(left, F.col("n") - 2)))) \
        .withColumn("t", _t_band_point("n"))
    distance = F.col(x) - F.col("mx")
    width = F.col("t") * F.col("s") * F.sqrt(F.try_divide(F.lit(1.0), F.col("n"))
                                             + F.try_divide(distance * distance, F.col("sxx")))
    fit = F.col("intercept") + F.col("slope") * F.col(x)
    return (df.select(*by, x).distinct().join(F.broadcast(summary), by)
            .select(*by, F.col(x).alias("value"), fit.alias("fit"), (fit - width).alias("lower"), (fit + width).alias("upper")))
