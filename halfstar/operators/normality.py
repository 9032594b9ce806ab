"""Shapiro-Wilk normality test per group.

Royston's approximation (Applied Statistics 44(4), 1995, algorithm AS R94)
gives the coefficients and the p-value for 3 to 5000 values.  Group sizes
are counted first with an aggregate; only groups inside that range are sent,
whole, to a pandas function, so no task ever holds more than 5000 values.
Other groups, and groups whose values are all equal, get a null statistic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.stats import normal_cdf, normal_quantile

MIN_VALUES = 3
MAX_VALUES = 5000

# Polynomial corrections of the two largest coefficients (AS R94), in
# powers of u = 1/sqrt(n) from u^1 to u^5.
_AN_CORRECTION = [0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_AN1_CORRECTION = [0.042981, -0.293762, -1.752461, 5.682633, -3.582633]


def _correction(coefs, u):
    return sum(c * u ** (k + 1) for k, c in enumerate(coefs))


def shapiro_wilk_coefficients(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    i = np.arange(1, n + 1)
    m = normal_quantile((i - 0.375) / (n + 0.25))
    big_m = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = np.empty(n)
    a_n = m[-1] / math.sqrt(big_m) + _correction(_AN_CORRECTION, u)
    if n > 5:
        a_n1 = m[-2] / math.sqrt(big_m) + _correction(_AN1_CORRECTION, u)
        phi = (big_m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = a_n, a_n1, -a_n, -a_n1
    else:
        phi = (big_m - 2 * m[-1] ** 2) / (1 - 2 * a_n ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[0] = a_n, -a_n
    return a


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """W statistic and p-value of a sample of 3 to 5000 values."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < MIN_VALUES or n > MAX_VALUES or x[0] == x[-1]:
        return None, None
    a = shapiro_wilk_coefficients(n)
    ss = float(np.sum((x - x.mean()) ** 2))
    w = min(1.0, float(np.dot(a, x)) ** 2 / ss)
    if n == 3:
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, p)
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        g = -math.log(gamma - math.log1p(-w)) if w < 1 else math.inf
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        g = math.log1p(-w) if w < 1 else -math.inf
    p = 1.0 - float(normal_cdf([(g - mu) / sigma])[0])
    return w, p


def normality_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, w, p_value) for each group of ``df``."""
    data = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    sizes = data.groupBy(group).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    testable = sizes.where((F.col("n") >= MIN_VALUES) & (F.col("n") <= MAX_VALUES)
                           & (F.col("lo") < F.col("hi"))).select(group)
    key_type = df.schema[group].dataType.simpleString()

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["v"].to_numpy())
        return pd.DataFrame({group: [pdf[group].iloc[0]], "w": [w], "p_value": [p]})

    tested = (data.join(testable, group, "left_semi").groupBy(group)
              .applyInPandas(test, schema=f"{group} {key_type}, w double, p_value double"))
    return (sizes.join(tested, group, "left")
            .select(group, F.col("n").cast("bigint").alias("n"), "w", "p_value"))
