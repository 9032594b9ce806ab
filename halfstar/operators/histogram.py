"""Equal-width histograms as aggregates.

Two bin layouts are offered.  ``centered`` places bin centres on the minimum
and maximum: width (max - min) / (bins - 1) and origin
w/2 + floor((min - w/2) / w) * w.  ``grid`` spans the range with width
(max - min) / bins and origin floor(min / w) * w.  Both number a value x by
max(1, ceil((x - origin) / w)), rounding the quotient to 9 decimals first so
that values on an edge land in the same bin on every engine; bin b spans
(origin + (b-1) w, origin + b w].  A constant column gives one bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _layout(lo: Column, hi: Column, bins: int, centered: bool) -> tuple[Column, Column]:
    if centered:
        w = (hi - lo) / F.lit(bins - 1)
        origin = w / 2 + F.floor(F.try_divide(lo - w / 2, w)) * w
    else:
        w = (hi - lo) / F.lit(bins)
        origin = F.floor(F.try_divide(lo.cast("double"), w)) * w
    return w, origin


def bin_number(x: Column, w: Column, origin: Column) -> Column:
    return F.when(w == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.round(F.try_divide(x - origin, w), 9)))).cast("int")


def histogram(df: DataFrame, value: str, bins: int, by: list[str] | None = None,
              centered: bool = True, few_groups: bool = False) -> DataFrame:
    """Counts of ``value`` per bin, with bin edges, per group of ``by``.

    Output columns: ``by``..., bin, lower, upper, count.  One row per
    non-empty bin.  The per-group range is a small aggregate joined back;
    with no groups it is one broadcast row.  ``few_groups`` says that ``by`` has
    a handful of values at most, however large the data: their ranges are then
    broadcast too, so that a group holding most rows is not sent to one task.
    """
    by = list(by or [])
    data = df.where(F.col(value).isNotNull()).select(*by, value)
    stats = data.groupBy(*by).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    w, origin = _layout(F.col("__lo"), F.col("__hi"), bins, centered)
    stats = stats.select(*by, "__lo", w.alias("__w"), origin.alias("__o"))
    joined = data.crossJoin(F.broadcast(stats)) if not by else data.join(F.broadcast(stats) if few_groups else stats, by)
    counted = (joined.withColumn("bin", bin_number(F.col(value), F.col("__w"), F.col("__o")))
               .groupBy(*by, "bin", "__lo", "__w", "__o").agg(F.count("*").alias("count")))
    return counted.select(
        *by, "bin",
        F.when(F.col("__w") == 0, F.col("__lo"))
         .otherwise(F.col("__o") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        F.when(F.col("__w") == 0, F.col("__lo"))
         .otherwise(F.col("__o") + F.col("bin") * F.col("__w")).alias("upper"),
        F.col("count").cast("bigint").alias("count"))


def grid_histogram(df: DataFrame, x: str, y: str, bins: int, weight: str | None = None,
                   rows: str | None = None, names: tuple[str, str] = ("x_cell", "y_cell")) -> DataFrame:
    """Two-dimensional counts over a ``bins`` x ``bins`` grid.

    Each axis uses the ``grid`` layout; a constant axis has the single cell 1.
    With ``weight`` the cells sum that column (for pre-aggregated input), and
    ``rows`` names a further column that counts the rows summed.
    """
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = data.agg(F.min(x).alias("__xlo"), F.max(x).alias("__xhi"),
                     F.min(y).alias("__ylo"), F.max(y).alias("__yhi"))
    wx, ox = _layout(F.col("__xlo"), F.col("__xhi"), bins, centered=False)
    wy, oy = _layout(F.col("__ylo"), F.col("__yhi"), bins, centered=False)
    stats = stats.select(wx.alias("__wx"), ox.alias("__ox"), wy.alias("__wy"), oy.alias("__oy"))
    joined = data.crossJoin(F.broadcast(stats))
    amount = F.sum(weight) if weight else F.count("*")
    return (joined.select(bin_number(F.col(x), F.col("__wx"), F.col("__ox")).alias(names[0]),
                          bin_number(F.col(y), F.col("__wy"), F.col("__oy")).alias(names[1]),
                          *([F.col(weight)] if weight else []))
            .groupBy(*names).agg(amount.cast("bigint").alias("n"),
                                 *([F.count("*").cast("bigint").alias(rows)] if rows else [])))
