"""Products of all pairs of columns of a sparse matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns whose products with as many others fit into one task's memory.
BLOCK_COLUMNS = 2_500
# A block has at most one part in so many of all entries, which spreads the work.
ENTRY_SHARES = 5


def column_products(entries: DataFrame, row: str, column: str, value: str, block: int = BLOCK_COLUMNS,
                    nearest: int | None = None) -> DataFrame:
    """(low, high, product, n) for every two columns that share a row, low < high.

    ``entries`` has one ``value`` per ``row`` and ``column``.  ``product`` sums
    up the products of the two columns' values over their ``n`` common rows.
    With ``nearest``, pairs are left out that can't be among that many with the
    largest cosine for either of their columns.

    A row with m entries adds m * (m - 1) / 2 pairs, so pairs are never moved
    before they are summed up.  The columns are cut into blocks of at most
    ``block`` (32,767 or fewer), the fullest columns first, and each pair of blocks has one task.
    It gets the entries of both blocks, row by row, and adds their products to a
    matrix.  So an entry moves once per block, however many rows there are.
    The columns themselves are a list that one task can hold, like a catalog.
    """
    import numpy as np
    import pyarrow as pa

    spark = entries.sparkSession
    square = F.col(value).cast("double") * F.col(value)
    columns = (entries.groupBy(column).agg(F.count("*").alias("n"), F.sqrt(F.sum(square)).alias("length"))
               .orderBy(F.desc("n"), column).toArrow())
    starts, filled, most = [], 0, sum(columns["n"].to_pylist()) / ENTRY_SHARES
    for place, n in enumerate(columns["n"].to_pylist()):
        if not starts or place - starts[-1] == block or filled + n > most:
            starts.append(place)
            filled = 0
        filled += n
    ids, lengths = columns[column].combine_chunks(), columns["length"].to_numpy()
    size, blocks = columns.num_rows, len(starts)
    bounds = np.array([*starts, size])
    own = np.repeat(np.arange(blocks), np.diff(bounds))
    places = spark.createDataFrame(pa.table({column: ids, "place": pa.array((np.arange(size) - bounds[own]).astype(np.int16)),
                                             "block": pa.array(own.astype(np.int32))}))

    # Equal values next to each other take less room on their way.
    cells = (entries.select(row, column, F.col(value).cast("double").alias("v")).repartition(row).join(F.broadcast(places), column)
             .groupBy(row, "block").agg(F.sort_array(F.collect_list(F.struct("v", "place"))).alias("e"))
             .groupBy(row).agg(F.collect_list(F.struct("block", F.col("e.place").alias("at"), F.col("e.v").alias("v"))).alias("all")))
    pairs = [(i, j) for j in range(blocks) for i in range(j + 1)]
    met = (cells.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")).where("x.block <= y.block")
           .select((F.expr("y.block * (y.block + 1) div 2") + F.col("x.block")).cast("int").alias("pair"), F.col("x.at").alias("x"), F.col("x.v").alias("xv"),
                   F.col("y.at").alias("y"), F.col("y.v").alias("yv")))
    met = met.repartitionById(max(1, len(pairs)), "pair")

    def summed(batches):
        found = {}
        for batch in batches:
            ends = {c: batch[c].offsets.to_numpy() for c in ("x", "y")}
            flat = {c: batch[c].flatten().to_numpy() for c in ("x", "xv", "y", "yv")}
            x_ends, y_ends = (ends[c] - ends[c][0] for c in ("x", "y"))
            for k, pair in enumerate(batch["pair"].to_pylist()):
                i, j = pairs[pair]
                height, width = bounds[i + 1] - bounds[i], bounds[j + 1] - bounds[j]
                if pair not in found:
                    found[pair] = np.zeros(height * width), np.zeros(height * width, np.int32)
                products, counts = found[pair]
                a, b = slice(x_ends[k], x_ends[k + 1]), slice(y_ends[k], y_ends[k + 1])
                at = flat["x"][a].astype(np.int64)[:, None] * width + flat["y"][b]
                products[at] += flat["xv"][a][:, None] * flat["yv"][b]
                counts[at] += 1
        for pair, (products, counts) in found.items():
            i, j = pairs[pair]
            shape = bounds[i + 1] - bounds[i], bounds[j + 1] - bounds[j]
            products, counts = products.reshape(shape), counts.reshape(shape)
            if i == j:
                np.fill_diagonal(counts, 0)
            kept = counts > 0
            if nearest is not None:
                kept &= near(products, kept, lengths[bounds[i]:bounds[i + 1]], lengths[bounds[j]:bounds[j + 1]])
            if i == j:
                kept = np.triu(kept)
            for top in range(0, shape[0], 100):
                low, high = np.nonzero(kept[top:top + 100])
                low += top
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(low + bounds[i])), ids.take(pa.array(high + bounds[j])),
                                                  pa.array(products[low, high]), pa.array(counts[low, high].astype(np.int64))], ["a", "b", "product", "n"])

    def near(products, kept, heights, widths):
        """Whether a cell is among the ``nearest`` of its row or column; rounding decides nothing."""
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = products / heights[:, None] / widths
        cosine[~kept] = -np.inf
        out = np.zeros(kept.shape, bool)
        for axis, n in enumerate(kept.shape):
            least = np.partition(cosine, n - nearest, axis).take([n - nearest], axis) if n > nearest else -np.inf
            out |= cosine >= least - 1e-9
        return out

    kind = entries.schema[column].dataType.simpleString()
    return (met.mapInArrow(summed, f"a {kind}, b {kind}, product double, n bigint")
            .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), "product", "n"))
