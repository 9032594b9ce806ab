"""Operators on numbers against direct computation."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from halfstar.operators.median import exact_median, value_at
from halfstar.operators.products import column_products


@pytest.mark.parametrize("block", [128, 3])
def test_column_products(spark, block):
    rng = np.random.default_rng(1)
    cells = {(int(r), int(c)): float(rng.integers(-3, 4)) for r, c in rng.integers(0, 12, (60, 2))}
    cells |= {(99, c): 1.0 for c in range(40)}
    expected = defaultdict(lambda: [0.0, 0])
    for r in {r for r, _ in cells}:
        for a, b in combinations(sorted(c for own, c in cells if own == r), 2):
            expected[a, b][0] += cells[r, a] * cells[r, b]
            expected[a, b][1] += 1
    table = spark.createDataFrame([(*k, v) for k, v in cells.items()], "u long, i long, v double")
    found = {(r.low, r.high): [r["product"], r.n] for r in column_products(table, "u", "i", "v", block).collect()}
    assert found == dict(expected)


def test_column_products_of_the_nearest_columns_only(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(50, 40)) * (rng.random((50, 40)) < 0.5)
    table = spark.createDataFrame([(int(r), int(c), float(matrix[r, c])) for r, c in np.argwhere(matrix)], "u long, i long, v double")
    found = {(r.low, r.high): r["product"] for r in column_products(table, "u", "i", "v", 15, nearest=2).collect()}
    lengths = np.linalg.norm(matrix, axis=0)
    cosine = matrix.T @ matrix / np.outer(lengths, lengths)
    np.fill_diagonal(cosine, -2)
    for i, row in enumerate(cosine):
        for j in row.argsort()[-2:]:
            assert found[min(i, j), max(i, j)] == pytest.approx(row[j] * lengths[i] * lengths[j])
    assert len(found) < 40 * 39 / 4


def test_exact_median_by_narrowing(spark):
    rng = np.random.default_rng(2)
    cases = [rng.normal(size=501), np.repeat([1.5, 2.5, 7.0], [300, 300, 1]), np.append(rng.normal(size=300), [1e12, -1e-12]),
             np.nextafter(1.0, 2.0) ** np.arange(400), np.array([3.0])]
    for values in cases:
        table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
        assert exact_median(table, "v", sorted_values=5) == np.median(values)
        assert value_at(table, "v", len(values) - 1, sorted_values=5) == values.max()
    assert exact_median(table.where("v is null"), "v") is None
