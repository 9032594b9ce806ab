"""Every job that has a DuckDB statement returns the same rows as it."""

import pytest

from halfstar.plans import jobs
from halfstar.plans import sql as oracle
from halfstar.streaming import feed

from .compare import assert_same_rows, duckdb_rows, spark_local_datetimes
from .conftest import tables

NAMES = oracle.names()


def job(name):
    return getattr(jobs, name, None) or getattr(feed, name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, sf):
    d = tables(sf)
    df = job(name)(spark, d)
    rows = spark_local_datetimes(df.collect(), spark)
    cols, expected = duckdb_rows(d, oracle.load(name))
    assert_same_rows(rows, df.columns, expected, cols)
