"""Every job that has a plain-SQL statement returns exactly that statement's rows.

The statements run on DuckDB over the same Parquet tables, registered as
views under their table names, so the comparison is between two engines.
"""

from __future__ import annotations

import duckdb
import pytest

from tarewise import catalog
from tarewise.expected import expected_sql_all
from tarewise.sources.schemas import TABLE_NAMES
from tests.frames import diff, rows_of, spark_rows

STATEMENTS = expected_sql_all()


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    c = duckdb.connect()
    for name in TABLE_NAMES:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return c


@pytest.fixture(scope="module")
def con(sf_dir):
    c = _connect(sf_dir)
    yield c
    c.close()


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    c = _connect(odd_dir)
    yield c
    c.close()


def _compare(name, spark, folder, con):
    job = getattr(catalog, name)
    cols, got = spark_rows(job(spark, folder))
    cur = con.execute(STATEMENTS[name])
    names = [d[0] for d in cur.description]
    assert sorted(names) == sorted(cols)
    expected = rows_of(names, cur.fetchall(), cols)
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(name, spark, sf_dir, con):
    _compare(name, spark, sf_dir, con)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_rows(name, spark, odd_dir, odd_con):
    """The same on the small tables full of nulls, repeated rows and repeated keys."""
    _compare(name, spark, odd_dir, odd_con)
