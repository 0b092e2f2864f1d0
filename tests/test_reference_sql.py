"""Each query with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from helpers import as_bag
from quayside.plans import runs
from quayside.sql import reference_sql

SQL = reference_sql()


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_query_matches_reference(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(runs, f"run_{name}")
    got = job(spark, str(folder))
    expected = duck(folder).execute(SQL[name])
    assert [c for c in got.columns] == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())
