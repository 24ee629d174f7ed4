"""Every query with a SQL statement of its result matches DuckDB on that SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from bracketry.plans import queries
from bracketry.plans.oracle_sql import QUERY_SQL
from compare import assert_same_rows

TABLES = ["teams", "regular_games", "tourney_games", "tourney_seeds", "seasons", "rankings", "holdout_results", "pair_requests"]


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{Path(folder) / (table + '.parquet')}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    actual = getattr(queries, name)(spark, folder).toPandas()
    expected = duckdb_result(folder, QUERY_SQL[name])
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
