"""Each plan with a DuckDB SQL statement beside it must return the same rows.

The SQL is written independently of the Spark code, straight from what the
query is meant to return, and runs over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from conftest import LIBRARY_DIR, assert_same_rows, duck, duck_rows, find_query, spark_rows

SQL_FILES = sorted(LIBRARY_DIR.glob("*/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[f.stem for f in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, sql_file, scale, request):
    folder = request.getfixturevalue(scale)
    fn = find_query(sql_file.stem)
    df = fn(spark, folder)
    sql = sql_file.read_text()
    expected = duck_rows(folder, sql)
    assert list(df.columns) == list(duck(folder, sql).columns)
    assert_same_rows(spark_rows(df), expected)
