"""The operators applied to the tables of a folder, compared with SQL that states the same result."""

from __future__ import annotations

import os

import duckdb

from sparkrecs.llm import queries


def stated(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


def test_exact_copies_match_sql(spark, sf001):
    found = queries.exact_copies(spark, sf001).collect()
    assert sorted(tuple(r) for r in found) == sorted(stated(queries.EXACT_COPIES_SQL, sf001, "documents"))
