"""Each query that has reference SQL beside its code against that SQL run in
DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

from httplog.plans import jobs

SQL_FILES = sorted((Path(__file__).resolve().parent.parent / "httplog").rglob("*.sql"))
TABLES = ["weblog_docs", "alert_docs", "access_lines", "topic_records", "timed_docs", "timed_alerts"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, data_dir, path):
    cols, want = duck(data_dir, path.read_text())
    df = getattr(jobs, path.stem)(spark, data_dir)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
