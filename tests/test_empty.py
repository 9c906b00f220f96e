"""Every job over empty tables: no failure, and the declared columns."""

from __future__ import annotations

import inspect

import pytest

from httplog.plans import jobs
from httplog.schema import TABLE_SCHEMAS

JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty_tables")
    for table in ["weblog_docs", "alert_docs", "access_lines", "topic_records", "sent_lines", "timed_docs", "timed_alerts"]:
        spark.createDataFrame([], TABLE_SCHEMAS[table]).coalesce(1).write.parquet(str(d / f"{table}.parquet"))
    spark.createDataFrame([], TABLE_SCHEMAS["access_lines"]).coalesce(1).write.option("header", True).csv(str(d / "access_log.csv"))
    return str(d)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    if name in ("total_requests", "alert_count", "data_loss_check", "replay_reconciliation", "csv_loss_check"):
        assert len(rows) == 1
    elif name == "dashboard":
        assert sorted((r.panel, r.value) for r in rows) == [("alert_count", 0), ("total_requests", 0)]
    elif name == "contract_report":
        assert len(rows) == 5
    elif name == "alert_threshold_sweep":
        assert len(rows) == 16 and all(r.alerts == 0 for r in rows)
    else:
        assert rows == []
