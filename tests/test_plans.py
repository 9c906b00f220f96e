"""Physical plans: parsing stays in the JVM, filters and columns reach the
scan, and top-N never sorts a whole table."""

from __future__ import annotations

from datetime import datetime

from httplog.operators.parse import clean_logs, drop_malformed, normalize_lines, parse_lines
from httplog.plans import dashboard as D
from httplog.plans import jobs
from httplog.sources import tables as T


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_no_python(spark, sf001):
    p = plan(jobs.clean_log_rows(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in p


def test_time_range_reaches_the_scan(spark, sf001):
    docs = T.weblog_docs(spark, sf001)
    p = plan(D.total_requests(D.in_range(docs, "timestamp", datetime(2024, 3, 6), datetime(2024, 3, 7))))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p
    assert "ReadSchema: struct<timestamp:timestamp>" in p


def test_top_n_plans_as_take_ordered(spark, sf001):
    p = plan(jobs.top_endpoints(spark, sf001))
    assert "TakeOrderedAndProject" in p and "ReadSchema: struct<endpoint:string>" in p


def test_normalize_and_drop_malformed(spark, sf001):
    lines = T.access_lines(spark, sf001)
    n = normalize_lines(lines).count()
    assert n == parse_lines(lines).count()
    assert drop_malformed(parse_lines(lines)).count() == clean_logs(lines).count()


def test_search_filters_reach_the_scan(spark, sf001, capsys):
    found = jobs.search_logs(spark, sf001, terms={"http_method": ["GET"]}, ranges={"status_code": (400, 499), "timestamp": (datetime(2024, 3, 6), datetime(2024, 3, 7))})
    found.explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters"))
    assert all(name in pushed for name in ("http_method", "status_code", "timestamp"))
    assert found.count() > 0


def test_dashboard_reads_the_requests_once(spark, sf001):
    """The stacked panels work on totals, not on the request table."""
    files = jobs.dashboard(spark, sf001).inputFiles()
    assert any("alert_docs" in f for f in files) and not any("weblog_docs" in f for f in files)
