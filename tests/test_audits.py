"""Audits by content, stored top terms, CSV counts and time zones, each against plain Python."""

from __future__ import annotations

import os
import time
from collections import Counter, defaultdict
from datetime import date, timedelta

import bruteforce as B
import pytest
from pyspark.sql import functions as F

from httplog.operators import content_audit, sketches
from httplog.plans import jobs
from httplog.schema import WEBLOGS
from httplog.session import run_folder


def plain_audit(source, sink):
    hours = defaultdict(lambda: [0, 0, 0, 0])
    source, sink = Counter(source), Counter(sink)
    for row in source.keys() | sink.keys():
        s, t = source[row], sink[row]
        counts = hours[row[1] and row[1].replace(minute=0, second=0, microsecond=0)]
        for i, n in enumerate((s, t, max(s - t, 0), max(t - s, 0))):
            counts[i] += n
    return {(hour, *counts) for hour, counts in hours.items()}


def test_load_content_audit(spark, data_dir):
    source = B.clean_rows([r["value"] for r in B.load(data_dir, "access_lines")])
    sink = B.clean_rows([B.decode(r["value"]) for r in B.load(data_dir, "sent_lines")])
    got = jobs.load_content_audit(spark, data_dir).collect()
    assert {tuple(r) for r in got} == plain_audit(source, sink) and len(got) == len({r[0] for r in got})
    assert all(r["source_rows"] - r["lost_rows"] + r["surplus_rows"] == r["sink_rows"] for r in got)


def test_a_lost_and_a_doubled_row_do_not_cancel_out(spark, data_dir):
    rows = B.clean_rows([r["value"] for r in B.load(data_dir, "access_lines")])[:200]
    sink = [*rows[1:], rows[5]]
    got = content_audit.audit(spark.createDataFrame(rows, WEBLOGS), spark.createDataFrame(sink, WEBLOGS))
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, sink)
    assert got.agg(F.sum("lost_rows"), F.sum("surplus_rows")).first() == (1, 1)
    nothing = spark.createDataFrame([], WEBLOGS)
    assert content_audit.audit(nothing, nothing).count() == 0


def top_terms_hold(got, docs, ranges):
    """Every term with 1% of a range is there, none below 0.9%, and counts are right to 0.1%."""
    found = {(r["range_start"], r["range_end"], r["field"], r["term"]): r for r in got}
    assert len(found) == len(got)
    for start, end in ranges:
        inside = [d for d in docs if d["timestamp"] is not None and start <= d["timestamp"].date() < end]
        for field in sketches.TERM_FIELDS:
            counts = Counter(d[field] for d in inside)
            own = {k[3]: found.pop(k) for k in list(found) if k[:3] == (start, end, field)}
            assert {t for t, n in counts.items() if n >= 0.01 * len(inside)} <= own.keys()
            for term, r in own.items():
                assert r["total_requests"] == len(inside) and counts[term] >= 0.009 * len(inside)
                assert abs(r["est_requests"] - counts[term]) <= 0.001 * len(inside)
    assert not found


def test_stored_top_terms(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    days = {d["timestamp"].date() for d in docs if d["timestamp"] is not None}
    mondays = {d - timedelta(days=d.weekday()) for d in days}
    ranges = [(d, d + timedelta(days=1)) for d in days] + [(d, d + timedelta(days=7)) for d in mondays]
    top_terms_hold(jobs.stored_top_terms(spark, data_dir).collect(), docs, ranges)


def test_top_terms_of_days_stored_in_parts(spark, data_dir):
    """Many more terms than a summary keeps, stored in two runs."""
    logs = jobs.T.weblog_docs(spark, data_dir)
    rare = spark.range(60_000).select(
        F.concat(F.lit("/made/up/"), F.col("id")).alias("endpoint"), F.lit("-").alias("referer"), F.lit("10.0.0.1").alias("ip_address"),
        F.when(F.col("id") % 3 == 0, F.lit("2024-03-05")).otherwise(F.lit("2024-03-06")).cast("timestamp").alias("timestamp"),
    )
    rows = logs.select(rare.columns).unionByName(rare)
    target = run_folder(spark, "terms_in_parts")
    for half in range(2):
        sketches.store_top_terms(rows.where(F.pmod(F.xxhash64("endpoint", "ip_address"), F.lit(2)) == half), target)
    ranges = [(date(2024, 3, 5), date(2024, 3, 7)), (date(2024, 3, 1), date(2024, 4, 1)), (date(2020, 1, 1), date(2020, 1, 2))]
    stored = spark.read.schema("requests bigint, field string, terms binary, day date").parquet(target)
    assert stored.agg(F.max(F.length("terms"))).first()[0] < 1 << 20
    docs = [{**r.asDict(), "timestamp": r["timestamp"]} for r in rows.collect()]
    top_terms_hold(sketches.top_terms_in_ranges(stored, ranges).collect(), docs, ranges)


def test_csv_loss_check_counts_records(spark, data_dir):
    """Fields with commas, quotes and line breaks, empty and repeated records."""
    lines = B.load(data_dir, "access_lines")
    # Made up for the test.
    rows = [(r["line_no"], r["value"]) for r in lines] + [(-1, 'a "quoted", text\nover two lines\r\n'), (-1, None), (-1, None), (-2, ""), (-3, '"\\"')]
    folder = run_folder(spark, "csv")
    spark.createDataFrame(rows, "line_no bigint, value string").repartition(3).write.option("header", True).option("escape", '"').csv(folder)
    (got,) = jobs.csv_loss_check(spark, data_dir, folder).collect()
    sink = len(B.load(data_dir, "weblog_docs"))
    loss = len(rows) - sink
    verdict = "zero_loss" if loss == 0 else "loss" if loss > 0 else "surplus"
    assert tuple(got) == (len(rows), sink, loss, pytest.approx(100 * loss / len(rows)), verdict)


def test_recent_traffic_is_the_same_in_every_zone(spark, data_dir, monkeypatch):
    want = jobs.recent_traffic(spark, data_dir).selectExpr("unix_seconds(bucket_start)", "requests").collect()
    assert want
    try:
        monkeypatch.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        assert jobs.recent_traffic(spark, data_dir).selectExpr("unix_seconds(bucket_start)", "requests").collect() == want
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()
