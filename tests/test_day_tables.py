"""Exchanging the files of tables by day: merged, replaced, searched."""

from __future__ import annotations

from collections import Counter
from datetime import date

import bruteforce as B
import pytest
from pyspark.sql import functions as F

from httplog.functions.ip import address_in_subnets
from httplog.plans import jobs
from httplog.schema import SECURITY_ALERTS, WEBLOG_DOCS, WEBLOG_FIELDS, WEBLOGS
from httplog.session import run_folder
from httplog.sources import day_tables
from httplog.sources import tables as T
from httplog.streaming import queries as P


def contents(df):
    return Counter(map(tuple, df.select(WEBLOG_DOCS.names).collect()))


@pytest.fixture
def landed(spark, data_dir):
    """The folder of a table with ten small files a day, and its rows."""
    folder = run_folder(spark, "landed")
    docs = T.weblog_docs(spark, data_dir)
    docs.withColumn("day", F.to_date("timestamp")).repartition(10).write.partitionBy("day").parquet(folder)
    return folder, contents(docs)


def test_compaction_keeps_every_row_once(spark, landed):
    table, want = landed
    report = {r["day"]: r for r in day_tables.compact(spark, table, WEBLOG_DOCS).collect()}
    assert report and all(r["files_before"] > 3 and r["files_after"] == 1 for r in report.values())
    assert {d: r["rows"] for d, r in report.items()}.items() <= Counter(r[2] and r[2].date() for r in want.elements()).items()
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want
    assert contents(spark.read.schema(WEBLOG_DOCS).parquet(table)) == want, "readers of the plain folder see the same rows"
    assert day_tables.compact(spark, table, WEBLOG_DOCS).count() == 0
    # Files that arrive later count at once and are merged with the others when they are many.
    late = day_tables.read(spark, table, WEBLOG_DOCS, days=[date(2024, 3, 5)])
    more = contents(late)
    assert more and all(r[2].date() == date(2024, 3, 5) for r in more)
    late.withColumn("day", F.to_date("timestamp")).repartition(8).write.mode("append").partitionBy("day").parquet(table)
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want + more
    assert [r["day"] for r in day_tables.compact(spark, table, WEBLOG_DOCS).collect()] == [date(2024, 3, 5)]
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want + more


def test_a_stop_leaves_the_table_as_it_was(spark, landed, monkeypatch):
    table, want = landed

    class Stop(Exception):
        pass

    def stopped(*_):
        raise Stop

    # The job ends after the new files are written, then before the log names them.
    for step in ("content_sum", "_exchange"):
        with monkeypatch.context() as m:
            m.setattr(day_tables, step, stopped)
            with pytest.raises(Stop):
                day_tables.compact(spark, table, WEBLOG_DOCS)
        assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want
    # Merged files that lack a row are noticed, and the old ones stay in place.
    with monkeypatch.context() as m:
        m.setattr(day_tables, "content_sum", lambda _: F.sum(F.xxhash64("_metadata.file_name").cast("decimal(20,0)")))
        with pytest.raises(RuntimeError, match="don't hold the rows"):
            day_tables.compact(spark, table, WEBLOG_DOCS)
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want
    assert day_tables.compact(spark, table, WEBLOG_DOCS).count() > 0
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want


def test_no_task_sorts_a_whole_file(spark, landed, monkeypatch):
    """Large files are put together from sorted stretches, and hold the same rows and range of clients."""
    table, want = landed
    monkeypatch.setattr(day_tables, "SORTED_BYTES", day_tables.files(spark, table).agg(F.sum("bytes")).first()[0] // 12)
    merged = day_tables._merge(spark.range(100).toDF("n"), 12 * day_tables.SORTED_BYTES, 6 * day_tables.SORTED_BYTES, ["n"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert merged.rdd.getNumPartitions() == 2 and plan.index("Exchange") < plan.index("Sort")
    writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    report = day_tables.compact(spark, table, WEBLOG_DOCS).collect()
    assert report and all(r["files_after"] == 1 for r in report) and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == writers
    assert contents(day_tables.read(spark, table, WEBLOG_DOCS)) == want
    for r in day_tables.files(spark, table).where("written").collect():
        low, high = spark.read.parquet(f"{table}/{r['file']}").agg(F.min("client_key"), F.max("client_key")).first()
        assert (r["low"] and r["low"][:31], r["high"] and r["high"][:31]) == (low and low[:31], high and high[:31])


def test_subnet_search_opens_few_files(spark, landed):
    table, _ = landed
    blocks = ["198.51.100.0/24", "2001:db8::/32"]
    want = contents(spark.read.schema(WEBLOG_DOCS).parquet(table).where(address_in_subnets(F.col("ip_address"), blocks)))
    assert contents(day_tables.in_subnets(spark, table, WEBLOG_DOCS, blocks)) == want
    small = day_tables.files(spark, table).agg(F.sum("bytes")).first()[0] // 26
    day_tables.compact(spark, table, WEBLOG_DOCS, target_bytes=small)
    found = day_tables.in_subnets(spark, table, WEBLOG_DOCS, blocks)
    assert contents(found) == want and want
    opened = day_tables.in_subnets(spark, table, WEBLOG_DOCS, blocks[:1]).inputFiles()
    assert 0 < len(opened) < day_tables.files(spark, table).count() / 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(client_key" in plan


def test_streamed_tables_can_be_compacted(spark, data_dir):
    """Ingest goes on after a compaction and neither loses nor repeats a row."""
    source, base = run_folder(spark, "topic"), run_folder(spark, "streamed")
    records = T.topic_records(spark, data_dir)
    sink = P.Sink(path=f"{base}/table", checkpoint=f"{base}/checkpoint", partition_by=["day"])
    want = Counter()
    for part in range(2):
        records.where(F.col("offset") % 2 == part).repartition(6).write.mode("append").parquet(source)
        stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 2).parquet(source)
        P.await_bounded(P.start_clean_logs(P.clean_stream(stream), sink, name=f"compacted_{part}"))
        want += Counter(map(tuple, P.clean_stream(records.where(F.col("offset") % 2 == part)).select(WEBLOG_FIELDS).collect()))
        day_tables.compact(spark, sink.path, WEBLOGS)
        assert Counter(map(tuple, day_tables.read(spark, sink.path, WEBLOGS).select(WEBLOG_FIELDS).collect())) == want


def test_reloaded_days_hold_what_the_log_says(spark, data_dir, monkeypatch):
    """The days of both tables are replaced, all else stays, also after a stop between the two."""
    first, last = date(2024, 3, 6), date(2024, 3, 7)
    tables = {}
    for name, time, df in (("requests", "timestamp", T.weblog_docs(spark, data_dir)), ("alerts", "attack_time", T.alert_docs(spark, data_dir))):
        tables[name] = run_folder(spark, f"reloaded_{name}")
        df.drop("doc_id").withColumn("day", F.to_date(time)).repartition(3).write.partitionBy("day").parquet(tables[name])
    inside = lambda t: t is not None and first <= t.date() <= last
    clean = B.clean_rows([r["value"] for r in B.load(data_dir, "access_lines")])
    floods = Counter((B.bucket(c[1], 10), c[0]) for c in clean if inside(c[1]))
    requests = Counter(c for c in clean if inside(c[1]))
    requests += Counter(tuple(d[f] for f in WEBLOG_FIELDS) for d in B.load(data_dir, "weblog_docs") if not inside(d["timestamp"]))
    alerts = Counter((w, ip, n, "DDoS_Attack") for (w, ip), n in floods.items() if n > 100)
    alerts += Counter(tuple(a[f] for f in SECURITY_ALERTS.names) for a in B.load(data_dir, "alert_docs") if not inside(a["attack_time"]))

    def held():
        found = day_tables.read(spark, tables["requests"], WEBLOGS), day_tables.read(spark, tables["alerts"], SECURITY_ALERTS)
        return tuple(Counter(map(tuple, df.collect())) for df in found)

    load = lambda: jobs.reload_days(T.access_lines(spark, data_dir), tables["requests"], tables["alerts"], first, last)
    with monkeypatch.context() as m:
        m.setattr(jobs.detect, "ddos_alerts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load()
    for _ in range(2):
        load()
        assert held() == (requests, alerts)
