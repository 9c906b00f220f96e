"""Streaming jobs: watermark timing across restarts, exactly-once sinks, and
each topic job against a plain-Python brute force."""

from __future__ import annotations

import os
import shutil
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import bruteforce as B
import pytest
from httplog.operators import detect
from httplog.plans import jobs
from httplog.session import run_folder
from httplog.sources.logs import read_topic_archive
from httplog.streaming import files, queries as P

BASE = datetime(2024, 3, 5)


def line(client: str, second: int) -> str:
    """A made-up Combined Log line for the tests."""
    t = BASE + timedelta(seconds=second)
    return (f'{client} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /login HTTP/1.1" 200 512 '
            f'"https://example.com/" "test-agent/1.0"')


def _k(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_k)


def test_watermark_steps_with_restarts(spark, tmp_path):
    """Each step lands one file and runs an available-now batch on the same
    checkpoints, so every step is also a restart."""
    landing = tmp_path / "landing"
    landing.mkdir()
    base = run_folder(spark, "test_steps")
    logs_sink = P.Sink(f"{base}/weblogs", f"{base}/ck_weblogs")
    alerts_sink = P.Sink(f"{base}/alerts", f"{base}/ck_alerts")
    steps = [
        (["A"] * 100, 5, [], 100),
        (["Z"], 69, [], 101),
        (["A"], 1, [], 102),  # behind the watermark, window still open
        (["Z"], 70, [(0, "A", 101)], 103),
        (["A"] * 3, 2, [(0, "A", 101)], 106),  # window already closed: dropped
        (["B"] * 101, 300, [(0, "A", 101)], 207),  # window stays open
    ]
    for i, (clients, second, want_alerts, want_rows) in enumerate(steps):
        (landing / f"step{i}.log").write_text("\n".join(line(c, second) for c in clients) + "\n")
        stream = files.file_log_stream(spark, str(landing))
        P.run_pipeline(stream, logs_sink, alerts_sink, bounded=True)
        got = spark.read.parquet(alerts_sink.path).collect() if os.path.exists(alerts_sink.path) else []
        got = sorted(((r.attack_time - BASE).total_seconds(), r.ip_address, r.request_count) for r in got)
        assert got == [(float(a), b, c) for a, b, c in want_alerts], f"step {i}"
        assert spark.read.parquet(logs_sink.path).count() == want_rows
    batch = rows(detect.ddos_alerts(spark.read.parquet(logs_sink.path)).select("attack_time", "ip_address",
                                                                                 "request_count"))
    assert batch == [(BASE, "A", 104), (BASE + timedelta(seconds=300), "B", 101)]


def test_batch_detector_boundaries(spark):
    cases = [
        ([("A", 5)] * 100, []),
        ([("A", 5)] * 101, [(0, "A", 101)]),
        ([("A", 9)] * 100 + [("A", 10)], []),
        ([("A", 9)] * 60 + [("A", 10)] * 60, []),
        ([("A", 5)] * 60 + [("B", 5)] * 60, []),
        ([("A", 5)] * 101 + [("A", 15)] * 101, [(0, "A", 101), (10, "A", 101)]),
    ]
    for rows_in, want in cases:
        df = spark.createDataFrame(
            [(c, BASE + timedelta(seconds=s)) for c, s in rows_in], "ip_address string, timestamp timestamp"
        )
        got = sorted(((r.attack_time - BASE).total_seconds(), r.ip_address, r.request_count)
                     for r in detect.ddos_alerts(df).collect())
        assert got == [(float(a), b, c) for a, b, c in want]
    nulls = spark.createDataFrame([("A", None)] * 101, "ip_address string, timestamp timestamp")
    assert detect.ddos_alerts(nulls).count() == 0


def _topic_clean(data_dir):
    out = []
    for r in B.load(data_dir, "topic_records"):
        s, m = B.match(B.decode(r["value"]))
        if m:
            out.append((r, B.typed(m)))
    return out


def test_topic_streams_match_brute_force(spark, data_dir):
    clean = _topic_clean(data_dir)
    want_rows = [t for _, t in clean]
    assert rows(jobs.stream_clean_logs(spark, data_dir)) == sorted(want_rows, key=_k)
    assert rows(jobs.weblog_stream_job(spark, data_dir)) == sorted(want_rows, key=_k)

    timed = [t for t in want_rows if t[1] is not None]
    cut = max(t[1] for t in timed) - timedelta(minutes=1)
    wc = Counter((B.bucket(t[1], 10), t[0]) for t in timed)
    want_alerts = sorted(((w, ip, n, "DDoS_Attack") for (w, ip), n in wc.items()
                         if n > 100 and w + timedelta(seconds=10) <= cut), key=_k)
    assert rows(jobs.stream_ddos_alerts(spark, data_dir)) == want_alerts

    mins = defaultdict(lambda: [0, 0, 0])
    for t in timed:
        m = mins[B.bucket(t[1], 60)]
        m[0] += 1
        m[1] += 1 if t[5] >= 400 else 0
        m[2] += t[6] or 0
    want_minutes = sorted(((w, *v) for w, v in mins.items() if w + timedelta(seconds=60) <= cut), key=_k)
    assert rows(jobs.stream_minute_metrics(spark, data_dir)) == want_minutes

    tot = defaultdict(lambda: [0, 0, None])
    for t in want_rows:
        v = tot[t[0]]
        v[0] += 1
        v[1] += t[6] or 0
        if t[1] is not None:
            v[2] = t[1] if v[2] is None else max(v[2], t[1])
    assert rows(jobs.stream_client_totals(spark, data_dir)) == sorted(((k, *v) for k, v in tot.items()), key=_k)

    rejected = []
    for r in B.load(data_dir, "topic_records"):
        text = B.decode(r["value"])
        s, m = B.match(text)
        if s is not None and not m:
            rejected.append((r["partition"], r["offset"], r["timestamp"], text))
    assert rows(jobs.stream_rejected_lines(spark, data_dir)) == sorted(rejected, key=_k)


def test_client_totals_survive_restart(spark, sf001, tmp_path):
    """Land half of the topic's files, run, stop; land the rest and resume
    on the same checkpoint: totals are counted exactly once."""
    staged = str(tmp_path / "staged")
    landing = tmp_path / "landing"
    landing.mkdir()
    spark.read.parquet(os.path.join(sf001, "topic_records.parquet")).repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    base = run_folder(spark, f"test_totals_{uuid.uuid4().hex[:6]}")
    table = P.KeyedTable(spark, f"{base}/table", "ip_address")

    def land_and_run(names):
        for name in names:
            shutil.copy(os.path.join(staged, name), landing / name)
        stream = P.clean_stream(read_topic_archive(spark, str(landing), streaming=True, max_files_per_trigger=1))
        P.await_bounded(P.start_client_totals(stream, table, f"{base}/checkpoint"))

    land_and_run(parts[:2])
    half = {r.ip_address: r.requests for r in table.read().collect()}
    land_and_run(parts[2:])
    land_and_run([])
    got = {r.ip_address: (r.requests, r.bytes) for r in table.read().collect()}
    full = {r.ip_address: (r.requests, r.bytes) for r in jobs.stream_client_totals(spark, sf001).collect()}
    assert 0 < sum(half.values()) < sum(v[0] for v in full.values())
    assert got == full


def test_detector_on_rocksdb_state(spark, sf001):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    P.use_rocksdb_state(spark)
    try:
        got = rows(jobs.stream_ddos_alerts(spark, sf001))
    finally:
        if before:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    timed = [t for _, t in _topic_clean(sf001) if t[1] is not None]
    cut = max(t[1] for t in timed) - timedelta(minutes=1)
    wc = Counter((B.bucket(t[1], 10), t[0]) for t in timed)
    assert got == sorted(((w, ip, n, "DDoS_Attack") for (w, ip), n in wc.items()
                          if n > 100 and w + timedelta(seconds=10) <= cut), key=_k)


def test_unbounded_job_stops_when_either_query_ends(spark, tmp_path):
    import threading
    import time as _time

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.log").write_text("\n".join(line("A", 5) for _ in range(3)) + "\n")
    base = run_folder(spark, "test_unbounded")
    logs_sink = P.Sink(f"{base}/weblogs", f"{base}/ck_weblogs")
    alerts_sink = P.Sink(f"{base}/alerts", f"{base}/ck_alerts")
    done = {}

    def run():
        done["queries"] = P.run_pipeline(files.file_log_stream(spark, str(landing)), logs_sink, alerts_sink,
                                         bounded=False)

    worker = threading.Thread(target=run, daemon=True)
    worker.start()
    deadline = _time.time() + 120
    while len(spark.streams.active) < 2 and _time.time() < deadline:
        _time.sleep(0.2)
    names = {q.name: q for q in spark.streams.active}
    assert {"weblogs", "security_alerts"} <= set(names)
    names["security_alerts"].processAllAvailable()
    names["weblogs"].processAllAvailable()
    _time.sleep(2)
    assert worker.is_alive(), "the job must keep running while both queries run"
    names["security_alerts"].stop()
    worker.join(timeout=120)
    assert not worker.is_alive()
    assert all(not q.isActive for q in done["queries"])


def test_sink_format_and_options_pass_through(spark, sf001):
    """A non-file sink (here the in-memory table) goes through the same
    start path as connector sinks such as Kafka."""
    sink = P.Sink(path="", checkpoint=run_folder(spark, "test_memory_sink"), format="memory")
    stream = P.clean_stream(jobs._topic_stream(spark, sf001))
    q = P.start_sink(stream.groupBy("http_method").count(), sink, "methods_now", mode="complete")
    P.await_bounded(q)
    got = {r.http_method: r["count"] for r in spark.table("methods_now").collect()}
    want = Counter(t[2] for _, t in _topic_clean(sf001))
    assert got == dict(want)


def test_future_dated_line_cannot_silence_the_detector(spark, tmp_path):
    """A line dated years ahead would move the watermark past every open
    window; with a bound on how far ahead rows may be, it is ignored."""
    far_future = line("X", 0).replace("05/Mar/2024", "05/Mar/2099")
    results = {}
    for bound in (None, "10 minutes"):
        landing = tmp_path / f"landing_{bool(bound)}"
        landing.mkdir()
        (landing / "a.log").write_text(line("Z", 0) + "\n")
        base = run_folder(spark, "test_future")
        sink = P.Sink(f"{base}/alerts", f"{base}/ck")
        steps = [[far_future], [line("A", 5)] * 101, [line("Z", 100)]]
        for i, lines in enumerate(steps):
            (landing / f"s{i}.log").write_text("\n".join(lines) + "\n")
            P.await_bounded(P.start_ddos_alerts(files.file_log_stream(spark, str(landing)), sink, max_ahead=bound))
        results[bound] = spark.read.parquet(sink.path).count() if os.path.exists(sink.path) else 0
    assert results[None] == 0
    assert results["10 minutes"] == 1


def test_keyed_table_misses_no_batch(spark, tmp_path):
    """Replayed batches change nothing; a lost one is an error."""
    table = P.KeyedTable(spark, str(tmp_path / "table"), "k")
    frame = lambda rows: spark.createDataFrame(rows, "k string, n long")
    for batch, rows_ in enumerate([[("a", 1), ("b", 1)], [], [("a", 2)]]):
        table.upsert(frame(rows_), batch)
        table.upsert(frame(rows_), batch)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1)]
    (tmp_path / "table" / "batch=1").rename(tmp_path / "elsewhere")
    with pytest.raises(RuntimeError, match="missing"):
        table.read()
