"""Loading, repairing and correcting tables, each against plain Python."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import bruteforce as B
import pandas as pd
import pytest
from pyspark.sql import functions as F

from httplog.functions import text as TX
from httplog.operators import blocklist, delivery, detect, sketches
from httplog.operators.quality import RULES
from httplog.plans import jobs
from httplog.session import run_folder
from httplog.streaming import queries as P


def test_blocklist_is_the_shortest_cover(spark, data_dir):
    own = [a["ip_address"] for a in B.load(data_dir, "alert_docs")]
    # Made up for the test: whole blocks, other spellings, both ends of the address space, and no addresses.
    made = [f"10.0.{i // 256}.{i % 256}" for i in range(3, 700)] + ["2001:db8::1", "2001:DB8:0::1", "2001:db8::", "::"]
    made += ["::ffff:10.0.0.2", "255.255.255.255", "0.0.0.0", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "host", "1.2.3.4\n", None]
    for texts in (own, made):
        rows = Counter()
        for text in texts:
            try:
                ip = ipaddress.ip_address(text or "")
            except ValueError:
                continue
            rows[getattr(ip, "ipv4_mapped", None) or ip] += 1
        want = []
        for v in (4, 6):
            for net in ipaddress.collapse_addresses(ip for ip in rows if ip.version == v):
                text = f"{net.network_address.exploded}/{net.prefixlen}"
                want.append((text, v, net.num_addresses, sum(n for ip, n in rows.items() if ip.version == v and ip in net)))
        df = spark.createDataFrame([(t,) for t in texts], "ip_address string")
        assert sorted(map(tuple, blocklist.address_blocks(df).collect())) == sorted(want)


@pytest.mark.parametrize("block", [7, 100_000])
def test_lost_stretches(spark, data_dir, block):
    lines, sent = B.load(data_dir, "access_lines"), {r["line_no"] for r in B.load(data_dir, "sent_lines")}
    # Some deliveries are left out for the test, so that stretches cross blocks.
    sent = {n for n in sent if n % 50 > 9}
    want, open_ = [], False
    for r in sorted(lines, key=lambda r: r["line_no"]):
        if not (r["value"] or "").strip():
            continue
        if r["line_no"] in sent:
            open_ = False
        elif open_:
            want[-1] = (want[-1][0], r["line_no"], want[-1][2] + 1)
        else:
            want.append((r["line_no"], r["line_no"], 1))
            open_ = True
    df = jobs.T.access_lines(spark, data_dir)
    numbers = spark.createDataFrame([(n,) for n in sent], "line_no bigint")
    assert sorted(map(tuple, delivery.lost_stretches(df, numbers, block).collect())) == want


def test_lost_lines_are_ready_for_replay(spark, data_dir):
    out = run_folder(spark, "lost")
    stretches = jobs.lost_line_repair(spark, data_dir, target=out).collect()
    sent = {r["line_no"] for r in B.load(data_dir, "sent_lines")}
    want = {r["line_no"]: r["value"] for r in B.load(data_dir, "access_lines")
            if (r["value"] or "").strip() and r["line_no"] not in sent}
    assert dict(map(tuple, spark.read.parquet(out).select("line_no", "value").collect())) == want
    assert sum(r.lines for r in stretches) == len(want)


def test_replay_keeps_file_order_in_each_partition(spark, data_dir):
    records = jobs.replay_records(jobs.T.access_lines(spark, data_dir).repartition(5), partitions=3)
    got = records.withColumn("task", F.spark_partition_id()).collect()
    want = defaultdict(list)
    for r in sorted(B.load(data_dir, "access_lines"), key=lambda r: r["line_no"]):
        if (r["value"] or "").strip():
            want[r["line_no"] % 3].append(r["value"].strip())
    for p, lines in want.items():
        own = [r for r in got if r.partition == p]
        assert len({r.task for r in own}) == 1
        assert [bytes(r.value).decode() for r in own] == lines


def test_gated_load(spark, data_dir):
    table, held = run_folder(spark, "gated"), run_folder(spark, "held")
    got = {r.line_no: (r.accepted, list(r.reasons)) for r in jobs.contract_gated_load(spark, data_dir, table, held).collect()}
    want, rows = {}, []
    for r in B.load(data_dir, "access_lines"):
        if not (r["value"] or "").strip():
            continue
        clean = B.clean_rows([r["value"]])
        reasons = B.contract_flags(dict(zip(B.FIELDS, clean[0]))) if clean else ["grammar"]
        want[r["line_no"]] = (not reasons, [x for x in ["grammar", *RULES] if x in reasons])
        rows += clean if not reasons else []
    assert got == want
    assert Counter(map(tuple, spark.read.parquet(table).select(*B.FIELDS).collect())) == Counter(rows)


def test_ingest_survives_reruns_and_restarts(spark, data_dir):
    lines = {r["line_no"]: B.decode(r["value"]) for r in B.load(data_dir, "sent_lines")}
    want = Counter((n, *row) for n, v in lines.items() for row in B.clean_rows([v]))
    table, checkpoint = run_folder(spark, "once"), run_folder(spark, "once_checkpoint")
    for _ in range(2):
        df = jobs.rerun_safe_ingest(spark, data_dir, sink=table, checkpoint=checkpoint)
        assert Counter(map(tuple, df.collect())) == want


def test_alert_correction(spark, data_dir):
    records = [(r["timestamp"], r["partition"], r["offset"], row) for r in B.load(data_dir, "topic_records")
               for row in B.clean_rows([B.decode(r["value"])]) if row[1] is not None]
    complete, live, latest = Counter(), Counter(), None
    for _, _, _, row in sorted(records, key=lambda r: r[:3]):
        window = (B.bucket(row[1], 10), row[0])
        complete[window] += 1
        live[window] += latest is None or window[0] + timedelta(seconds=10) > latest - timedelta(minutes=1)
        latest = max(latest or row[1], row[1])
    want = [(*w, n, live[w], "hidden" if live[w] <= 100 else "short" if live[w] < n else "right")
            for w, n in complete.items() if n > 100]
    out = run_folder(spark, "corrected")
    assert sorted(map(tuple, jobs.alert_table_correction(spark, data_dir, out).collect())) == sorted(want)
    assert sorted(map(tuple, spark.read.parquet(out).select("attack_time", "ip_address", "request_count").collect())) == sorted(
        w[:3] for w in want)


def test_stored_sketches_answer_any_range(spark, data_dir):
    clients, requests = defaultdict(set), Counter()
    docs = [d for d in B.load(data_dir, "weblog_docs") if d["timestamp"] is not None]
    for d in docs:
        day = d["timestamp"].date()
        monday = day - timedelta(days=day.weekday())
        for span in ((day, day + timedelta(days=1)), (monday, monday + timedelta(days=7))):
            clients[span].add(d["ip_address"])
            requests[span] += 1
    got = {(r.range_start, r.range_end): r for r in jobs.stored_sketch_rollup(spark, data_dir).collect()}
    assert {k: r.requests for k, r in got.items()} == requests
    assert all(abs(r.approx_clients - len(clients[k])) <= 0.05 * len(clients[k]) for k, r in got.items())
    # The same hours stored in two parts give the same answers; a range without rows gives zeros.
    logs, parts = jobs.T.weblog_docs(spark, data_dir), run_folder(spark, "parts")
    for half in (0, 1):
        sketches.store_hours(logs.where(F.pmod(F.crc32("doc_id"), F.lit(2)) == half), parts)
    empty = (date(1999, 1, 1), date(1999, 2, 1))
    again = sketches.clients_in_ranges(spark.read.parquet(parts), [*got, empty]).collect()
    assert {(r.range_start, r.range_end): r.requests for r in again} == {**requests, empty: 0}


def test_windows_of_any_start(spark):
    """Alerts out of step with the clock: made up for the test."""
    def at(second):
        return datetime(2024, 3, 4, 12) + timedelta(seconds=second)

    alerts = spark.createDataFrame([(at(s), "a", 101) for s in (3, 13, 23, 20, 40)],
                                   "attack_time timestamp, ip_address string, request_count bigint")
    logs = spark.createDataFrame([(at(s), "a") for s in range(60)], "timestamp timestamp, ip_address string")
    episodes = detect.attack_episodes(alerts).select("episode_start", "windows").collect()
    assert sorted(map(tuple, episodes)) == [(at(3), 3), (at(20), 1), (at(40), 1)]
    assert {r.observed_count for r in detect.alert_audit(alerts, logs).collect()} == {10}


def test_percentiles_across_blocks(spark):
    values = [(i * 7919) % 1_000_003 for i in range(3000)] + [-5, 2**40]
    counts = spark.createDataFrame([(None, v) for v in values], "k string, v bigint").groupBy("k", "v").agg(F.count("*").alias("n"))
    got = sketches.nearest_rank(counts, ["k"], "v", {"p1": 1, "p50": 50, "p100": 100}).first()
    ordered = sorted(values)
    assert tuple(got) == (None, len(values), *[ordered[-(-p * len(values) // 100) - 1] for p in (1, 50, 100)])


class State:
    """The state of one group, as Spark hands it to the function."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_ingest_state_follows_the_gaps():
    """Numbers that arrive in any order and more than once come out once, and the state joins what is complete."""
    draw, state, out = random.Random(2), State(), []
    numbers = [n for n in range(500) if n not in (100, 101, 300)]
    sent = numbers * 3
    draw.shuffle(sent)
    for i in range(0, len(sent), 37):
        batches = [pd.DataFrame({"line_no": part, "value": [b"x"] * len(part)}) for part in (sent[i : i + 20], sent[i + 20 : i + 37]) if part]
        out += [n for b in P._first_arrivals(None, iter(batches), state) for n in b["line_no"]]
        flat = sorted(out)
        assert len(state.get[0]) == sum(b > a + 1 for a, b in zip(flat, flat[1:])) + 1
    assert sorted(out) == numbers and state.get == ([0, 102, 301], [99, 299, 499])


def test_each_agent_is_cut_once(spark, data_dir):
    docs = jobs.T.weblog_docs(spark, data_dir)
    wanted = ["Bot", "firefox"]
    found = jobs.user_agent_word_search(spark, data_dir, wanted)
    same = docs.where(TX.has_any_word(F.col("user_agent"), wanted))
    assert found.columns == docs.columns and Counter(map(tuple, found.collect())) == Counter(map(tuple, same.collect()))
    # Words are looked for after the grouping by agent, not in a filter of the requests.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    places = [i for i, node in enumerate(plan) if "regexp_extract_all" in node]
    assert len(places) == 1 and any("Aggregate [user_agent" in node for node in plan[places[0] :])
