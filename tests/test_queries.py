"""Each job against a plain-Python brute force over the same tables
(sf0.01 and the table copy with nulls, repeats and duplicate keys)."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import bruteforce as B
from pyspark.sql import functions as F

from httplog.operators import behaviour
from httplog.plans import jobs
from httplog.session import run_folder


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def close(a, b, tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def same_rows(got, want, tol=1e-9):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(close(a, b, tol) for a, b in zip(g, w)), f"{g} != {w}"


# ---- parsing -------------------------------------------------------------------


def test_clean_log_rows(spark, data_dir):
    lines = B.load(data_dir, "access_lines")
    same_rows(rows(jobs.clean_log_rows(spark, data_dir)), B.clean_rows([r["value"] for r in lines]))


def test_parse_and_rejected(spark, data_dir):
    lines = B.load(data_dir, "access_lines")
    want_parsed, want_rejected = [], []
    for r in lines:
        s, m = B.match(r["value"])
        if s is None:
            continue
        if m:
            g = m.groups()
            want_parsed.append((r["line_no"], g[0], g[3], g[4], g[5], g[6], g[7], g[8], g[9], g[10]))
        else:
            want_parsed.append((r["line_no"],) + ("",) * 9)
            want_rejected.append((r["line_no"], r["value"]))
    same_rows(rows(jobs.parse_log_lines(spark, data_dir)), want_parsed)
    same_rows(rows(jobs.rejected_log_lines(spark, data_dir)), want_rejected)


def test_backfill_round_trip(spark, data_dir):
    lines = B.load(data_dir, "access_lines")
    same_rows(rows(jobs.batch_backfill_weblogs(spark, data_dir)), B.clean_rows([r["value"] for r in lines]))


def test_batch_ddos_alerts(spark, data_dir):
    clean = B.clean_rows([r["value"] for r in B.load(data_dir, "access_lines")])
    docs = [dict(zip(B.FIELDS, c)) for c in clean]
    want = [(w, ip, n, "DDoS_Attack") for (w, ip), n in B.window_counts(docs).items() if n > 100]
    same_rows(rows(jobs.batch_ddos_alerts(spark, data_dir)), want)


# ---- detection over the request index ---------------------------------------------


def test_window_counts(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    want = [(w, w + timedelta(seconds=10), ip, n) for (w, ip), n in B.window_counts(docs).items()]
    same_rows(rows(jobs.window_counts(spark, data_dir)), want)


def test_peak_window_and_sweep(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    wc = B.window_counts(docs)
    per = defaultdict(list)
    for (w, ip), n in wc.items():
        per[ip].append((w, n))
    want = []
    for ip, ws in per.items():
        peak = max(n for _, n in ws)
        want.append((ip, peak, min(w for w, n in ws if n == peak), sum(1 for _, n in ws if n > 100)))
    same_rows(rows(jobs.peak_window_per_client(spark, data_dir)), want)
    sweep = []
    for t in range(50, 201, 10):
        over = [(ip, n) for (w, ip), n in wc.items() if n > t]
        sweep.append((t, len(over), len({ip for ip, _ in over}), sum(n for _, n in over)))
    same_rows(rows(jobs.alert_threshold_sweep(spark, data_dir)), sweep)


def test_sliding_window_alerts(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    per_sec = Counter()
    for d in docs:
        if d["timestamp"] is not None:
            per_sec[(d["ip_address"], B.micros(d["timestamp"]) // 1_000_000)] += 1
    win = Counter()
    for (ip, s), n in per_sec.items():
        for k in range(s - 9, s + 1):
            win[(k, ip)] += n
    want = [(B.EPOCH + timedelta(seconds=k), ip, n) for (k, ip), n in win.items() if n > 100]
    same_rows(rows(jobs.sliding_window_flood_alerts(spark, data_dir)), want)


def test_alerts_with_context(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    groups = defaultdict(list)
    for d in docs:
        if d["timestamp"] is not None:
            groups[(B.bucket(d["timestamp"], 10), d["ip_address"])].append(d)
    want = []
    for (w, ip), ds in groups.items():
        if len(ds) <= 100:
            continue
        eps = Counter(d["endpoint"] for d in ds)
        top = sorted(eps.items(), key=lambda kv: (-kv[1], kv[0] is None, B.binary(kv[0] or "")))[0][0]
        want.append((w, ip, len(ds), len({d["endpoint"] for d in ds if d["endpoint"] is not None}),
                     sum(1 for d in ds if (d["status_code"] or 0) >= 400),
                     sum(d["response_size_bytes"] or 0 for d in ds), top))
    same_rows(rows(jobs.alerts_with_context(spark, data_dir)), want)


# ---- alerts --------------------------------------------------------------------------


def test_alert_reports(spark, data_dir):
    alerts = B.load(data_dir, "alert_docs")
    docs = B.load(data_dir, "weblog_docs")
    ident = defaultdict(list)
    for a in alerts:
        ident[(a["attack_time"], a["ip_address"], a["alert_type"])].append(a["request_count"])
    same_rows(rows(jobs.stored_alert_dedup(spark, data_dir), ["attack_time", "ip_address", "alert_type",
                                                                "request_count", "copies"]),
              [(t, ip, ty, max(v), len(v)) for (t, ip, ty), v in ident.items()])
    one = defaultdict(int)
    for a in alerts:
        k = (a["attack_time"], a["ip_address"])
        one[k] = max(one[k], a["request_count"])
    audit = []
    for (t, ip), c in one.items():
        obs = sum(1 for d in docs if d["ip_address"] == ip and d["timestamp"] is not None
                  and t <= d["timestamp"] < t + timedelta(seconds=10))
        audit.append((t, ip, c, obs, "confirmed" if obs > 100 else "unconfirmed"))
    same_rows(rows(jobs.alert_audit(spark, data_dir)), audit)
    per_ip = defaultdict(list)
    for (t, ip), c in one.items():
        per_ip[ip].append((t, c))
    want_eps = []
    for ip, ws in per_ip.items():
        ws.sort()
        start = 0
        for i in range(1, len(ws) + 1):
            if i == len(ws) or ws[i][0] - ws[i - 1][0] != timedelta(seconds=10):
                run = ws[start:i]
                want_eps.append((ip, run[0][0], run[-1][0] + timedelta(seconds=10), len(run),
                                 sum(c for _, c in run), max(c for _, c in run)))
                start = i
    same_rows(rows(jobs.attack_episodes(spark, data_dir)), want_eps)


# ---- dashboard -------------------------------------------------------------------------


def test_dashboard_panels(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    alerts = B.load(data_dir, "alert_docs")
    assert rows(jobs.total_requests(spark, data_dir)) == [(len(docs),)]
    assert rows(jobs.alert_count(spark, data_dir)) == [(len(alerts),)]

    def ranked(field, n, tie=B.binary, metric=None, source=None):
        c = Counter()
        for d in (source or docs):
            c[d[field]] += metric(d) if metric else 1
        return [(i + 1, k, v) for i, (k, v) in enumerate(B.top_n(c, n, tie))]

    st = ranked("status_code", 10, tie=lambda x: x)
    tot = sum(v for _, _, v in st)
    same_rows(rows(jobs.status_distribution(spark, data_dir)), [r + (r[2] / tot,) for r in st])
    assert rows(jobs.top_endpoints(spark, data_dir)) == ranked("endpoint", 10)
    cl = ranked("ip_address", 10, tie=B.addr_sort_key)
    assert rows(jobs.top_clients(spark, data_dir)) == [r + (sum(v for _, _, v in cl),) for r in cl]
    me = ranked("http_method", 5)
    tot = sum(v for _, _, v in me)
    same_rows(rows(jobs.method_distribution(spark, data_dir)), [r + (r[2] / tot,) for r in me])
    at = ranked("ip_address", 10, tie=B.addr_sort_key, metric=lambda a: a["request_count"], source=alerts)
    assert rows(jobs.top_attackers(spark, data_dir)) == [r + (sum(v for _, _, v in at),) for r in at]
    assert rows(jobs.top_referrers(spark, data_dir)) == ranked("referer", 10)

    assert sorted(rows(jobs.traffic_over_time(spark, data_dir))) == B.histogram([(d["timestamp"], 1) for d in docs])
    assert sorted(rows(jobs.egress_over_time(spark, data_dir))) == B.histogram(
        [(d["timestamp"], d["response_size_bytes"]) for d in docs])
    assert sorted(rows(jobs.errors_over_time(spark, data_dir))) == B.histogram(
        [(d["timestamp"], 1) for d in docs if (d["status_code"] or 0) >= 400])
    assert sorted(rows(jobs.attacks_over_time(spark, data_dir))) == B.histogram(
        [(a["attack_time"], 1) for a in alerts])


def test_dashboard_long_table(spark, data_dir):
    long = rows(jobs.dashboard(spark, data_dir))
    panels = Counter(r[0] for r in long)
    assert panels["total_requests"] == 1 and panels["alert_count"] == 1
    assert panels["method_distribution"] == 5 and panels["top_clients"] == 10
    assert panels["traffic_over_time"] == len(rows(jobs.traffic_over_time(spark, data_dir)))


def test_recent_traffic(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    latest = max(d["timestamp"] for d in docs if d["timestamp"] is not None)
    now = latest.replace(microsecond=0) + timedelta(seconds=1)
    sel = [(d["timestamp"], 1) for d in docs if d["timestamp"] is not None
           and now - timedelta(minutes=15) <= d["timestamp"] < now]
    assert sorted(rows(jobs.recent_traffic(spark, data_dir))) == B.histogram(sel, width=10)


# ---- reports -----------------------------------------------------------------------------


def test_hourly_and_daily(spark, data_dir):
    docs = [d for d in B.load(data_dir, "weblog_docs") if d["timestamp"] is not None]
    hours = defaultdict(list)
    for d in docs:
        hours[B.bucket(d["timestamp"], 3600)].append(d)
    lo, hi = min(hours), max(hours)
    want, h = [], lo
    while h <= hi:
        ds = hours.get(h, [])
        want.append((h, len({d["ip_address"] for d in ds}), len(ds)))
        h += timedelta(hours=1)
    same_rows(rows(jobs.hourly_unique_clients(spark, data_dir)), want)
    approx = rows(jobs.approx_unique_clients_per_hour(spark, data_dir))
    exact = {hh: (n, c) for hh, c, n in want if n}
    assert {r[0] for r in approx} == set(exact)
    for hh, n, est in approx:
        assert n == exact[hh][0]
        c = exact[hh][1]
        assert (est == c) if c <= 100 else abs(est - c) <= 0.05 * c
    days = defaultdict(list)
    for d in docs:
        days[d["timestamp"].date()].append(d)
    same_rows(rows(jobs.daily_summary(spark, data_dir)),
              [(day, len(ds), sum(1 for d in ds if (d["status_code"] or 0) >= 400),
                sum(d["response_size_bytes"] or 0 for d in ds), len({d["ip_address"] for d in ds}))
               for day, ds in days.items()])
    first = {}
    for d in docs:
        day = d["timestamp"].date()
        first[d["ip_address"]] = min(first.get(d["ip_address"], day), day)
    same_rows(rows(jobs.first_seen_clients(spark, data_dir)),
              [(day, len({d["ip_address"] for d in ds}),
                len({d["ip_address"] for d in ds if first[d["ip_address"]] == day})) for day, ds in days.items()])
    # hourly anomalies
    by_hod = defaultdict(list)
    for hh, _, n in want:
        by_hod[hh.hour].append(n)
    anom = []
    for hh, _, n in want:
        xs = by_hod[hh.hour]
        mean = sum(xs) / len(xs)
        std = math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))
        anom.append((hh, n, mean, std, (n - mean) / std if std else None))
    same_rows(rows(jobs.hourly_traffic_anomalies(spark, data_dir)), anom, tol=1e-6)


def test_hourly_rollup(spark, data_dir):
    docs = [d for d in B.load(data_dir, "weblog_docs") if d["timestamp"] is not None]
    g = defaultdict(list)
    for d in docs:
        g[(B.bucket(d["timestamp"], 3600), d["endpoint"], d["http_method"], d["status_code"])].append(d)
    same_rows(rows(jobs.hourly_rollup(spark, data_dir), ["hour_start", "endpoint", "http_method", "status_code",
                                                          "requests", "bytes", "clients"]),
              [k + (len(ds), sum(d["response_size_bytes"] or 0 for d in ds), len({d["ip_address"] for d in ds}))
               for k, ds in g.items()])


def test_distributions(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    c = Counter(d["protocol"] for d in docs if d["protocol"] is not None)
    tot = sum(c.values())
    same_rows(rows(jobs.protocol_distribution(spark, data_dir)), [(k, v, v / tot) for k, v in c.items()])
    c = Counter(f"{d['status_code'] // 100}xx" for d in docs if d["status_code"] is not None)
    tot = sum(c.values())
    same_rows(rows(jobs.status_class_distribution(spark, data_dir)), [(k, v, v / tot) for k, v in c.items()])
    g = defaultdict(list)
    for d in docs:
        g[d["endpoint"]].append(d["status_code"])
    want = []
    for ep, codes in g.items():
        ce = sum(1 for s in codes if s is not None and 400 <= s <= 499)
        se = sum(1 for s in codes if s is not None and s >= 500)
        want.append((ep, len(codes), ce, se, (ce + se) / len(codes)))
    same_rows(rows(jobs.endpoint_error_rates(spark, data_dir)), want)


def test_error_rate_over_time(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    req = dict(B.histogram([(d["timestamp"], 1) for d in docs], width=3600))
    err = defaultdict(int, B.histogram([(d["timestamp"], 1) for d in docs if (d["status_code"] or 0) >= 400],
                                       width=3600))
    same_rows(rows(jobs.error_rate_over_time(spark, data_dir)),
              [(b, n, err[b], err[b] / n if n else None) for b, n in req.items()])


def test_top_by_bytes(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    for field, fn, tie in [("endpoint", jobs.top_endpoints_by_bytes, B.binary),
                           ("ip_address", jobs.top_clients_by_bytes, B.addr_sort_key)]:
        by, n = Counter(), Counter()
        for d in docs:
            by[d[field]] += d["response_size_bytes"] or 0
            n[d[field]] += 1
        want = [(i + 1, k, v, n[k]) for i, (k, v) in enumerate(B.top_n(by, 10, tie))]
        assert rows(fn(spark, data_dir)) == want


def test_client_profiles(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    g = defaultdict(list)
    for d in docs:
        g[d["ip_address"]].append(d)
    want = []
    for ip, ds in g.items():
        ts = [d["timestamp"] for d in ds if d["timestamp"] is not None]
        want.append((ip, len(ds), sum(1 for d in ds if (d["status_code"] or 0) >= 400),
                     sum(d["response_size_bytes"] or 0 for d in ds), len({d["endpoint"] for d in ds}),
                     min(ts) if ts else None, max(ts) if ts else None))
    same_rows(rows(jobs.client_profiles(spark, data_dir)), want)
    approx = rows(jobs.approx_distinct_endpoints_per_client(spark, data_dir))
    assert len(approx) == len(g)
    for ip, n, est in approx:
        exact = len({d["endpoint"] for d in g[ip]})
        assert n == len(g[ip])
        assert (est == exact) if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_ip_typing(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    c = Counter(d["ip_address"] for d in docs)
    same_rows(rows(jobs.ip_keys(spark, data_dir)), [(ip,) + B.ip_info(ip) + (n,) for ip, n in c.items()])
    kinds = defaultdict(lambda: [0, set()])
    for d in docs:
        ok, ver, _ = B.ip_info(d["ip_address"])
        k = {4: "ipv4", 6: "ipv6"}.get(ver, "invalid")
        kinds[k][0] += 1
        kinds[k][1].add(d["ip_address"])
    same_rows(rows(jobs.client_address_kinds(spark, data_dir)), [(k, v[0], len(v[1])) for k, v in kinds.items()])


def test_contract(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    flags = {d["doc_id"]: B.contract_flags(d) for d in docs}
    rules = ["required_fields", "known_method", "no_query_string", "size_fits_32_bits", "valid_ip"]
    same_rows(rows(jobs.contract_report(spark, data_dir)),
              [(r, sum(1 for f in flags.values() if r in f)) for r in rules])
    got = {k: list(v) for k, v in rows(jobs.contract_violations(spark, data_dir))}
    assert got == {k: v for k, v in flags.items() if v}


def test_to_documents(spark, data_dir):
    docs = {d["doc_id"]: d for d in B.load(data_dir, "weblog_docs")}
    got = rows(jobs.to_documents(spark, data_dir))
    assert len(got) == len(docs)
    from datetime import datetime
    for doc_id, text in got:
        doc = json.loads(text)
        d = docs[doc_id]
        assert set(doc) == set(B.FIELDS)
        for f in B.FIELDS:
            if f == "timestamp" and doc[f] is not None:
                t = datetime.fromisoformat(doc[f].replace("Z", "+00:00"))
                assert B.naive_utc(t) == d[f]
            else:
                assert doc[f] == d[f], (f, doc[f], d[f])


def test_identical_groups(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    g = defaultdict(list)
    for d in docs:
        g[tuple(d[f] for f in B.FIELDS)].append(d["doc_id"])
    want = [k + (len(ids), min(ids, key=B.binary)) for k, ids in g.items() if len(ids) >= 2]
    same_rows(rows(jobs.identical_document_groups(spark, data_dir)), want)


def test_reconciliation(spark, data_dir):
    lines = B.load(data_dir, "access_lines")
    docs = B.load(data_dir, "weblog_docs")
    recs = B.load(data_dir, "topic_records")
    src = sum(1 for r in lines if r["value"] is not None and r["value"].strip())

    def verdict(s, k):
        loss = s - k
        return (s, k, loss, 100.0 * loss / s if s else 0.0,
                "zero_loss" if loss == 0 else "loss" if loss > 0 else "surplus")

    assert rows(jobs.data_loss_check(spark, data_dir)) == [verdict(src, len(docs))]
    assert rows(jobs.replay_reconciliation(spark, data_dir)) == [
        verdict(src, sum(1 for r in recs if r["value"] is not None))]


def test_search(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    import ipaddress

    nets = [ipaddress.ip_network(c) for c in jobs.DEFAULT_SUBNETS]

    def in_nets(text):
        ok, ver, key = B.ip_info(text)
        if not ok:
            return False
        a = ipaddress.IPv6Address(int(key, 16))
        for n in nets:
            if n.version == 4:
                if a.ipv4_mapped is not None and a.ipv4_mapped in n:
                    return True
            elif a in n:
                return True
        return False

    assert sorted(rows(jobs.requests_in_subnet(spark, data_dir), ["doc_id"])) == sorted(
        (d["doc_id"],) for d in docs if in_nets(d["ip_address"]))
    words = set(jobs.DEFAULT_AGENT_WORDS)
    assert sorted(rows(jobs.user_agent_word_search(spark, data_dir), ["doc_id"])) == sorted(
        (d["doc_id"],) for d in docs if words & set(B.words(d["user_agent"])))
    assert len(rows(jobs.search_logs(spark, data_dir), ["doc_id"])) == len(docs)
    got = rows(jobs.search_logs(spark, data_dir, terms={"http_method": ["POST", "PUT"]},
                                ranges={"status_code": (400, 499)}, words=["mozilla"]), ["doc_id"])
    want = [(d["doc_id"],) for d in docs if d["http_method"] in ("POST", "PUT") and d["status_code"] is not None
            and 400 <= d["status_code"] <= 499 and "mozilla" in B.words(d["user_agent"])]
    assert sorted(got) == sorted(want)


def test_user_agent_terms(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    dc, oc = Counter(), Counter()
    for d in docs:
        ws = B.words(d["user_agent"])
        oc.update(ws)
        dc.update(set(ws))
    same_rows(rows(jobs.user_agent_terms(spark, data_dir)), [(w, dc[w], oc[w]) for w in dc])


def test_percentiles(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    g = defaultdict(list)
    for d in docs:
        if d["response_size_bytes"] is not None:
            g[d["endpoint"]].append(d["response_size_bytes"])
    want = []
    for ep, xs in g.items():
        xs.sort()
        want.append((ep, len(xs)) + tuple(B.nearest_rank(xs, q) for q in (0.5, 0.9, 0.99)))
    same_rows(rows(jobs.response_size_percentiles(spark, data_dir)), want)
    approx = {r[0]: r for r in rows(jobs.approx_response_size_quantiles(spark, data_dir))}
    assert set(approx) == set(g)
    for ep, xs in g.items():
        n = len(xs)
        _, cnt, *vals = approx[ep]
        assert cnt == n and vals == sorted(vals)
        for q, v in zip((0.5, 0.9, 0.99), vals):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, data_dir):
    docs = B.load(data_dir, "weblog_docs")
    c = Counter(d["ip_address"] for d in docs)
    n = len(docs)
    got = dict(rows(jobs.approx_heavy_hitter_clients(spark, data_dir)))
    for ip, k in c.items():
        if k >= 0.01 * n:
            assert ip in got
        if k < 0.009 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - c[ip]) <= 0.001 * n


def test_decayed_rate(spark, data_dir):
    docs = [d for d in B.load(data_dir, "weblog_docs") if d["timestamp"] is not None]
    per = defaultdict(Counter)
    for d in docs:
        per[d["ip_address"]][B.micros(d["timestamp"]) // 60_000_000] += 1
    want = []
    for ip, mins in per.items():
        r, prev = 0.0, None
        for m in sorted(mins):
            r = mins[m] + (0.5 ** (m - prev) * r if prev is not None else 0.0)
            prev = m
            want.append((ip, B.EPOCH + timedelta(minutes=m), mins[m], r))
    same_rows(rows(jobs.decayed_request_rate(spark, data_dir)), want, tol=1e-9)


# ---- topic diagnostics ----------------------------------------------------------------------


def _clean_records(data_dir):
    out = []
    for r in B.load(data_dir, "topic_records"):
        s, m = B.match(B.decode(r["value"]))
        if m:
            out.append((r["partition"], r["offset"], r["timestamp"], B.typed(m)[1], B.decode(r["value"])))
    return out


def test_topic_audit(spark, data_dir):
    recs = B.load(data_dir, "topic_records")
    g = defaultdict(list)
    for r in recs:
        g[(r["topic"], r["partition"])].append(r)
    want = []
    for (t, p), rs in g.items():
        offs = [r["offset"] for r in rs]
        want.append((t, p, len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(set(offs)),
                     sum(1 for r in rs if r["value"] is None), min(r["timestamp"] for r in rs),
                     max(r["timestamp"] for r in rs)))
    same_rows(rows(jobs.topic_offset_audit(spark, data_dir)), want)


def test_lag_future_late(spark, data_dir):
    recs = [r for r in _clean_records(data_dir)]
    timed = [r for r in recs if r[3] is not None]
    bands = Counter()
    for p, o, arr, ev, _ in timed:
        lag = (arr - ev).total_seconds()
        bands["ahead" if lag < 0 else "0-1s" if lag < 1 else "1-10s" if lag < 10 else "10-60s" if lag < 60
              else "1-10min" if lag < 600 else "10-60min" if lag < 3600 else "1h+"] += 1
    same_rows(rows(jobs.ingest_lag_histogram(spark, data_dir)),
              [(b, n, n / len(timed)) for b, n in bands.items()])
    same_rows(rows(jobs.future_dated_lines(spark, data_dir)),
              [(p, o, ev, arr, (ev - arr).total_seconds(), v) for p, o, arr, ev, v in timed
               if (ev - arr).total_seconds() > 60])
    timed.sort(key=lambda r: (r[2], r[0], r[1]))
    want, best = [], None
    for p, o, arr, ev, _ in timed:
        if best is not None:
            wm = best - timedelta(minutes=1)
            if ev < wm:
                want.append((p, o, ev, arr, (wm - ev).total_seconds()))
        best = ev if best is None else max(best, ev)
    same_rows(rows(jobs.late_arrivals(spark, data_dir)), want)


def test_client_sessions(spark, data_dir):
    docs = [d for d in B.load(data_dir, "weblog_docs") if d["timestamp"] is not None]
    per = defaultdict(list)
    for d in docs:
        per[d["ip_address"]].append(d)
    want = []
    for ip, ds in per.items():
        ds.sort(key=lambda d: d["timestamp"])
        cur = [ds[0]]
        for d in ds[1:]:
            if d["timestamp"] - cur[-1]["timestamp"] >= timedelta(minutes=30):
                want.append(cur)
                cur = []
            cur.append(d)
        want.append(cur)
    want = [(s[0]["ip_address"], s[0]["timestamp"], s[-1]["timestamp"], len(s),
             sum(1 for d in s if (d["status_code"] or 0) >= 400), sum(d["response_size_bytes"] or 0 for d in s))
            for s in want]
    same_rows(rows(jobs.client_sessions(spark, data_dir)), want)


def test_referrer_domains_and_scanners(spark, data_dir):
    import re

    docs = B.load(data_dir, "weblog_docs")
    dom = defaultdict(list)
    for d in docs:
        m = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/?#@: ]+)(?::[0-9]*)?(?:[/?#][^ ]*)?$", d["referer"] or "")
        if m:
            dom[m.group(1).lower()].append(d["ip_address"])
    same_rows(rows(jobs.referrer_domains(spark, data_dir)), [(k, len(v), len(set(v))) for k, v in dom.items()])
    per = defaultdict(list)
    for d in docs:
        per[d["ip_address"]].append(d)
    want = []
    for ip, ds in per.items():
        nf = [d for d in ds if d["status_code"] == 404]
        missing = len({d["endpoint"] for d in nf if d["endpoint"] is not None})
        if missing >= 5:
            want.append((ip, len(ds), len(nf), missing, len(nf) / len(ds)))
    same_rows(rows(jobs.scanner_candidates(spark, data_dir)), want)


def test_dashboard_range_and_filter(spark, data_dir):
    from datetime import datetime

    from pyspark.sql import functions as F

    docs = B.load(data_dir, "weblog_docs")
    alerts = B.load(data_dir, "alert_docs")
    start, end = datetime(2024, 3, 6), datetime(2024, 3, 8)
    sel = [d for d in docs if d["timestamp"] is not None and start <= d["timestamp"] < end
           and d["http_method"] == "GET"]
    sel_alerts = [a for a in alerts if start <= a["attack_time"] < end]
    long = rows(jobs.dashboard(spark, data_dir, start, end, where=F.col("http_method") == "GET"))
    by = defaultdict(list)
    for r in long:
        by[r[0]].append(r)
    assert by["total_requests"] == [("total_requests", None, None, None, len(sel), None)]
    assert by["alert_count"][0][4] == len(sel_alerts)
    hist = B.histogram([(d["timestamp"], 1) for d in sel], width=B.auto_width((end - start).total_seconds()))
    assert sorted((r[2], r[4]) for r in by["traffic_over_time"]) == hist
    assert sum(r[4] for r in by["method_distribution"]) == len(sel)


def test_range_prunes_day_partitions(spark, data_dir):
    from datetime import datetime

    from httplog.plans import dashboard as D

    table = jobs.batch_backfill_weblogs(spark, data_dir)
    stored = spark.read.parquet(table.inputFiles()[0].rsplit("/day=", 1)[0])
    narrowed = D.in_range(stored, "timestamp", datetime(2024, 3, 6), datetime(2024, 3, 7))
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert narrowed.count() == sum(1 for r in stored.collect() if r.timestamp is not None
                                   and datetime(2024, 3, 6) <= r.timestamp < datetime(2024, 3, 7))


def test_rollup_panels_match_raw(spark, data_dir):
    from datetime import datetime

    from httplog.plans import dashboard as D
    from httplog.plans import reports as R

    docs = jobs._docs(spark, data_dir)
    rollup = R.hourly_rollup(docs)
    start, end = datetime(2024, 3, 5), datetime(2024, 3, 9)
    raw = D.panels(docs, jobs._alerts(spark, data_dir), start, end)
    fast = D.rollup_panels(rollup, start, end)
    for name, df in fast.items():
        assert sorted(rows(df)) == sorted(rows(raw[name])), name


def test_models_find_the_flooding_clients(spark, data_dir):
    """Held-out check of the unsupervised models: the clients whose windows
    pass the flood rule must come out flood-like and anomalous."""
    docs = B.load(data_dir, "weblog_docs")
    flooders = {ip for (w, ip), n in B.window_counts(docs).items() if n > 100}
    assert flooders
    clusters = {r.ip_address: r.behaviour for r in jobs.client_behavior_clusters(spark, data_dir).collect()}
    assert len(clusters) == len({d["ip_address"] for d in docs})
    assert all(clusters[ip] == "flood_like" for ip in flooders)
    scores = jobs.client_anomaly_scores(spark, data_dir).orderBy("anomaly_score", ascending=False).collect()
    top = {r.ip_address for r in scores[: len(flooders)]}
    assert top == flooders
    assert all(r.is_anomaly for r in scores if r.ip_address in flooders)


def test_planted_scanners_get_a_cluster_of_their_own(spark, data_dir):
    """Clients that probe for files are found among the others; made up for the test."""
    docs = jobs.T.weblog_docs(spark, data_dir)
    like = docs.where("timestamp is not null").orderBy("doc_id").limit(1).drop("ip_address", "endpoint", "status_code", "timestamp")
    probes = spark.range(120).select(
        F.concat(F.lit("203.0.113."), 200 + F.col("id") % 4).alias("ip_address"), F.concat(F.lit("/probe/"), "id", F.lit(".php")).alias("endpoint"),
        F.when(F.col("id") % 10 == 0, 200).otherwise(404).alias("status_code"), F.timestamp_seconds(1709640000 + 60 * F.col("id")).alias("timestamp"),
    )
    found = behaviour.client_behavior_clusters(docs.unionByName(probes.join(like).select(docs.columns)))
    scanning = {r["ip_address"] for r in found.where("behaviour = 'scanner_like'").collect()}
    assert {f"203.0.113.{200 + i}" for i in range(4)} <= scanning
    known = {r["ip_address"] for r in jobs.scanner_candidates(spark, data_dir, 3).collect()}
    assert all(ip.startswith("203.0.113.") or ip in known for ip in scanning)


def test_alerts_merge_into_an_existing_table(spark, data_dir):
    """A second run adds nothing; alerts of earlier runs stay, and higher counts win."""
    target = run_folder(spark, "merged_alerts")
    want = {tuple(r[:3]): r[3:] for r in map(tuple, jobs.stored_alert_dedup(spark, data_dir, target).collect())}
    assert {tuple(r[:3]): r[3:] for r in map(tuple, jobs.stored_alert_dedup(spark, data_dir, target).collect())} == want
    assert spark.read.parquet(target).count() == len(want)
    first, old = next(iter(want)), (datetime(2020, 1, 1), "10.0.0.1", "DDoS_Attack")
    spark.createDataFrame([(*first, 10**6, 1), (*old, 101, 1)], spark.read.parquet(target).schema).write.mode("append").parquet(target)
    again = {tuple(r[:3]): r[3:] for r in map(tuple, jobs.stored_alert_dedup(spark, data_dir, target).collect())}
    assert again == want | {first: (10**6, want[first][1]), old: (101, 1)}
