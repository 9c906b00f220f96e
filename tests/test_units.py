"""Small hand-made inputs: the line grammar case by case, dashboard edge
cases, reconciliation verdicts and address typing properties.  All log lines
and addresses below are made up for the tests."""

from __future__ import annotations

import ipaddress
import os
import time
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as B
from httplog.functions import ip as IP
from httplog.functions import timebuckets as TB
from httplog.operators import quality
from httplog.operators.parse import clean_logs, parse_lines, rejected_lines
from httplog.plans import dashboard as D

BASE_LINE = ('192.0.2.7 - - [05/Mar/2024:00:00:05 +0000] "GET /shop/42 HTTP/1.1" 200 512 '
             '"https://example.com/" "curl/8.5.0"')
BASE_ROW = ("192.0.2.7", datetime(2024, 3, 5, 0, 0, 5), "GET", "/shop/42", "HTTP/1.1", 200, 512,
            "https://example.com/", "curl/8.5.0")


def clean(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [tuple(r) for r in clean_logs(df).collect()]


def with_(**changes):
    row = dict(zip(B.FIELDS, BASE_ROW))
    row.update(changes)
    return tuple(row[f] for f in B.FIELDS)


ACCEPTED = [
    (BASE_LINE.replace("/shop/42 ", "/shop/42?a=1?b=2 "), with_(endpoint="/shop/42")),
    (BASE_LINE.replace("/shop/42 ", "?a=1 "), with_(endpoint="")),
    (BASE_LINE.replace("/shop/42 ", "/a%20b#top "), with_(endpoint="/a%20b#top")),
    (BASE_LINE.replace(" 512 ", " - "), with_(response_size_bytes=0)),
    (BASE_LINE.replace(" 512 ", " 3000000000 "), with_(response_size_bytes=3000000000)),
    (BASE_LINE.replace(" 512 ", " 99999999999999999999 "), with_(response_size_bytes=None)),
    (BASE_LINE.replace(" 200 ", " 007 "), with_(status_code=7)),
    (BASE_LINE.replace(" 200 ", " 999 "), with_(status_code=999)),
    (BASE_LINE.replace("05/Mar/2024:00:00:05 +0000", "05/Mar/2024:03:30:05 +0330"), BASE_ROW),
    (BASE_LINE.replace("05/Mar/2024:00:00:05 +0000", "04/Mar/2024:17:00:05 -0700"), BASE_ROW),
    (BASE_LINE.replace("05/Mar/2024:00:00:05 +0000", "nope"), with_(timestamp=None)),
    (BASE_LINE.replace("05/Mar/2024:00:00:05 +0000", "05/Mar/2024:00:00:05"), with_(timestamp=None)),
    (BASE_LINE.replace("05/Mar/2024:00:00:05 +0000", "31/Feb/2024:00:00:05 +0000"), with_(timestamp=None)),
    (BASE_LINE.replace('"https://example.com/"', '"-"'), with_(referer="-")),
    (BASE_LINE.replace('"https://example.com/"', '""'), with_(referer="")),
    (BASE_LINE + ' "-"', BASE_ROW),
    (BASE_LINE.replace(" - - ", " id alice "), BASE_ROW),
    ("\t" + BASE_LINE + "   ", BASE_ROW),
    ("　" + BASE_LINE + " ", BASE_ROW),
    (BASE_LINE.replace('"curl/8.5.0"', '"a \\"b\\" c"'), with_(user_agent="a \\")),
    (BASE_LINE.replace("192.0.2.7", "2001:db8::1"), with_(ip_address="2001:db8::1")),
    (BASE_LINE.replace("192.0.2.7", "host.example.com"), with_(ip_address="host.example.com")),
    (BASE_LINE.replace("GET", "PROPFIND"), with_(http_method="PROPFIND")),
    (BASE_LINE.replace("/shop/42 ", "/tìm-kiếm?q=áo "), with_(endpoint="/tìm-kiếm")),
    (BASE_LINE.replace("curl/8.5.0", "a\x00b"), with_(user_agent="a\x00b")),
]

REJECTED = [
    BASE_LINE.replace("GET", "get"),
    BASE_LINE.replace('"GET /shop/42 HTTP/1.1"', '"-"'),
    BASE_LINE.replace(" HTTP/1.1", ""),
    BASE_LINE.replace("/shop/42", "/shop 42"),
    BASE_LINE.replace(" 200 ", " 20 "),
    BASE_LINE.replace(" 200 ", " 2000 "),
    BASE_LINE.replace(" 512 ", " -1 "),
    BASE_LINE.split(' "https')[0],
    BASE_LINE.replace('"https://example.com/"', '"a\\"b"'),
    BASE_LINE.replace(" - - ", "  - - "),
    "malformed 12",
]

BLANK = ["", "   ", "\t  ", None]


@pytest.mark.parametrize("line,row", ACCEPTED)
def test_accepted_lines(spark, line, row):
    assert clean(spark, [line]) == [row]


def test_rejected_and_blank_lines(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(REJECTED + BLANK)], "line_no long, value string")
    assert clean_logs(df).count() == 0
    got = sorted(r.line_no for r in rejected_lines(df, keep=["line_no"]).collect())
    assert got == list(range(len(REJECTED)))
    parsed = parse_lines(df, keep=["line_no"]).collect()
    assert len(parsed) == len(REJECTED)
    assert all(all(r[f] == "" for f in B.FIELDS) for r in parsed)


def test_repeated_lines_are_kept(spark):
    assert len(clean(spark, [BASE_LINE] * 3)) == 3


# ---- dashboard ---------------------------------------------------------------------

T0 = datetime(2024, 3, 5)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, "ip_address string, timestamp timestamp, http_method string, "
                                       "endpoint string, protocol string, status_code int, "
                                       "response_size_bytes bigint, referer string, user_agent string")


def req(ip="10.0.0.1", sec=0, status=200, size=1, method="GET"):
    return (ip, T0 + timedelta(seconds=sec), method, "/", "HTTP/1.1", status, size, "-", "ua")


def test_histograms_fill_gaps(spark):
    df = logs_df(spark, [req(sec=0, status=399, size=10), req(sec=1, status=400, size=0),
                         req(sec=35, status=200, size=5)])
    assert [r.requests for r in D.traffic_over_time(df, 10).orderBy("bucket_start").collect()] == [2, 0, 0, 1]
    assert [r.bytes for r in D.egress_over_time(df, 10).orderBy("bucket_start").collect()] == [10, 0, 0, 5]
    assert [tuple(r) for r in D.errors_over_time(df, 10).collect()] == [(T0, 1)]
    # auto interval: a 35-second span fits 100 one-second buckets
    assert D.traffic_over_time(df).count() == 36


def test_top_clients_ties_and_totals(spark):
    df = logs_df(spark, [req(ip="10.0.0.10"), req(ip="10.0.0.2")])
    assert [r.ip_address for r in D.top_clients(df, 1).collect()] == ["10.0.0.2"]
    df = logs_df(spark, [req(ip="a")] * 5 + [req(ip="b")] * 3 + [req(ip="c")] * 2)
    assert {r.shown_total for r in D.top_clients(df, 2).collect()} == {8}
    df = logs_df(spark, [req(ip="::1"), req(ip="0.0.0.1"), req(ip="zz"), req(ip="1.2.3.4")])
    assert [r.ip_address for r in D.top_clients(df, 4).orderBy("rank").collect()] == ["::1", "0.0.0.1", "1.2.3.4", "zz"]


def test_method_shares(spark):
    methods = ["GET", "PUT", "POST", "PATCH", "HEAD", "DELETE", "OPTIONS"]
    df = logs_df(spark, [req(method=m) for i, m in enumerate(methods) for _ in range(i + 1)])
    out = D.method_distribution(df).collect()
    assert len(out) == 5 and abs(sum(r.share for r in out) - 1) < 1e-12


def test_alert_panels(spark):
    alerts = spark.createDataFrame(
        [(T0, "A", 101, "DDoS_Attack"), (T0, "A", 101, "DDoS_Attack"), (T0, "B", 150, "DDoS_Attack")],
        "attack_time timestamp, ip_address string, request_count bigint, alert_type string")
    assert D.alert_count(alerts).first().alerts == 3
    assert [(r.ip_address, r.requests) for r in D.top_attackers(alerts).orderBy("rank").collect()] == [
        ("A", 202), ("B", 150)]


def test_empty_inputs(spark):
    df = logs_df(spark, [])
    assert D.total_requests(df).first().requests == 0
    for panel in (D.traffic_over_time, D.top_clients, D.status_distribution, D.egress_over_time):
        assert panel(df).count() == 0


# ---- reconciliation ---------------------------------------------------------------


@pytest.mark.parametrize("src,sink,loss,pct,verdict", [
    (100, 100, 0, 0.0, "zero_loss"), (100, 97, 3, 3.0, "loss"), (100, 200, -100, -100.0, "surplus"),
    (0, 0, 0, 0.0, "zero_loss"), (0, 5, -5, 0.0, "surplus")])
def test_reconcile(spark, src, sink, loss, pct, verdict):
    a = spark.createDataFrame([(src,)], "n bigint")
    b = spark.createDataFrame([(sink,)], "n bigint")
    assert tuple(quality.reconcile(a, b).first()) == (src, sink, loss, pct, verdict)


# ---- addresses --------------------------------------------------------------------

v4 = st.integers(0, 2**32 - 1).map(lambda n: str(ipaddress.IPv4Address(n)))
v6 = st.integers(0, 2**128 - 1).flatmap(
    lambda n: st.sampled_from([ipaddress.IPv6Address(n).compressed, ipaddress.IPv6Address(n).exploded.upper()]))
noise = st.text(alphabet="0123456789abcdefABCDEF:.g% ", max_size=24)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(v4, v6, noise), min_size=1, max_size=40))
def test_ip_typing_agrees_with_ipaddress(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = df.select("ip", IP.is_ip(F.col("ip")).alias("ok"), IP.ip_version(F.col("ip")).alias("v"),
                    IP.ip_key(F.col("ip")).alias("k")).collect()
    for r in got:
        assert (r.ok, r.v, r.k) == B.ip_info(r.ip), r.ip


def test_subnets(spark):
    df = spark.createDataFrame([(t,) for t in ["10.1.2.3", "::ffff:10.1.2.3", "11.0.0.1", "2001:db8::5",
                                                "host.example.com", "2001:db9::1"]], "ip string")
    got = {r.ip for r in df.where(IP.in_subnets(IP.ip_key(F.col("ip")), ["10.0.0.0/8", "2001:db8::/32"])).collect()}
    assert got == {"10.1.2.3", "::ffff:10.1.2.3", "2001:db8::5"}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(v4, v6, noise, st.sampled_from(["::ffff:10.1.2.3", "10.255.255.255", "11.0.0.0"])),
                min_size=1, max_size=30))
def test_subnet_shortcut_agrees_with_keys(spark, texts):
    cidrs = ["10.0.0.0/8", "192.0.2.128/25", "2001:db8::/32", "::ffff:0:0/96"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = df.select("ip", IP.address_in_subnets(F.col("ip"), cidrs).alias("a"),
                    IP.in_subnets(IP.ip_key(F.col("ip")), cidrs).alias("b")).collect()
    for r in got:
        assert r.a == r.b, r.ip


@pytest.mark.parametrize("end", ["\n", "\r\n", "\x85", " "])
def test_address_before_a_line_end_is_no_address(spark, end):
    df = spark.createDataFrame([("10.0.0.1" + end,), ("::1" + end,), ("::ffff:1.2.3.4" + end,)], "ip_address string")
    valid = IP.is_ipv4(F.col("ip_address")) | IP.is_ipv6(F.col("ip_address"))
    assert df.where(valid).count() == 0
    assert df.where(IP.address_in_subnets(F.col("ip_address"), ["10.0.0.0/8", "::/0"])).count() == 0


def test_time_bounds_are_utc_wherever_the_query_is_built(spark):
    bound = datetime(2024, 3, 6)
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        micros = spark.range(1).select(F.unix_micros(TB.utc(bound))).first()[0]
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
    assert micros == 1709683200 * 10**6
