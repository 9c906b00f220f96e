"""Plain-Python versions of the queries, written straight from their
definitions, used as the expected results in the tests.  They load whole
tables into memory and loop over rows, so they are for small test data only.
"""

from __future__ import annotations

import ipaddress
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)

LINE_RE = re.compile(
    r'([^ \t\n\x0b\f\r]+) ([^ \t\n\x0b\f\r]+) ([^ \t\n\x0b\f\r]+) \[([^\]]+)\] "([A-Z]+) ([^ "]+) '
    r'(HTTP/[0-9.]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"'
)
TIME_SHAPE = re.compile(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")
FIELDS = ["ip_address", "timestamp", "http_method", "endpoint", "protocol", "status_code",
          "response_size_bytes", "referer", "user_agent"]
KNOWN_METHODS = {"GET", "HEAD", "POST", "PUT", "DELETE", "CONNECT", "OPTIONS", "TRACE", "PATCH"}
LADDER = [1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000]


def naive_utc(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def load(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime):
                r[k] = naive_utc(v)
    return rows


# ---- grammar ---------------------------------------------------------------


def parse_time(text: str):
    if not TIME_SHAPE.fullmatch(text):
        return None
    try:
        t = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    off = t.utcoffset()
    if abs(off) > timedelta(hours=18):
        return None
    return naive_utc(t)


def parse_size(text: str):
    if text == "-":
        return 0
    v = int(text)
    return v if v < 2**63 else None


def match(line):
    """(stripped line, match or None); stripped is None for blank lines."""
    if line is None:
        return None, None
    s = line.strip()
    if not s:
        return None, None
    return s, LINE_RE.match(s)


def typed(m) -> tuple:
    g = m.groups()
    return (g[0], parse_time(g[3]), g[4], g[5].split("?", 1)[0], g[6], int(g[7]), parse_size(g[8]), g[9], g[10])


def clean_rows(values) -> list[tuple]:
    out = []
    for v in values:
        s, m = match(v)
        if m:
            out.append(typed(m))
    return out


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


# ---- time ------------------------------------------------------------------


def micros(t):
    return (t - EPOCH) // timedelta(microseconds=1)


def bucket(t, width):
    us = micros(t)
    return EPOCH + timedelta(microseconds=us - us % (width * 1_000_000))


def auto_width(span_seconds):
    for w in LADDER:
        if span_seconds <= w * 100:
            return w
    return LADDER[-1]


def histogram(times_values, width=None):
    """times_values: list of (time, value); zero-filled buckets."""
    tv = [(t, v) for t, v in times_values if t is not None]
    if not tv:
        return []
    lo, hi = min(t for t, _ in tv), max(t for t, _ in tv)
    w = width or auto_width((hi - lo).total_seconds())
    acc = defaultdict(int)
    for t, v in tv:
        acc[bucket(t, w)] += v or 0
    out, b = [], bucket(lo, w)
    while b <= bucket(hi, w):
        out.append((b, acc.get(b, 0)))
        b += timedelta(seconds=w)
    return out


# ---- addresses ---------------------------------------------------------------

V4 = re.compile(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}")


def ip_info(text):
    """(is_ip, version, key) by Python's ipaddress module."""
    if text is None:
        return False, None, None
    if V4.fullmatch(text):
        a = ipaddress.IPv4Address(text)
        return True, 4, f"{(0xFFFF << 32) | int(a):032x}"
    if not re.fullmatch(r"[0-9A-Fa-f:.]+", text):
        return False, None, None
    try:
        a = ipaddress.IPv6Address(text)
    except ValueError:
        return False, None, None
    if "." in text:
        tail = text.rsplit(":", 1)[1]
        if not V4.fullmatch(tail):
            return False, None, None
    return True, 6, f"{int(a):032x}"


def addr_sort_key(text):
    ok, _, key = ip_info(text)
    return (0, key, b"") if ok else (1, "", text.encode("utf-8"))


def top_n(counter: dict, n, tie_key):
    items = [(k, v) for k, v in counter.items() if k is not None]
    items.sort(key=lambda kv: (-kv[1], tie_key(kv[0])))
    return items[:n]


def binary(s):
    return s.encode("utf-8")


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)] if text is not None else []


# ---- a few whole queries ------------------------------------------------------


def window_counts(docs, width=10):
    c = Counter()
    for d in docs:
        if d["timestamp"] is not None:
            c[(bucket(d["timestamp"], width), d["ip_address"])] += 1
    return c


def contract_flags(d):
    flags = []
    if any(d[f] is None for f in FIELDS):
        flags.append("required_fields")
    if d["http_method"] is not None and d["http_method"] not in KNOWN_METHODS:
        flags.append("known_method")
    if d["endpoint"] is not None and "?" in d["endpoint"]:
        flags.append("no_query_string")
    if d["response_size_bytes"] is not None and d["response_size_bytes"] > 2147483647:
        flags.append("size_fits_32_bits")
    if d["ip_address"] is not None and not ip_info(d["ip_address"])[0]:
        flags.append("valid_ip")
    return flags


def nearest_rank(sorted_values, q):
    n = len(sorted_values)
    return sorted_values[max(1, math.ceil(q * n)) - 1]


def json_doc(d):
    return {f: (d[f].replace(tzinfo=timezone.utc).isoformat() if f == "timestamp" and d[f] else d[f]) for f in FIELDS}


__all__ = ["json"]
