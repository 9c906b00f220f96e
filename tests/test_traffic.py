"""Request limits tried on past traffic, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import bruteforce as B
import pytest

from httplog.operators import traffic
from httplog.plans import jobs


def plain_trial(docs, limit, span):
    clients = defaultdict(list)
    for d in sorted((d for d in docs if d["timestamp"] is not None), key=lambda d: (d["timestamp"], d["doc_id"])):
        clients[d["ip_address"]].append((d["timestamp"], d["response_ms"]))
    for ip, requests in clients.items():
        passed, refused = [], []
        for at, ms in requests:
            passed = [t for t in passed if t > at - span]
            if len(passed) < limit:
                passed.append(at)
            else:
                refused.append((at, ms or 0))
        yield ip, len(requests), len(refused), min((t for t, _ in refused), default=None), sum(ms for _, ms in refused)


@pytest.mark.parametrize("limit, seconds", [(100, 10), (3, 60)])
def test_rate_limit_trial(spark, data_dir, limit, seconds):
    want = set(plain_trial(B.load(data_dir, "timed_docs"), limit, timedelta(seconds=seconds)))
    got = jobs.rate_limit_trial(spark, data_dir, limit, f"{seconds} seconds").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) and any(r["refused"] for r in got)


def test_limit_at_its_edges(spark):
    """Requests exactly one span apart, and several at one instant; made up for the test."""
    at = lambda s: datetime(2024, 3, 5) + timedelta(seconds=s)
    rows = [("a", f"d{i}", s, at(s)) for i, s in enumerate([0, 0, 0, 10, 10, 10, 19, 20, 45])]
    docs = spark.createDataFrame(rows, "ip_address string, doc_id string, response_ms long, timestamp timestamp")
    # Two pass at 0, two at 10, none at 19, one at 20 and one at 45.
    assert traffic.rate_limit_trial(docs, 2, "10 seconds").first() == ("a", 9, 3, at(0), 29)
