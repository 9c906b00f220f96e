"""Epoch-aligned time buckets and the automatic histogram interval."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate histogram intervals in seconds, smallest first: 1, 5, 10, 30 s;
# 1, 5, 10, 30 min; 1, 3, 12 h; 1, 7, 30, 365 d.
INTERVAL_LADDER = [
    1, 5, 10, 30,
    60, 300, 600, 1800,
    3600, 10800, 43200,
    86400, 604800, 2592000, 31536000,
]
# At most this many buckets across the span for the automatic interval.
MAX_BUCKETS = 100

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def parse_interval(spec: str | int | float) -> int:
    """Seconds in an interval given as a number or text like ``10 seconds``."""
    if isinstance(spec, (int, float)):
        return int(spec)
    text = spec.strip().lower()
    number, _, unit = text.partition(" ")
    unit = unit.rstrip("s") if unit else "second"
    if unit not in _UNITS:
        raise ValueError(f"unknown interval unit in {spec!r}")
    return int(float(number) * _UNITS[unit])


def auto_interval_expr(span_seconds: Column) -> Column:
    """Smallest ladder interval with ``span / interval <= 100``."""
    expr = F.lit(INTERVAL_LADDER[-1])
    for width in reversed(INTERVAL_LADDER[:-1]):
        expr = F.when(span_seconds <= F.lit(width * MAX_BUCKETS), F.lit(width)).otherwise(expr)
    return expr


def auto_interval(span_seconds: float) -> int:
    for width in INTERVAL_LADDER:
        if span_seconds <= width * MAX_BUCKETS:
            return width
    return INTERVAL_LADDER[-1]


def _width_micros(width_seconds: Column | int) -> Column:
    w = width_seconds if isinstance(width_seconds, Column) else F.lit(width_seconds)
    return w.cast("bigint") * F.lit(1_000_000)


def bucket_index(ts: Column, width_seconds: Column | int) -> Column:
    """Index ``k`` of the bucket ``[k*w, (k+1)*w)`` holding ``ts`` (exact
    integer arithmetic, also before the epoch)."""
    us = F.unix_micros(ts)
    width = _width_micros(width_seconds)
    return ((us - F.pmod(us, width)) / width).cast("bigint")


def bucket_start(ts: Column, width_seconds: Column | int) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, _width_micros(width_seconds)))


def index_to_start(index: Column, width_seconds: Column | int) -> Column:
    return F.timestamp_micros(index.cast("bigint") * _width_micros(width_seconds))


def utc(moment: datetime | str) -> Column:
    """A time bound as a literal.  One without a zone is UTC, as all table
    times are, whatever the zone of the machine that builds the query."""
    if isinstance(moment, datetime) and moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)
