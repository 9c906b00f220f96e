"""Parsing and cleaning of raw log lines (batch and streaming alike).

``clean_logs`` turns a DataFrame with a ``value`` string column into the
typed nine-column request table.  Each line is stripped once, tested once
against the grammar and captured with one more regex pass; all of it is
built-in expressions in generated code, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from httplog.functions import grammar as G
from httplog.schema import WEBLOG_FIELDS

_LINE = "_line"


def decode_payload(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to a ``value`` string column, invalid UTF-8 replaced
    with U+FFFD; ``keep`` lists record columns to carry along."""
    cols = [F.col(c) for c in (keep or [])]
    return records.select(*cols, G.decode_utf8(F.col("value")).alias("value"))


def _generated(df: DataFrame, keep: list[str], cols: dict[str, F.Column]) -> DataFrame:
    """Compute ``cols`` as the output of a one-row generator.

    Catalyst pushes a filter on a projected column down through the
    projection by inlining its expression, so a later ``timestamp IS NOT
    NULL`` would re-run the whole parse in the filter (and below any
    repartition).  Generator outputs cannot be inlined, so each line is
    stripped and parsed exactly once, where the plan places it.
    """
    row = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(row)))


def _with_line(df: DataFrame, column: str) -> DataFrame:
    """Add the stripped line and drop blank ones (null, empty, white space)."""
    keep = [c for c in df.columns if c != _LINE]
    return _generated(df, keep, {_LINE: G.strip_line(F.col(column))}).where(
        F.col(_LINE).isNotNull() & (F.col(_LINE) != "")
    )


_CAPS = "_caps"


def _with_captures(accepted: DataFrame) -> DataFrame:
    """Add the nine captures of accepted lines as one array column."""
    return accepted.withColumn(_CAPS, G.captured_fields(F.col(_LINE)))


def _fields(caps: str = _CAPS) -> dict[str, F.Column]:
    return {name: F.col(caps).getItem(i) for i, name in enumerate(G.RAW_FIELDS)}


def normalize_lines(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines stripped of leading and trailing white space, blank ones dropped."""
    return _with_line(df.select(*[F.col(c) for c in (keep or [])], F.col(column)), column).select(
        *[F.col(c) for c in (keep or [])], F.col(_LINE).alias(column)
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep the rows of ``parse_lines`` whose line the grammar accepted (an
    accepted line always has a non-empty client)."""
    return parsed.where(F.col("ip_address") != "")


def parse_lines(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split every non-blank line into the nine raw text fields.

    Rejected lines get nine empty strings (never NULL); ``keep`` lists
    input columns to carry along (e.g. ``line_no``).
    """
    lined = _with_line(df, column).withColumn("_ok", G.matches_grammar(F.col(_LINE)))
    lined = lined.withColumn(
        _CAPS, F.when(F.col("_ok"), G.captured_fields(F.col(_LINE))).otherwise(F.array_repeat(F.lit(""), 9))
    )
    caps = _fields()
    return lined.select(*[F.col(c) for c in (keep or [])], *[caps[n].alias(n) for n in G.RAW_FIELDS])


def typed_fields(raw: dict[str, F.Column]) -> dict[str, F.Column]:
    """The nine typed request columns, by name, from the nine raw captures."""
    return {
        "ip_address": raw["ip_address"],
        "timestamp": G.event_time(raw["timestamp"]),
        "http_method": raw["http_method"],
        "endpoint": G.endpoint_path(raw["endpoint"]),
        "protocol": raw["protocol"],
        "status_code": G.status_code(raw["status_code"]),
        "response_size_bytes": G.response_size(raw["response_size_bytes"]),
        "referer": raw["referer"],
        "user_agent": raw["user_agent"],
    }


def clean_logs(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed request rows for the lines the grammar accepts.

    Blank lines are skipped, rejected lines dropped (see ``rejected_lines``),
    repeated lines kept.  Bad times and overflowing sizes become NULL and the
    row stays.  ``keep`` lists input columns to carry along.
    """
    lined = _with_captures(_with_line(df, column).where(G.matches_grammar(F.col(_LINE))))
    return _generated(lined, keep or [], typed_fields(_fields()))


def rejected_lines(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines the grammar rejects, copied unchanged (unstripped)."""
    lined = _with_line(df, column).where(~G.matches_grammar(F.col(_LINE)))
    return lined.select(*[F.col(c) for c in (keep or [])], F.col(column))


def split_lines(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Both outcomes in one pass: typed fields plus an ``accepted`` flag.

    Lets a job write the clean table and the quarantine from one scan.
    """
    lined = _with_line(df, column).withColumn("accepted", G.matches_grammar(F.col(_LINE)))
    lined = lined.withColumn(_CAPS, F.when(F.col("accepted"), G.captured_fields(F.col(_LINE))))
    lined = lined.withColumn("raw_value", F.col(column))
    return _generated(lined, [*(keep or []), "raw_value", "accepted"], typed_fields(_fields()))


__all__ = [
    "normalize_lines",
    "drop_malformed",
    "decode_payload",
    "parse_lines",
    "clean_logs",
    "rejected_lines",
    "split_lines",
    "typed_fields",
    "WEBLOG_FIELDS",
]
