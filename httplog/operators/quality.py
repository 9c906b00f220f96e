"""Data-contract checks, document rendering and count reconciliation.

Rules are plain Boolean columns evaluated in one projection; the report is
one global aggregate of ``count_if`` (partial per task, one tiny final
merge), so checking the whole table costs one scan and no shuffle of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.functions.ip import is_ip
from httplog.operators.parse import split_lines
from httplog.schema import WEBLOG_FIELDS

# Methods the contract accepts, case-sensitive.
KNOWN_METHODS = ["GET", "HEAD", "POST", "PUT", "DELETE", "CONNECT", "OPTIONS", "TRACE", "PATCH"]
MAX_INT32 = 2147483647
RULES = ["required_fields", "known_method", "no_query_string", "size_fits_32_bits", "valid_ip"]


def rule_checks(methods: list[str] | None = None) -> dict[str, Column]:
    """Rule name -> Column that is True when a row breaks the rule."""
    methods = KNOWN_METHODS if methods is None else methods
    any_null = F.lit(False)
    for f in WEBLOG_FIELDS:
        any_null = any_null | F.col(f).isNull()
    return {
        "required_fields": any_null,
        "known_method": F.coalesce(F.col("http_method").isNotNull() & ~F.col("http_method").isin(methods), F.lit(False)),
        "no_query_string": F.coalesce(F.col("endpoint").contains("?"), F.lit(False)),
        "size_fits_32_bits": F.coalesce(F.col("response_size_bytes") > MAX_INT32, F.lit(False)),
        "valid_ip": F.col("ip_address").isNotNull() & ~is_ip(F.col("ip_address")),
    }


def check_contract(logs: DataFrame, methods: list[str] | None = None) -> DataFrame:
    """Every row with a ``violations`` array of the rules it breaks (in rule
    order); nothing is dropped."""
    checks = rule_checks(methods)
    flags = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return logs.withColumn("violations", flags)


def gate_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank log line (line_no, value) with its typed fields, the
    ``reasons`` that keep it out of the request table (``grammar``, or the
    contract rules it breaks) and ``accepted`` where there is none."""
    typed = split_lines(lines, keep=["line_no"]).withColumnRenamed("accepted", "_parsed")
    reasons = F.when(F.col("_parsed"), F.col("violations")).otherwise(F.array(F.lit("grammar")))
    return check_contract(typed).select(
        "line_no", F.col("raw_value").alias("value"), *WEBLOG_FIELDS, reasons.alias("reasons")
    ).withColumn("accepted", F.size("reasons") == 0)


def contract_violations(logs: DataFrame, key: str = "doc_id", methods: list[str] | None = None) -> DataFrame:
    """Rows breaking at least one rule: key and the list of broken rules."""
    return (
        check_contract(logs, methods)
        .where(F.size("violations") > 0)
        .select(key, "violations")
    )


def contract_report(logs: DataFrame, methods: list[str] | None = None) -> DataFrame:
    """Exactly one row per rule with the number of rows breaking it."""
    checks = rule_checks(methods)
    counts = logs.agg(*[F.count_if(checks[r]).cast("bigint").alias(r) for r in RULES])
    return counts.unpivot([], RULES, "rule", "violations")


def to_documents(logs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each row as a contract-shaped JSON document: the nine keys, ISO-8601
    time in UTC with an explicit ``Z``, integers for status and size, JSON
    null for NULL fields."""
    doc = F.to_json(
        F.struct(*[F.col(c) for c in WEBLOG_FIELDS]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return logs.select(key, doc.alias("document"))


def reconcile(source_rows: DataFrame, sink_rows: DataFrame) -> DataFrame:
    """Compare two one-row counts (columns ``n``): loss, percent, verdict.

    loss = source - sink; percent of the source, 0 when the source is empty;
    the verdict is ``zero_loss``, ``loss`` or ``surplus``.  Only counts are
    compared, so losses and duplicates cancel.
    """
    both = source_rows.select(F.col("n").alias("source_rows")).join(
        F.broadcast(sink_rows.select(F.col("n").alias("sink_rows"))), how="inner"
    )
    loss = F.col("source_rows") - F.col("sink_rows")
    return both.select(
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("sink_rows").cast("bigint").alias("sink_rows"),
        loss.cast("bigint").alias("loss"),
        F.when(F.col("source_rows") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * loss / F.col("source_rows"))
        .alias("loss_percent"),
        F.when(loss == 0, "zero_loss").when(loss > 0, "loss").otherwise("surplus").alias("verdict"),
    )


def identical_document_groups(docs: DataFrame) -> DataFrame:
    """Groups of two or more documents equal in all nine fields (NULLs equal),
    with the group size and the least doc_id.  Nothing is removed: genuine
    identical flood requests and re-run copies look the same.

    Most documents have no copy, so hashes are counted first, and only the
    documents of repeated hashes are grouped by their whole content."""
    values = [F.col(c) for c in WEBLOG_FIELDS]
    # Hashing skips nulls, so their places are hashed too.
    hashed = docs.withColumn("_hash", F.xxhash64(*values, *(v.isNull() for v in values)))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi").groupBy(*WEBLOG_FIELDS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("doc_id").alias("first_doc_id"))
        .where(F.col("copies") >= 2)
    )
