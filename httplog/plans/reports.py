"""Operational reports over the request and alert tables.

Every report is a grouped aggregate (partial aggregation first, then one
shuffle on the group key) or is derived from one.  Distinct counts are
exact (Spark rewrites them as a two-level aggregate, which also absorbs a
hot client).  Shares divide by a one-row global total that is broadcast,
so grouped rows never move into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import ip as IP
from httplog.functions import text as TX
from httplog.functions import timebuckets as TB
from httplog.functions.ip import address_order
from httplog.operators import aggregate as A

HOUR = 3600


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def hourly_unique_clients(logs: DataFrame) -> DataFrame:
    """Distinct clients and requests per UTC hour, empty hours with zeros."""
    # Two-level aggregate: (hour, client) first, then hour.  No Expand of the
    # input rows for the distinct count, and floods collapse in the first level.
    per_client = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(TB.bucket_start(F.col("timestamp"), HOUR).alias("hour"), "ip_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = A.bucketed(
        per_client, "hour", HOUR, {"clients": F.count(F.lit(1)), "requests": F.sum("n")}
    )
    if out is None:
        return _empty(logs, "hour_start timestamp, clients bigint, requests bigint")
    return out.select(F.col("bucket_start").alias("hour_start"), "clients", "requests")


def first_seen_clients(logs: DataFrame) -> DataFrame:
    """Per UTC day: active clients and clients seen for the first time."""
    pairs = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy("ip_address", F.to_date("timestamp").alias("day"))
        .agg(F.lit(1).alias("_one"))
    )
    # One row per (client, active day): bounded by days, however hot the client.
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("ip_address")))
    return first.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_clients"),
        F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_clients"),
    )


def address_kind(col: Column) -> Column:
    return F.when(IP.is_ipv4(col), "ipv4").when(IP.is_ipv6(col), "ipv6").otherwise("invalid")


def client_address_kinds(logs: DataFrame) -> DataFrame:
    """Requests and distinct clients per address kind.  Each client text is
    typed once, after a per-client count."""
    per_client = logs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy(address_kind(F.col("ip_address")).alias("kind")).agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).cast("bigint").alias("clients")
    )


def ip_keys(logs: DataFrame) -> DataFrame:
    """Per distinct client text: validity, version, 128-bit key, requests."""
    per_client = logs.groupBy("ip_address").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    c = F.col("ip_address")
    return per_client.select(
        "ip_address",
        IP.is_ip(c).alias("is_ip"),
        IP.ip_version(c).cast("int").alias("ip_version"),
        IP.ip_key(c).alias("ip_key"),
        "requests",
    )


def user_agent_terms(logs: DataFrame) -> DataFrame:
    """Per agent word: documents containing it and total occurrences.

    Each row emits its words followed by its distinct words; positions
    before the word count are occurrences, the rest mark the row once per
    distinct word.  Linear in the agent's length, even for agents of several
    kilobytes, and one shuffle keyed by word (partial per task)."""
    words = logs.where(F.col("user_agent").isNotNull()).select(TX.words(F.col("user_agent")).alias("w"))
    marked = words.select(F.size("w").alias("n"), F.posexplode(F.concat("w", F.array_distinct("w"))))
    return marked.groupBy(F.col("col").alias("term")).agg(
        F.count_if(F.col("pos") >= F.col("n")).cast("bigint").alias("documents"),
        F.count_if(F.col("pos") < F.col("n")).cast("bigint").alias("occurrences"),
    )


def daily_summary(logs: DataFrame) -> DataFrame:
    """Requests, errors, bytes and distinct clients per UTC day, aggregated
    per (day, client) first so the distinct count needs no row expansion."""
    per_client = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "ip_address")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status_code") >= 400).alias("e"),
            F.sum("response_size_bytes").alias("b"),
        )
    )
    return per_client.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("e").cast("bigint").alias("errors"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )


def _distribution(df: DataFrame, key: Column, name: str) -> DataFrame:
    keyed = df.select(key.alias(name)).where(F.col(name).isNotNull())
    grouped = keyed.groupBy(name).agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    totals = keyed.agg(F.count(F.lit(1)).alias("_total"))
    return A.with_share_of_total(grouped, "requests", totals)


def protocol_distribution(logs: DataFrame) -> DataFrame:
    return _distribution(logs, F.col("protocol"), "protocol")


def status_class_distribution(logs: DataFrame) -> DataFrame:
    code = F.col("status_code")
    cls = F.when(code.isNotNull(), F.concat(F.floor(code / 100).cast("string"), F.lit("xx")))
    # Codes 0-99 give '0xx'; codes of 1000 and more keep all leading digits.
    return _distribution(logs, cls, "status_class")


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    return logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if((F.col("status_code") >= 400) & (F.col("status_code") <= 499)).cast("bigint").alias("client_errors"),
        F.count_if(F.col("status_code") >= 500).cast("bigint").alias("server_errors"),
    ).withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def top_endpoints_by_bytes(logs: DataFrame, n: int = 10) -> DataFrame:
    return A.top_terms(
        logs, "endpoint", n, metric=F.coalesce(F.sum("response_size_bytes"), F.lit(0)), value_name="bytes",
        extra={"requests": F.count(F.lit(1)).cast("bigint")},
    )


def top_clients_by_bytes(logs: DataFrame, n: int = 10) -> DataFrame:
    return A.top_terms(
        logs, "ip_address", n, metric=F.coalesce(F.sum("response_size_bytes"), F.lit(0)), value_name="bytes",
        tie_order=address_order(F.col("ip_address")), extra={"requests": F.count(F.lit(1)).cast("bigint")},
    )


def error_rate_over_time(logs: DataFrame, interval="1 hour") -> DataFrame:
    out = A.bucketed(
        logs, "timestamp", interval,
        {"requests": F.count(F.lit(1)), "errors": F.count_if(F.col("status_code") >= 400)},
    )
    if out is None:
        return _empty(logs, "bucket_start timestamp, requests bigint, errors bigint, error_rate double")
    return out.select(
        "bucket_start", "requests", "errors",
        F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")).alias("error_rate"),
    )


def hourly_traffic_anomalies(logs: DataFrame) -> DataFrame:
    """Each hour's requests against the mean and population standard
    deviation of the same hour of day over all hours in the span."""
    hourly = A.bucketed(logs, "timestamp", HOUR, {"requests": F.count(F.lit(1))})
    if hourly is None:
        return _empty(
            logs, "hour_start timestamp, requests bigint, baseline_mean double, baseline_std double, z_score double"
        )
    hourly = hourly.withColumn("hod", F.hour("bucket_start"))
    # 24 rows at most: broadcast is safe.
    base = hourly.groupBy("hod").agg(
        F.avg("requests").alias("baseline_mean"), F.stddev_pop("requests").alias("baseline_std")
    )
    return hourly.join(F.broadcast(base), "hod").select(
        F.col("bucket_start").alias("hour_start"),
        "requests",
        "baseline_mean",
        "baseline_std",
        F.when(F.col("baseline_std") != 0, (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_std")).alias(
            "z_score"
        ),
    )


def hourly_rollup(logs: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per (hour, endpoint, method, status)."""
    keys = ["hour_start", "endpoint", "http_method", "status_code"]
    per_client = (
        logs.where(F.col("timestamp").isNotNull())
        .withColumn("hour_start", TB.bucket_start(F.col("timestamp"), HOUR))
        .groupBy(*keys, "ip_address")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("response_size_bytes").alias("b"))
    )
    return per_client.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )


# ---- search ---------------------------------------------------------------

TERM_FIELDS = ["ip_address", "http_method", "endpoint", "protocol", "referer"]
RANGE_FIELDS = ["status_code", "response_size_bytes"]


def search_predicate(
    terms: dict[str, list] | None = None,
    ranges: dict[str, tuple] | None = None,
    time_range: tuple | None = None,
    subnets: list[str] | None = None,
    words: list[str] | None = None,
) -> Column:
    """AND of the given predicates; within one field any value matches.
    Numeric ranges are inclusive; ``time_range``, or ``timestamp`` in
    ``ranges``, is ``[start, end)`` in UTC.  As a filter, a NULL value never
    matches a predicate on its field."""
    cond = F.lit(True)
    for field, values in (terms or {}).items():
        if field not in TERM_FIELDS:
            raise ValueError(f"no exact-term search on {field}")
        cond = cond & F.col(field).isin(list(values))
    numeric = dict(ranges or {})
    time_ranges = [r for r in (time_range, numeric.pop("timestamp", None)) if r is not None]
    for field, (low, high) in numeric.items():
        if field not in RANGE_FIELDS:
            raise ValueError(f"no range search on {field}")
        cond = cond & F.col(field).between(low, high)
    for start, end in time_ranges:
        cond = cond & F.col("timestamp").isNotNull()
        if start is not None:
            cond = cond & (F.col("timestamp") >= TB.utc(start))
        if end is not None:
            cond = cond & (F.col("timestamp") < TB.utc(end))
    if subnets is not None:
        cond = cond & IP.address_in_subnets(F.col("ip_address"), subnets)
    if words is not None:
        cond = cond & TX.has_any_word(F.col("user_agent"), words)
    return cond


def search(docs: DataFrame, words: list[str] | None = None, **params) -> DataFrame:
    found = docs.where(search_predicate(**params))
    return found if words is None else user_agent_word_search(found, words)


def requests_in_subnet(docs: DataFrame, cidrs: list[str]) -> DataFrame:
    return docs.where(IP.address_in_subnets(F.col("ip_address"), cidrs))


def user_agent_word_search(docs: DataFrame, words: list[str]) -> DataFrame:
    """Rows whose agent holds any of the words.  Requests share few agents, so
    each distinct agent is cut into words once and its rows are joined to it.
    The condition is a generator's output: a plain filter would be moved below
    the grouping, and copied to the other side of the join."""
    held = F.explode(F.array(TX.has_any_word(F.col("user_agent"), words))).alias("held")
    agents = docs.select("user_agent").distinct().select("user_agent", held).where("held").select("user_agent")
    return docs.join(agents, "user_agent", "left_semi").select(docs.columns)


# ---- sessions, referrers, scanners --------------------------------------------


def client_sessions(logs: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits per client: requests separated by less than ``gap`` of
    inactivity form one session.

    Requests are first counted per (client, request time), which collapses a
    flood's identical timestamps before the per-client session merge; the
    session windows then run over those counts.
    """
    per_instant = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy("ip_address", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status_code") >= 400).alias("e"),
            F.coalesce(F.sum("response_size_bytes"), F.lit(0)).alias("b"),
        )
    )
    return (
        per_instant.groupBy("ip_address", F.session_window("timestamp", gap).alias("s"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.sum("n").cast("bigint").alias("requests"),
            F.sum("e").cast("bigint").alias("errors"),
            F.sum("b").cast("bigint").alias("bytes"),
        )
        .select("ip_address", "session_start", "session_end", "requests", "errors", "bytes")
    )


def referrer_domains(logs: DataFrame) -> DataFrame:
    """Requests and distinct clients per referring host (lower-cased); '-',
    empty and unparseable referrers have no host and form no row."""
    host = F.lower(F.try_parse_url(F.col("referer"), F.lit("HOST")))
    per_client = (
        logs.select(host.alias("domain"), "ip_address")
        .where(F.col("domain").isNotNull() & (F.col("domain") != ""))
        .groupBy("domain", "ip_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("domain").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).cast("bigint").alias("clients")
    )


def scanner_candidates(logs: DataFrame, min_missing_endpoints: int = 5) -> DataFrame:
    """Clients probing many endpoints that do not exist: at least
    ``min_missing_endpoints`` distinct endpoints answered 404."""
    return (
        logs.groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.count_if(F.col("status_code") == 404).cast("bigint").alias("not_found"),
            F.count_distinct(F.when(F.col("status_code") == 404, F.col("endpoint"))).cast("bigint").alias(
                "missing_endpoints"
            ),
        )
        .where(F.col("missing_endpoints") >= min_missing_endpoints)
        .withColumn("not_found_ratio", F.col("not_found") / F.col("requests"))
    )
