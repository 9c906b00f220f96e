"""Runnable jobs: one function per report or streaming job, each taking a Spark
session and a data folder (``<table>.parquet`` per table) and returning the
result as a DataFrame.

Jobs that write (backfills, quarantine, materialised tables, streaming
sinks and checkpoints) write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from httplog.functions import grammar as G
from httplog.operators import arrival, behaviour, blocklist, content_audit, delivery, detect, quality, sketches, traffic
from httplog.operators.parse import clean_logs, decode_payload, parse_lines, rejected_lines as rejected, split_lines
from httplog.plans import dashboard as D
from httplog.plans import reports as R
from httplog.schema import SECURITY_ALERTS, SENT_LINES, WEBLOG_FIELDS, WEBLOGS
from httplog.session import run_folder, use_utc
from httplog.sources import day_tables
from httplog.sources import tables as T
from httplog.sources.logs import DEFAULT_TOPIC, count_rows, read_csv_source, read_kafka, read_lines, read_topic_archive
from httplog.streaming import queries as P

log = logging.getLogger("httplog")

# Documentation and private ranges the shop's flood traffic comes from; the
# default blocks of the subnet search.
DEFAULT_SUBNETS = ["198.51.100.0/24", "203.0.113.0/24", "2001:db8::/32"]
# Agent words of automated clients; the default of the agent word search.
DEFAULT_AGENT_WORDS = ["bot", "crawler", "curl", "python"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.weblog_docs(spark, data_dir)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.alert_docs(spark, data_dir)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return T.read_table(spark, data_dir, name)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.spread(T.access_lines(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.spread(T.topic_records(spark, data_dir))


# ---- parsing -----------------------------------------------------------------


def clean_log_rows(spark, data_dir):
    return clean_logs(_lines(spark, data_dir))


def parse_log_lines(spark, data_dir):
    return parse_lines(_lines(spark, data_dir), keep=["line_no"])


def rejected_log_lines(spark, data_dir, quarantine: str | None = None):
    """Non-blank lines the grammar rejects, written to a quarantine table
    and returned from it."""
    out = quarantine or run_folder(spark, "quarantine")
    rejected(_lines(spark, data_dir), keep=["line_no"]).write.mode("append").parquet(out)
    return spark.read.parquet(out).select("line_no", "value")


def batch_backfill_weblogs(spark, data_dir, target: str | None = None, log_path: str | None = None):
    """Clean the log lines and append them to the request table partitioned
    by UTC day (a NULL time goes to the null-day partition).  Accepted and
    rejected lines are counted in the same pass.  ``log_path`` reads text log
    files (one string column, a missing path is an error) instead of the
    ``access_lines`` table."""
    target = target or run_folder(spark, "weblogs")
    counts = Observation("backfill_lines")
    lines = T.spread(read_lines(spark, log_path)) if log_path else _lines(spark, data_dir)
    split = split_lines(lines).observe(
        counts,
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    rows = split.where(F.col("accepted")).select(*WEBLOG_FIELDS, F.to_date("timestamp").alias("day"))
    rows.write.mode("append").partitionBy("day").parquet(target)
    log.info("backfill lines: %s", counts.get)
    stored = T.WEBLOGS_BY_DAY
    return spark.read.schema(stored).parquet(target).select(*WEBLOG_FIELDS)


def batch_ddos_alerts(spark, data_dir):
    return detect.ddos_alerts(clean_logs(_lines(spark, data_dir)))


def window_counts(spark, data_dir):
    return detect.window_counts(_docs(spark, data_dir))


# ---- dashboard -----------------------------------------------------------------


def total_requests(spark, data_dir):
    return D.total_requests(_docs(spark, data_dir))


def traffic_over_time(spark, data_dir):
    return D.traffic_over_time(_docs(spark, data_dir))


def status_distribution(spark, data_dir):
    return D.status_distribution(_docs(spark, data_dir))


def top_endpoints(spark, data_dir):
    return D.top_endpoints(_docs(spark, data_dir))


def top_clients(spark, data_dir):
    return D.top_clients(_docs(spark, data_dir))


def method_distribution(spark, data_dir):
    return D.method_distribution(_docs(spark, data_dir))


def alert_count(spark, data_dir):
    return D.alert_count(_alerts(spark, data_dir))


def top_attackers(spark, data_dir):
    return D.top_attackers(_alerts(spark, data_dir))


def attacks_over_time(spark, data_dir):
    return D.attacks_over_time(_alerts(spark, data_dir))


def egress_over_time(spark, data_dir):
    return D.egress_over_time(_docs(spark, data_dir))


def errors_over_time(spark, data_dir):
    return D.errors_over_time(_docs(spark, data_dir))


def top_referrers(spark, data_dir):
    return D.top_referrers(_docs(spark, data_dir))


def dashboard(spark, data_dir, start=None, end=None, where=None):
    return D.dashboard(_docs(spark, data_dir), _alerts(spark, data_dir), start, end, where)


def recent_traffic(spark, data_dir, now=None, span=timedelta(minutes=15)):
    """Requests per 10-second bucket over the fifteen minutes before ``now``;
    by default ``now`` is one second past the latest request, so the view
    ends with the most recent traffic."""
    docs = _docs(spark, data_dir)
    if now is None:
        # As a number: a timestamp would arrive here in the zone of this machine.
        latest = docs.agg(F.unix_seconds(F.max("timestamp")).alias("t")).first()["t"]
        if latest is None:
            return spark.createDataFrame([], "bucket_start timestamp, requests bigint")
        now = datetime(1970, 1, 1) + timedelta(seconds=latest + 1)
    return D.recent_traffic(docs, now, span)


# ---- reports -------------------------------------------------------------------


def hourly_unique_clients(spark, data_dir):
    return R.hourly_unique_clients(_docs(spark, data_dir))


def first_seen_clients(spark, data_dir):
    return R.first_seen_clients(_docs(spark, data_dir))


def client_address_kinds(spark, data_dir):
    return R.client_address_kinds(_docs(spark, data_dir))


def ip_keys(spark, data_dir):
    return R.ip_keys(_docs(spark, data_dir))


def user_agent_terms(spark, data_dir):
    return R.user_agent_terms(_docs(spark, data_dir))


def daily_summary(spark, data_dir):
    return R.daily_summary(_docs(spark, data_dir))


def protocol_distribution(spark, data_dir):
    return R.protocol_distribution(_docs(spark, data_dir))


def status_class_distribution(spark, data_dir):
    return R.status_class_distribution(_docs(spark, data_dir))


def endpoint_error_rates(spark, data_dir):
    return R.endpoint_error_rates(_docs(spark, data_dir))


def top_endpoints_by_bytes(spark, data_dir):
    return R.top_endpoints_by_bytes(_docs(spark, data_dir))


def top_clients_by_bytes(spark, data_dir):
    return R.top_clients_by_bytes(_docs(spark, data_dir))


def error_rate_over_time(spark, data_dir):
    return R.error_rate_over_time(_docs(spark, data_dir))


def hourly_traffic_anomalies(spark, data_dir):
    return R.hourly_traffic_anomalies(_docs(spark, data_dir))


def hourly_rollup(spark, data_dir, target: str | None = None):
    """Materialise the hourly summary as a table partitioned by UTC day and
    return it read back."""
    target = target or run_folder(spark, "hourly_rollup")
    rollup = R.hourly_rollup(_docs(spark, data_dir)).withColumn("day", F.to_date("hour_start"))
    rollup.hint("rebalance", "day").write.partitionBy("day").parquet(target)
    return spark.read.schema(rollup.schema).parquet(target).drop("day")


def search_logs(spark, data_dir, **params):
    return R.search(_docs(spark, data_dir), **params)


def requests_in_subnet(spark, data_dir, cidrs=None):
    return R.requests_in_subnet(_docs(spark, data_dir), cidrs or DEFAULT_SUBNETS)


def user_agent_word_search(spark, data_dir, words=None):
    return R.user_agent_word_search(_docs(spark, data_dir), words or DEFAULT_AGENT_WORDS)


# ---- detection ------------------------------------------------------------------


def peak_window_per_client(spark, data_dir):
    return detect.peak_window_per_client(_docs(spark, data_dir))


def alert_threshold_sweep(spark, data_dir):
    return detect.threshold_sweep(_docs(spark, data_dir))


def attack_episodes(spark, data_dir):
    return detect.attack_episodes(_alerts(spark, data_dir))


def alerts_with_context(spark, data_dir):
    return detect.alerts_with_context(_docs(spark, data_dir))


def sliding_window_flood_alerts(spark, data_dir):
    return detect.sliding_window_alerts(_docs(spark, data_dir))


def stored_alert_dedup(spark, data_dir, target: str | None = None):
    """Merge the alerts into an alert table with one row per window, client and
    type, which may hold alerts of earlier runs; return it read back.

    Alerts that are new or counted more are added to the table.  Of the rows of
    one alert the highest counts hold, so a repeated run changes nothing."""
    target = target or run_folder(spark, "security_alerts")
    key = ["attack_time", "ip_address", "alert_type"]
    counts = ["request_count", "copies"]

    def stored():
        rows = T.read_or_empty(spark, target, StructType(SECURITY_ALERTS.fields + [StructField("copies", LongType())]))
        return rows.groupBy(*key).agg(*(F.max(c).alias(c) for c in counts))

    found, held = detect.dedup_alerts(_alerts(spark, data_dir)).alias("found"), stored().alias("held")
    known = [F.col(f"found.{k}").eqNullSafe(F.col(f"held.{k}")) for k in key] + [F.col(f"found.{c}") <= F.col(f"held.{c}") for c in counts]
    found.join(held, known, "left_anti").write.mode("append").parquet(target)
    return stored()


def alert_audit(spark, data_dir):
    return detect.alert_audit(_alerts(spark, data_dir), _docs(spark, data_dir))


def alert_episode_context(spark, data_dir):
    """Attack episodes with what the attacker asked for, to triage them."""
    return detect.episode_context(_table(spark, data_dir, "timed_alerts"), _table(spark, data_dir, "timed_docs"))


def flood_collateral(spark, data_dir, before="10 minutes"):
    """Response times and errors of uninvolved clients before and during
    each attack."""
    alerts, docs = _table(spark, data_dir, "timed_alerts"), _table(spark, data_dir, "timed_docs")
    return detect.flood_collateral(alerts, docs, before)


def firewall_blocklist(spark, data_dir):
    """The alerting clients as the fewest address blocks for a firewall."""
    return blocklist.address_blocks(_alerts(spark, data_dir))


def alert_table_correction(spark, data_dir, target: str | None = None):
    """Find the floods that late records hid from the live detector or made
    look smaller, and write the corrected alert table.  Returns each flood
    with both counts."""
    target = target or run_folder(spark, "corrected_alerts")
    found = arrival.correct_alerts(_records(spark, data_dir)).withColumnRenamed("complete_count", "request_count")
    found.withColumn("alert_type", F.lit(detect.ALERT_TYPE)).write.parquet(target)
    return spark.read.parquet(target).select(
        "attack_time", "ip_address", F.col("request_count").alias("complete_count"), "live_count", "status"
    )


def reload_days(lines: DataFrame, requests: str, alerts: str, first_day: date, last_day: date) -> None:
    """Replace the UTC days from ``first_day`` to ``last_day`` in a request and an
    alert table (folders by day) by what the log lines give for them.  Other
    days stay; after a stop, the same call puts both tables right."""
    logs = clean_logs(lines)
    day_tables.replace_days(requests, WEBLOGS, logs, first_day, last_day)
    day_tables.replace_days(alerts, SECURITY_ALERTS, detect.ddos_alerts(logs), first_day, last_day, time="attack_time")


# ---- quality ------------------------------------------------------------------


def contract_gated_load(spark, data_dir, target: str | None = None, quarantine: str | None = None):
    """Load the log lines that keep the data contract into the request table
    and all others, unchanged and with their reasons, into quarantine.
    Returns the verdict on every line, read back from the two tables."""
    target, quarantine = target or run_folder(spark, "gated_weblogs"), quarantine or run_folder(spark, "gated_quarantine")
    checked = quality.gate_lines(_lines(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        log.info("gated load, lines by acceptance: %s", checked.groupBy("accepted").count().collect())
        rows = checked.where("accepted").select("line_no", *WEBLOG_FIELDS, F.to_date("timestamp").alias("day"))
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(target)
        checked.where("NOT accepted").select("line_no", "value", "reasons").write.mode("append").parquet(quarantine)
    finally:
        checked.unpersist()
    loaded = spark.read.schema(T.NUMBERED_BY_DAY).parquet(target).select(
        "line_no", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")
    )
    held = spark.read.schema("line_no bigint, value string, reasons array<string>").parquet(quarantine)
    return loaded.unionByName(held.select("line_no", F.lit(False).alias("accepted"), "reasons"))


def lost_line_repair(spark, data_dir, target: str | None = None):
    """Write the log lines that never reached the topic, in file order and
    ready for replay, and return them as stretches of the file."""
    lines, sent = T.access_lines(spark, data_dir), _table(spark, data_dir, "sent_lines")
    delivery.lost_lines(lines, sent).orderBy("line_no").write.parquet(target or run_folder(spark, "lost_lines"))
    return delivery.lost_stretches(lines, sent)


def contract_report(spark, data_dir):
    return quality.contract_report(_docs(spark, data_dir))


def contract_violations(spark, data_dir):
    return quality.contract_violations(_docs(spark, data_dir))


def to_documents(spark, data_dir):
    return quality.to_documents(_docs(spark, data_dir))


def identical_document_groups(spark, data_dir):
    return quality.identical_document_groups(_docs(spark, data_dir))


def _non_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~G.is_blank(F.col("value"))).agg(F.count(F.lit(1)).alias("n"))


def data_loss_check(spark, data_dir):
    sink = _docs(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))
    return quality.reconcile(_non_blank_lines(_lines(spark, data_dir)), sink)


def replay_reconciliation(spark, data_dir):
    sink = _records(spark, data_dir).where(F.col("value").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    return quality.reconcile(_non_blank_lines(_lines(spark, data_dir)), sink)


def csv_loss_check(spark, data_dir, csv_path: str | None = None):
    """Compare the records of a log dataset kept as CSV (by default the folder
    ``access_log.csv``) with the documents in the request index."""
    source = read_csv_source(spark, csv_path or f"{data_dir}/access_log.csv")
    return quality.reconcile(count_rows(source), count_rows(_docs(spark, data_dir)))


def load_content_audit(spark, data_dir):
    """What a request table loaded from every message of the topic lost, and
    what it holds too often, against the log file: hour by hour, by content."""
    sent = T.spread(_table(spark, data_dir, "sent_lines"))
    return content_audit.audit(clean_logs(_lines(spark, data_dir)), clean_logs(decode_payload(sent)))


# ---- sketches and behaviour --------------------------------------------------------


def approx_unique_clients_per_hour(spark, data_dir):
    return sketches.approx_unique_clients_per_hour(_docs(spark, data_dir))


def approx_distinct_endpoints_per_client(spark, data_dir):
    return sketches.approx_distinct_endpoints_per_client(_docs(spark, data_dir))


def approx_response_size_quantiles(spark, data_dir):
    return sketches.approx_size_quantiles(_docs(spark, data_dir))


def response_size_percentiles(spark, data_dir):
    return sketches.exact_percentiles(
        _docs(spark, data_dir), "response_size_bytes", {"p50": 50, "p90": 90, "p99": 99}, total="sizes"
    )


def endpoint_latency(spark, data_dir):
    """Latency panel: exact percentiles of the response time per endpoint."""
    percents = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return sketches.exact_percentiles(_table(spark, data_dir, "timed_docs"), "response_ms", percents, total="measured")


def stored_sketch_rollup(spark, data_dir, ranges=None, target: str | None = None):
    """Store one client sketch and request count per UTC hour, then answer
    distinct clients for ranges of days from that table alone."""
    target = target or run_folder(spark, "hourly_sketches")
    sketches.store_hours(_docs(spark, data_dir), target)
    stored = "hour_start timestamp, requests bigint, clients_sketch binary, day date"
    return sketches.clients_in_ranges(spark.read.schema(stored).parquet(target), ranges)


def stored_top_terms(spark, data_dir, ranges=None, target: str | None = None):
    """Store a small summary of each UTC day's clients, endpoints and referrers,
    then answer the top terms of ranges of days from that table alone."""
    target = target or run_folder(spark, "daily_top_terms")
    sketches.store_top_terms(_docs(spark, data_dir), target)
    stored = "requests bigint, field string, terms binary, day date"
    return sketches.top_terms_in_ranges(spark.read.schema(stored).parquet(target), ranges)


def approx_heavy_hitter_clients(spark, data_dir, phi=0.01, epsilon=0.001):
    return sketches.heavy_hitters(_docs(spark, data_dir), "ip_address", phi, epsilon)


def client_profiles(spark, data_dir):
    return behaviour.client_profiles(_docs(spark, data_dir))


def decayed_request_rate(spark, data_dir, decay=0.5):
    return behaviour.decayed_request_rate(_docs(spark, data_dir), decay)


def client_behavior_clusters(spark, data_dir):
    return behaviour.client_behavior_clusters(_docs(spark, data_dir))


def client_anomaly_scores(spark, data_dir):
    return behaviour.client_anomaly_scores(_docs(spark, data_dir))


# ---- topic diagnostics -------------------------------------------------------------


def late_arrivals(spark, data_dir):
    return arrival.late_arrivals(_records(spark, data_dir))


def ingest_lag_histogram(spark, data_dir):
    return arrival.ingest_lag_histogram(_records(spark, data_dir))


def future_dated_lines(spark, data_dir):
    return arrival.future_dated_lines(_records(spark, data_dir))


def topic_offset_audit(spark, data_dir):
    return arrival.topic_offset_audit(_records(spark, data_dir))


# ---- publishing ----------------------------------------------------------------------

# Producer settings of the log replay: gzip, 25 ms linger, 64 KiB batches and a
# 10 s delivery timeout (the request timeout must stay below it).
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "25",
    "kafka.batch.size": "65536",
    "kafka.delivery.timeout.ms": "10000",
    "kafka.request.timeout.ms": "9000",
}


def replay_records(lines: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = 1) -> DataFrame:
    """Log lines as unkeyed topic records: trimmed, blanks skipped, UTF-8
    bytes, nothing deduplicated.  Lines are dealt over the topic's
    ``partitions``, each written by one task, so each keeps the file's order."""
    stripped = lines.select("line_no", G.strip_line(F.col("value")).alias("line")).where(
        F.col("line").isNotNull() & (F.col("line") != "")
    )
    dealt = stripped.withColumn("partition", F.pmod("line_no", F.lit(partitions)).cast("int"))
    return dealt.repartition(partitions, "partition").sortWithinPartitions("partition", "line_no").select(
        F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        "partition",
    )


def kafka_writer(records: DataFrame, servers: str):
    """The batch writer that publishes records to a broker."""
    return records.write.format("kafka").options(**PRODUCER_OPTIONS, **{"kafka.bootstrap.servers": servers})


def published_since(spark, servers: str, topic: str, start: datetime):
    """A batch reader of the records that came to the topic since an instant."""
    since = {"startingTimestamp": str(int(start.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    return spark.read.format("kafka").options(**since, **{"kafka.bootstrap.servers": servers, "subscribe": topic})


def publish_records(records: DataFrame, servers: str | None = None, archive: str | None = None) -> int:
    """Publish records to a Kafka broker (``servers``) or append them to a
    Parquet topic archive; returns the number of records sent, counted in
    the same pass."""
    sent = Observation("replayed_lines")
    observed = records.observe(sent, F.count(F.lit(1)).alias("lines"))
    if servers:
        kafka_writer(observed, servers).save()
    elif archive:
        observed.withColumn("timestamp", F.current_timestamp()).write.mode("append").parquet(archive)
    else:
        raise ValueError("give Kafka servers or an archive path")
    n = int(sent.get["lines"])
    log.info("replayed %d lines", n)
    return n


def log_file_replay(spark, data_dir, topic: str = DEFAULT_TOPIC, servers: str | None = None, partitions: int = 3):
    """Replay the log file into the topic, which has ``partitions``, and
    return the records published (key, value, topic) read back."""
    archive, start = run_folder(spark, "topic_archive"), datetime.now(timezone.utc)
    publish_records(replay_records(_lines(spark, data_dir), topic, partitions), servers=servers, archive=archive if not servers else None)
    if servers:
        return published_since(spark, servers, topic, start).load().select("key", "value", "topic")
    return spark.read.parquet(archive).select("key", "value", "topic")


# ---- streaming -------------------------------------------------------------------------


def _topic_stream(spark, data_dir, servers: str | None = None, topic: str = DEFAULT_TOPIC):
    """The log topic as a stream: from Kafka when ``servers`` is given
    (earliest offsets), else from the topic archive in ``data_dir``."""
    use_utc(spark)
    if servers:
        return read_kafka(spark, servers, topic, starting_offsets="earliest")
    return read_topic_archive(spark, T.table_path(data_dir, "topic_records"), streaming=True)


def _sink(spark, name: str, path: str | None = None, checkpoint: str | None = None) -> P.Sink:
    base = run_folder(spark, name)
    return P.Sink(path=path or f"{base}/table", checkpoint=checkpoint or f"{base}/checkpoint")


def stream_clean_logs(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None):
    """Topic -> request table (append, own checkpoint); returns the table."""
    out = _sink(spark, "stream_weblogs", sink, checkpoint)
    P.await_bounded(P.start_clean_logs(P.clean_stream(_topic_stream(spark, data_dir, servers, topic)), out))
    return spark.read.parquet(out.path).select(*WEBLOG_FIELDS)


def stream_ddos_alerts(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None,
                       threshold=detect.THRESHOLD, window=detect.WINDOW, watermark=detect.WATERMARK,
                       max_ahead=None):
    """Topic -> flood-alert table (append once windows close); returns it.
    ``max_ahead`` optionally keeps future-dated lines out of the watermark."""
    out = _sink(spark, "stream_alerts", sink, checkpoint)
    logs = P.clean_stream(_topic_stream(spark, data_dir, servers, topic))
    P.await_bounded(P.start_ddos_alerts(logs, out, threshold, window, watermark, max_ahead=max_ahead))
    return spark.read.parquet(out.path)


def stream_replay_alerts(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None,
                         partitions=(0, 1, 2), threshold=detect.THRESHOLD, window=detect.WINDOW, watermark=detect.WATERMARK):
    """Flood alerts of a replayed topic, of which some partitions lag behind
    others: a window closes once all ``partitions`` have passed it.  Returns
    the alert table."""
    if servers:
        use_utc(spark)
        records = [read_kafka(spark, servers, topic, partitions=[p]) for p in partitions]
    else:
        archive = _topic_stream(spark, data_dir)
        records = [archive.where(F.col("partition") == p) for p in partitions]
    out = _sink(spark, "replay_alerts", sink, checkpoint)
    P.await_bounded(P.start_ddos_alerts(P.merged_partitions(records, watermark), out, threshold, window, watermark=None, name="replay_alerts"))
    return spark.read.parquet(out.path)


def weblog_stream_job(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, bounded=True,
                      weblogs_sink=None, alerts_sink=None):
    """The two-query streaming job (request table and alert table, each with
    its own checkpoint); ``bounded`` processes what is available and stops.
    Returns the request table."""
    logs_sink = weblogs_sink or _sink(spark, "job_weblogs")
    alert_sink = alerts_sink or _sink(spark, "job_alerts")
    P.run_pipeline(P.clean_stream(_topic_stream(spark, data_dir, servers, topic)), logs_sink, alert_sink,
                   bounded=bounded)
    return spark.read.parquet(logs_sink.path).select(*WEBLOG_FIELDS)


def stream_minute_metrics(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None):
    """Requests, errors and bytes per closed minute; the same sink and
    checkpoint resume an earlier run.  Returns the table."""
    out = _sink(spark, "minute_metrics", sink, checkpoint)
    metrics = P.minute_metrics(P.clean_stream(_topic_stream(spark, data_dir, servers, topic)))
    P.await_bounded(P.start_sink(metrics, out, "minute_metrics"))
    return spark.read.parquet(out.path)


def stream_client_totals(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None):
    """Running totals per client; the same sink and checkpoint resume an
    earlier run without double counting.  Returns the latest totals."""
    out = _sink(spark, "client_totals", sink, checkpoint)
    table = P.KeyedTable(spark, out.path, "ip_address")
    P.await_bounded(P.start_client_totals(P.clean_stream(_topic_stream(spark, data_dir, servers, topic)), table, out.checkpoint))
    schema = "ip_address string, requests bigint, bytes bigint, last_seen timestamp"
    return table.read(schema).select("ip_address", "requests", "bytes", "last_seen")


def rerun_safe_ingest(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None):
    """Topic -> request table by UTC day that holds every line of the log file
    once, however often producers sent it.  The same sink and checkpoint
    resume an earlier run.  Returns the table."""
    use_utc(spark)
    if servers:
        messages = P.numbered(read_kafka(spark, servers, topic, options={"includeHeaders": "true"}))
    else:
        messages = read_topic_archive(spark, T.table_path(data_dir, "sent_lines"), schema=SENT_LINES)
    out = _sink(spark, "rerun_safe_weblogs", sink, checkpoint)
    out.partition_by = ["day"]
    P.await_bounded(P.start_sink(P.lines_once(messages), out, "rerun_safe_ingest"))
    return spark.read.schema(T.NUMBERED_BY_DAY).parquet(out.path).drop("day")


def stream_rejected_lines(spark, data_dir, servers=None, topic=DEFAULT_TOPIC, sink=None, checkpoint=None):
    """Quarantine of rejected records; the same sink and checkpoint resume an
    earlier run.  Returns the table."""
    out = _sink(spark, "stream_quarantine", sink, checkpoint)
    P.await_bounded(P.start_sink(P.rejected_records(_topic_stream(spark, data_dir, servers, topic)), out, "quarantine"))
    return spark.read.parquet(out.path)


# ---- sessions, referrers, scanners ----------------------------------------------------


def client_sessions(spark, data_dir, gap="30 minutes"):
    return R.client_sessions(_docs(spark, data_dir), gap)


def referrer_domains(spark, data_dir):
    return R.referrer_domains(_docs(spark, data_dir))


def scanner_candidates(spark, data_dir, min_missing_endpoints=5):
    return R.scanner_candidates(_docs(spark, data_dir), min_missing_endpoints)


# ---- flow, load and limits --------------------------------------------------------------


def page_flow(spark, data_dir, gap="30 minutes"):
    """Where visitors go next from each page, and where their visits end."""
    return traffic.page_flow(_docs(spark, data_dir), gap)


def requests_in_flight(spark, data_dir):
    """How many requests were being answered at once, minute by minute."""
    return traffic.requests_in_flight(_table(spark, data_dir, "timed_docs"))


def rate_limit_trial(spark, data_dir, limit=detect.THRESHOLD, span=detect.WINDOW):
    """Which clients a request limit would have refused on past traffic."""
    return traffic.rate_limit_trial(_table(spark, data_dir, "timed_docs"), limit, span)


def attack_signatures(spark, data_dir, min_percent=1, pure_percent=90):
    """What flood requests have in common and ordinary ones don't."""
    return traffic.attack_signatures(_docs(spark, data_dir), min_percent, pure_percent)
