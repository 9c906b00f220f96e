"""Fixed schemas of the tables the jobs read and write.

Schemas are applied on read, never inferred, so a scan of a large folder
costs no inference pass and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The cleaned request table (one row per accepted log line).
WEBLOGS = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_size_bytes", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)
WEBLOG_FIELDS = [f.name for f in WEBLOGS.fields]

# The request index as stored by the serving store: the nine fields plus a
# store-assigned document id.
WEBLOG_DOCS = T.StructType([T.StructField("doc_id", T.StringType())] + WEBLOGS.fields)

# Flood alerts, one row per (window start, client).
SECURITY_ALERTS = T.StructType(
    [
        T.StructField("attack_time", T.TimestampType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("alert_type", T.StringType()),
    ]
)
ALERT_DOCS = T.StructType([T.StructField("doc_id", T.StringType())] + SECURITY_ALERTS.fields)

# A log file read one physical line per row.
ACCESS_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

# Records as a Kafka source delivers them.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Messages of producers that name their run and the line they sent.
SENT_LINES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A request index that also holds the time taken to answer.
TIMED_DOCS = T.StructType(
    [f for f in WEBLOG_DOCS.fields if f.name not in ("protocol", "referer", "user_agent")]
    + [T.StructField("response_ms", T.LongType())]
)

LINES = T.StructType([T.StructField("value", T.StringType())])

TABLE_SCHEMAS = {
    "weblog_docs": WEBLOG_DOCS,
    "alert_docs": ALERT_DOCS,
    "access_lines": ACCESS_LINES,
    "topic_records": TOPIC_RECORDS,
    "sent_lines": SENT_LINES,
    "timed_docs": TIMED_DOCS,
    "timed_alerts": ALERT_DOCS,
    "weblogs": WEBLOGS,
    "security_alerts": SECURITY_ALERTS,
}
