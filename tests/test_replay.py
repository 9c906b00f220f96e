"""Replays with lagging partitions, and the options passed to a message broker."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import bruteforce as B

from httplog.plans import jobs
from httplog.schema import TOPIC_RECORDS
from httplog.sources.logs import read_kafka
from httplog.streaming import queries as P


def burst(client: str, start: int, n: int, partition: int) -> list[tuple]:
    """``n`` requests of one client in one second, so many seconds past noon; made up for the test."""
    at = datetime(2024, 3, 5, 12) + timedelta(seconds=start)
    line = f'{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
    return [(None, line.encode(), "weblogs", partition, start * 1000 + i, at, 0) for i in range(n)]


def test_a_slow_partition_loses_no_alert(spark, tmp_path):
    """Partition 1 is read long after partition 0 has passed its times."""
    batches = [burst("10.0.0.1", 0, 101, 0), burst("10.0.0.2", 600, 101, 0), burst("10.0.0.2", 700, 1, 0), burst("10.0.0.3", 5, 101, 1), burst("10.0.0.3", 900, 1, 1) + burst("10.0.0.1", 900, 1, 0)]
    for batch in batches:
        spark.createDataFrame(batch, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))

    def alerts(streams, name, watermark):
        sink = P.Sink(path=str(tmp_path / name), checkpoint=str(tmp_path / f"{name}_checkpoint"))
        records = spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "topic"))
        P.await_bounded(P.start_ddos_alerts(streams(records), sink, watermark=watermark, name=name))
        return {r["ip_address"] for r in spark.read.parquet(sink.path).collect()}

    one = alerts(P.clean_stream, "one_watermark", "1 minute")
    own = alerts(lambda r: P.merged_partitions([r.where(f"partition = {p}") for p in (0, 1)]), "own_watermarks", None)
    assert one == {"10.0.0.1", "10.0.0.2"}, "the lagging partition's flood is lost with one watermark"
    assert own == {"10.0.0.1", "10.0.0.2", "10.0.0.3"}


def test_replayed_alerts_close_behind_the_slowest_partition(spark, data_dir):
    counts, latest = Counter(), {}
    for r in B.load(data_dir, "topic_records"):
        for row in B.clean_rows([B.decode(r["value"])]):
            if row[1] is not None:
                counts[B.bucket(row[1], 10), row[0]] += 1
                latest[r["partition"]] = max(row[1], latest.get(r["partition"], row[1]))
    cut = min(latest.values()) - timedelta(minutes=1)
    want = {(w, ip, n, "DDoS_Attack") for (w, ip), n in counts.items() if n > 100 and w + timedelta(seconds=10) <= cut}
    got = jobs.stream_replay_alerts(spark, data_dir, partitions=sorted(latest)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


class Recorder:
    """Stands in for a reader or writer and notes what is set on it."""

    def __init__(self):
        self.set = {}

    def format(self, name):
        self.set["format"] = name
        return self

    def option(self, key, value):
        self.set[key] = value
        return self

    def options(self, **options):
        self.set.update(options)
        return self

    def load(self):
        return self.set


class Session:
    def __init__(self):
        self.readStream = self.read = self.write = Recorder()
        self.sparkContext = type("Context", (), {"defaultParallelism": 12})


def test_topic_source_options():
    plain = read_kafka(Session(), "broker:9092")
    assert plain == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "weblogs", "startingOffsets": "earliest", "minPartitions": 12}
    given = read_kafka(Session(), "a:1,b:2", "other", "latest", 5000, {"failOnDataLoss": "false"}, 40, [0, 2])
    assert json.loads(given.pop("assign")) == {"other": [0, 2]} and "subscribe" not in given
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "startingOffsets": "latest", "minPartitions": 40, "maxOffsetsPerTrigger": 5000, "failOnDataLoss": "false"}


def test_producer_options():
    assert jobs.kafka_writer(Session(), "broker:9092").set == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "kafka.compression.type": "gzip", "kafka.linger.ms": "25",
        "kafka.batch.size": "65536", "kafka.delivery.timeout.ms": "10000", "kafka.request.timeout.ms": "9000",
    }


def test_only_new_records_are_read_back():
    start = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)
    options = jobs.published_since(Session(), "broker:9092", "weblogs", start).load()
    assert options["startingTimestamp"] == "1709640000000" and options["subscribe"] == "weblogs"
