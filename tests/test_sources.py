"""Sources and sinks: CSV counting, log files, the topic replay round trip."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import bruteforce as B
from httplog.operators import quality
from httplog.plans import jobs
from httplog.sources.logs import count_rows, read_csv_source, read_lines


def test_csv_source_counts_rows_after_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    # A made-up export: a header and three rows, the last with an empty first field.
    path.write_text("ip,status\n10.0.0.1,200\n10.0.0.2,404\n,500\n")
    df = read_csv_source(spark, str(path))
    assert df.columns == ["ip"]
    src = count_rows(df)
    sink = spark.createDataFrame([(2,)], "n bigint")
    assert tuple(quality.reconcile(src, sink).first()) == (3, 2, 1, 100 / 3, "loss")


def test_missing_log_path_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_lines(spark, str(tmp_path / "absent.log")).count()


def test_log_files_keep_every_line(spark, tmp_path):
    lines = ["a b", "", "  ", "\tc\t", "a b"]
    (tmp_path / "x.log").write_text("\n".join(lines) + "\n")
    got = [r.value for r in read_lines(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(lines)


def test_replay_round_trip(spark, data_dir):
    lines = B.load(data_dir, "access_lines")
    want = sorted(v.strip() for v in (r["value"] for r in lines) if v is not None and v.strip())
    out = jobs.log_file_replay(spark, data_dir)
    assert out.columns == ["key", "value", "topic"]
    rows = out.select(F.col("key").isNull().alias("k"), F.col("value").cast("string").alias("v"), "topic").collect()
    assert all(r.k and r.topic == "weblogs" for r in rows)
    assert sorted(r.v for r in rows) == want


def test_tune_for_input_sizes_partitions(spark):
    from httplog.session import tune_for_input

    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        applied = tune_for_input(spark, 100 * 2**40)
        assert int(applied["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20) + 1
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_backfill_from_text_log_files(spark, sf001, tmp_path):
    lines = B.load(sf001, "access_lines")
    (tmp_path / "access.log").write_text("\n".join(r["value"] for r in lines) + "\n")
    got = jobs.batch_backfill_weblogs(spark, sf001, log_path=str(tmp_path / "access.log"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(
        map(str, B.clean_rows([r["value"] for r in lines])))


def test_command_line_runs_a_job(spark, sf001, tmp_path, capsys):
    from httplog.__main__ import job_names, main

    assert {"top_clients", "dashboard", "stream_clean_logs"} <= set(job_names())
    out = str(tmp_path / "out")
    assert main(["daily_summary", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.daily_summary(spark, sf001).count()
