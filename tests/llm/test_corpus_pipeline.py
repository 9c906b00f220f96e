"""Every stage of the corpus pipeline on odd rows, and the queries on a small folder of tables."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from httplog.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """Documents, odd ones among them, and labels: shouting is bad, plain prose is good.  All texts are made up."""
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [f"On day {i} we walked to the river and watched number {i * 7} of the quiet boats go by in the evening." for i in range(60)]
    bad = [f"BUY NOW!!! $$$ {i} ### CHEAP %%% {i * 3} !!! CLICK &&& HERE {i} ***" for i in range(60)]
    plain = spark.createDataFrame([(1000 + i, t, "en", f"s{i % 3}") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string, source string")
    docs = odd_docs.select("doc_id", "text", "lang", "source").unionByName(plain)
    docs = docs.unionByName(spark.createDataFrame([(5000, "a very long text goes on " * 40_000, "en", "s0")], plain.schema))
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(1000 + i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_invents_no_rows(spark, folder, name, stage):
    clashing = {c: F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in ("spans", "topic", "score", "kept", "weight", "term")}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(clashing)
    done = stage(spark, docs, folder)
    assert done.columns[: len(docs.columns)] == docs.columns
    assert set(done.columns) - set(docs.columns) == ({"piece_ids"} if name == "piece encoding" else set())
    same = [c for c in docs.columns if c not in ("text", "n_chars")]
    assert done.select(same).exceptAll(docs.select(same)).count() == 0 and done.count() > 0
    assert stage(spark, docs.where("doc_id between 1000 and 1119"), folder).where("doc_id < 1000").count() == 0
    if name != "quality classifier":
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_quality_query_holds_out_its_fold(spark, folder):
    rows = queries.score_quality(spark, folder).where("doc_id is not null").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    unseen = [r for r in rows if r["held_out"] and 1000 <= r["doc_id"] < 1120]
    assert len(unseen) > 10 and sum(r["predicted"] == int(r["doc_id"] < 1060) for r in unseen) >= 0.9 * len(unseen)
