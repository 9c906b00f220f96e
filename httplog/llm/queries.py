"""The text-preparation operators with production parameters, each as a
function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from httplog.llm import (
    fingerprints, language_model, mixing, near_dedup, periodic_runs, piece_codec, privacy, quality_classifier, quality_rules, ranked_search,
    tables, token_files, url_filter, vector_search,
)

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, fitting rule and verdict."""
    pages = tables.read(spark, data_dir, "pages")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), url_filter.spam_addresses(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text statistics and the verdict of the quality rules."""
    docs = tables.read(spark, data_dir, "documents")
    stats = tables.stored(quality_rules.statistics(docs.select("doc_id", "text")).drop("text"), "text_statistics")
    judged = quality_rules.judge(stats, tables.read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return fingerprints.compare_edits(docs, ranges=4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back as an index with checksums."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_index(spark, token_files.write(docs, tokenizer, end_id=2))


# How strongly large sources, languages and topics yield to small ones.
MIXTURE = {"source": 0.7, "lang": 0.7, "topic": 0.9}
# Part of all tokens that the mixture holds.
MIXTURE_SHARE = 0.7


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its sampling probability under the target mixture, and whether it is drawn."""
    mixed = mixing.mix(tables.read(spark, data_dir, "documents"), MIXTURE, share=MIXTURE_SHARE)
    return mixed.select("doc_id", *MIXTURE, "n_tokens", "weight", "probability", "sampled")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    found = privacy.find(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != privacy.TERM)
    counts = {f"n_{k.name}": F.size(F.filter("spans", lambda s: s["kind"] == k.name)).cast("long") for k in privacy.KINDS}
    return found.select("doc_id", *(c.alias(n) for n, c in counts.items()), F.sha2(privacy.listed(base), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans"))


def remainder(modulus: int) -> Column:
    """Stable fold of a document: the checksum of its id as text, modulo a number."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model that learns from four fifths of the labels."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    labels = tables.read(spark, data_dir, "labels").where(remainder(5) != 0)
    scored = quality_classifier.classify(docs, quality_classifier.train(docs, labels))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates, on shingles of four words."""
    return near_dedup.groups(tables.read(spark, data_dir, "documents"), shingle=4)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout, decoded again and compared."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = piece_codec.decode(piece_codec.encode(docs, piece_model(), dropout=0.1, seed=1), piece_model())
    return rows.select("doc_id", F.length("text").alias("n_chars"), F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.col("text")).alias("lossless"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that learns from six sevenths of them."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score(docs.withColumn("held_out", remainder(7) == 2))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth one, in units of 1/256 for each component."""
    vectors = tables.stored(vector_search.whole(tables.read(spark, data_dir, "embeddings"), 256), "whole_vectors")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def report_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest, and checksums of all and of the text without repetitions."""
    found = periodic_runs.find(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["period"], r["length"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    one = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("one"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * one.length div one.period").alias("exponent_milli")
    return one.select("doc_id", "n_runs", "one.start", "one.length", "one.period", exponent, "runs_sha256", "collapsed_sha256")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
