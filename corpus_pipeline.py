"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, data folder), works on all that the one before
kept, and returns a DataFrame that is written and read again for the next.
Columns other than those of documents pass through unchanged, whatever their
names; only ``piece_ids`` is replaced by the last stage.  A null or empty text
is scored, compared and encoded as an empty one, but the mixture never samples
it.  Repeated rows are treated alike, and very long texts are taken whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from httplog.llm import mixing, near_dedup, piece_codec, privacy, quality_classifier, queries, tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_other_columns(stage: Stage) -> Stage:
    """The stage with all columns but those of documents under names that none of its steps uses."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aside = {name: f"_input_{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT}
        done = stage(spark, docs.withColumnsRenamed(aside), data_dir)
        replaced = {name: other for name, other in aside.items() if name in done.columns}
        return done.drop(*replaced.values()).withColumnsRenamed({other: name for name, other in aside.items() if name not in replaced})

    return run


@keeps_other_columns
def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, taught by the labels, accepts."""
    model = quality_classifier.train(docs, tables.read(spark, data_dir, "labels"))
    return quality_classifier.classify(docs, model).where("predicted = 1").select(docs.columns)


@keeps_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity of 0.8 or more."""
    return near_dedup.deduplicate(docs).select(docs.columns)


@keeps_other_columns
def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with personal data generalised and terms that disclose it removed; n_chars follows the text."""
    clean = privacy.sanitise(privacy.find(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    return mixing.mix(docs, queries.MIXTURE, share=queries.MIXTURE_SHARE).where("sampled").select(docs.columns)


@keeps_other_columns
def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the piece ids of a varied segmentation, from which their text can be decoded."""
    return piece_codec.encode(docs, queries.piece_model(), dropout=0.1, seed=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
