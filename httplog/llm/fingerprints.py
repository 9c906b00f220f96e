"""Document fingerprints after I-Match.

Rare terms are typos and names, common ones say nothing, so only terms within
a band of inverse document frequency count.  They form a lexicon that is dealt
at random into subsets; each subset yields one hash over the document's sorted
distinct terms in it.  Equal texts agree in all hashes, edited ones in many.
A text without any term of the lexicon has a single hash over all its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from httplog.llm.columns import let
from httplog.llm.succession import with_ranges

WORD_GAP = r"[\x20\x09-\x0D]+"
# The top bits of a term's hash deal it into one of 2**7 subsets.
SUBSET_BITS = 7
# Stands for all terms of a text, where a subset's number would be.
ALL_TERMS = "80"


def terms_of(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text; none for a null or blank one."""
    found = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP)), "")
    return F.transform(found, lambda term: F.xxhash64(term))


def lexicon(docs: DataFrame, text: str = "text", min_share: float = 0.001, max_share: float = 0.2) -> DataFrame:
    """Hashes of the terms found in between ``min_share`` and ``max_share`` of all documents.

    A document with d distinct terms adds d to the sum of document
    frequencies, so at most mean(d) / min_share terms can reach the lower bound,
    however large the corpus.  That bound lets the lexicon be broadcast.
    """
    total = docs.agg(F.count(F.lit(1)).alias("n"))
    found = docs.select(F.explode(terms_of(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    in_band = (F.col("df") >= min_share * F.col("n")) & ((F.col("df") <= max_share * F.col("n")) | (F.col("n") * max_share < 1))
    return found.join(F.broadcast(total)).where(in_band).select("term", F.lit(True).alias("_known"))


def _parts(terms: Column) -> Column:
    """One part for each subset that occurs among sorted term hashes: two hex
    digits of the subset and four of the hash over its terms."""
    subset = lambda term: F.shiftrightunsigned(term, 64 - SUBSET_BITS)

    def hashed(t: Column, begins: Column) -> Column:
        def part(at: Column, k: Column) -> Column:
            own = F.slice(t, at + 1, F.coalesce(F.get(begins, k + 1), F.size(t)) - at)
            return F.concat(F.lpad(F.hex(subset(F.get(t, at))), 2, "0"), F.substring(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), 1, 4))

        return F.transform(begins, part)

    begins = lambda t: F.array_compact(F.transform(t, lambda x, i: F.when((i == 0) | (subset(F.get(t, i - 1)) != subset(x)), i)))
    return let(terms, lambda t: let(begins(t), lambda b: hashed(t, b)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms; 1 for equal fingerprints."""
    subset = lambda parts: F.transform(parts, lambda p: F.substring(p, 1, 2))
    used = F.size(F.array_union(subset(a), subset(b)))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(used, F.lit(1)))


def fingerprints(rows: DataFrame, terms: DataFrame, texts: dict[str, str], key: list[str]) -> DataFrame:
    """``rows`` with an array of hashes for each text column in ``texts`` (text
    column: name of the result) instead of those columns.  ``key`` tells rows apart."""
    rows = rows.withColumns({f"_terms{i}": terms_of(F.col(c)) for i, c in enumerate(texts)})
    rest = [c for c in rows.columns if c not in (*key, *texts) and not c.startswith("_terms")]
    whole = [F.when(F.size(f"_terms{i}") > 0, F.xxhash64(F.sort_array(f"_terms{i}"))) for i in range(len(texts))]

    def named(number: int) -> Column:
        return F.transform(F.col(f"_terms{number}"), lambda t: F.struct(F.lit(number).alias("_text"), t.alias("term"), F.lit(None).alias("_rest")))

    # Each row's other columns travel once, beside its terms.
    other = F.array(F.struct(F.lit(-1).alias("_text"), F.lit(None).cast("bigint").alias("term"), F.struct(*rest, *(w.alias(f"_whole{i}") for i, w in enumerate(whole))).alias("_rest")))
    found = rows.select(*key, F.explode(F.concat(other, *(named(i) for i in range(len(texts))))).alias("_term")).select(*key, "_term.*")
    found = found.join(F.broadcast(terms), "term", "left").where("_known or _text < 0")
    gathered = found.groupBy(*key).agg(
        F.first("_rest", ignorenulls=True).alias("_rest"),
        *(F.sort_array(F.collect_list(F.when(F.col("_text") == i, F.col("term")))).alias(name) for i, name in enumerate(texts.values())),
    )

    def parts(number: int, name: str) -> Column:
        every = F.col(f"_rest._whole{number}")
        return F.when((F.size(name) == 0) & every.isNotNull(), F.array(F.concat(F.lit(ALL_TERMS), F.lpad(F.hex(every), 16, "0")))).otherwise(_parts(F.col(name)))

    return gathered.select(*key, *(F.col(f"_rest.{c}") for c in rest), *(parts(i, name).alias(name) for i, name in enumerate(texts.values())))


def compare_edits(docs: DataFrame, ranges: int, **band) -> DataFrame:
    """How fingerprints of ``docs`` (doc_id, text) stand up to an edit.

    The edited text ends, for its last third, with the start of the next
    document in descending doc_id (the last document's next is the first).
    Each row has both fingerprints and the likeness of the document's own to
    the edited one (``near_edited``) and to the next document's (``near_next``).
    A null text is empty; an empty text has an empty fingerprint; rows with
    one doc_id follow each other in any order.
    """
    terms = lexicon(docs, **band)
    order = Window.partitionBy("_range").orderBy("_last", "doc_id", "_row")
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    rows = (
        with_ranges(whole, "doc_id", ranges)
        .withColumn("_row", F.lit(0)).withColumns({"_next": F.lag("text").over(order), "_row": F.row_number().over(order)})
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left(F.coalesce("_next", F.lit("")), third)))
        .withColumn("edited_sha256", F.sha2("edited", 256))
    )
    marked = fingerprints(rows.drop("_next"), terms, {"text": "fingerprint", "edited": "edited_fingerprint"}, ["_range", "_row"])
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return (
        marked.withColumn("_next", F.lag("fingerprint").over(order)).where("_own")
        .withColumns({"near_edited": likeness(own, edited), "near_next": likeness(own, F.col("_next"))})
        .select("doc_id", "n_chars", "edited_sha256", F.array_join(own, "").alias("fingerprint"), F.array_join(edited, "").alias("edited_fingerprint"), "near_edited", "near_next")
    )
