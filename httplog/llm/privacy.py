"""Personal data: fixed patterns, and terms that give a protected entity away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A name in the same texts can reveal the same person, so co-occurrence over the
corpus estimates how much every term tells about an entity, wherever in a text
the two stand: the share of the term's texts that hold the entity, and the bits
by which the term raises the entity's probability.  Terms above both thresholds
are removed wherever they occur, entities are generalised to their kind.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.llm import bloom, tables
from httplog.llm.columns import let


class Kind(NamedTuple):
    name: str
    pattern: str
    # Cheap test that every text with a valid match passes.
    hint: str


# Runs are possessive and begin where a run can begin, so the patterns take linear time.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.[0-9]++\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
TERM = "term"
TERMS = r"\p{L}{2,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of digits, every second one from the right doubled, ends in 0."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).__gt__(3) | (F.substring(part, -3, 3).cast("int") > 255))
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(13, 19) & _luhn(d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


_SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"


def _matches(text: Column, kind: str, pattern: Column, hint: Column) -> Column:
    """Valid matches of a pattern, leftmost first without overlap, with places in code points."""
    def spans(pieces: Column, values: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            piece, value = F.get(pieces, i), F.get(values, i)
            start = done["at"] + F.length(piece)
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
            return F.struct((start + F.length(value)).alias("at"), F.array_append(done["spans"], span.cast(_SPAN)).alias("spans"))

        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), none, add, lambda done: done["spans"])

    found = let(F.split(text, pattern), lambda p: let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: F.when(F.size(v) > 0, spans(p, v))))
    empty = F.array().cast(f"array<{_SPAN}>")
    return F.coalesce(F.when(text.rlike(hint) if isinstance(hint, str) else hint, F.filter(found, lambda s: _valid(kind, s["value"]))), empty)


def entities(text: Column) -> Column:
    """All pattern matches of a text, by kind and then by place; none for a null text."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*(_matches(whole, k.name, F.lit(k.pattern), k.hint) for k in KINDS))


def terms_in(text: Column) -> Column:
    """Distinct lower-case terms (runs of two letters or more) of a text, outside its addresses."""
    email = KINDS[0]
    outside = F.when(text.rlike(email.hint), F.regexp_replace(text, email.pattern, " ")).otherwise(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(TERMS), F.lit(0)))


def _classes(places: DataFrame, name: str) -> DataFrame:
    """Each value of ``name`` with the number of its texts (``found``) and a
    ``class`` that it shares with all values of exactly the same texts."""
    sums = [F.sum(F.xxhash64("text_id", F.lit(i)).cast("decimal(38,0)")) for i in range(2)]
    return places.groupBy(name).agg(F.count(F.lit(1)).alias("found"), F.xxhash64(*sums).alias("class"))


def revealing_terms(docs: DataFrame, min_contexts: int = 3, min_share: float = 0.5, min_bits: float = 5.0) -> DataFrame:
    """Terms that disclose an entity, with their ``share`` and ``bits``.

    ``share`` is the part of the distinct texts with the term that hold the
    entity too.  These must be of ``min_contexts`` different contents, and at
    most half of them of the same, so that versions of one text prove nothing.
    Two texts count as the same content if their two minwise terms agree.

    Terms and entities are ruled out by their own counts first, where no partner
    could bring them over a threshold.  What always occurs in the same texts is
    then counted once, so a long list of people in several versions is no
    product of all its names and addresses.
    """
    texts = tables.stored(docs.where("text is not null").groupBy(F.xxhash64("text").alias("text_id")).agg(F.first("text").alias("text")), "distinct_texts")
    total = texts.count()

    spans = texts.select("text_id", F.explode(entities(F.col("text"))).alias("span"))
    held = tables.stored(spans.select("text_id", F.concat_ws(":", "span.kind", F.lower("span.value")).alias("entity")).distinct(), "entity_texts")
    possible = F.col("found").between(min_contexts, total / 2**min_bits)
    protected = held.join(_classes(held, "entity").where(possible), "entity")
    protected = tables.stored(protected.select("text_id", F.col("class").alias("entities"), F.col("found").alias("known")).distinct(), "protected_texts")

    least = [F.array_min(F.transform("terms", lambda t, i=i: F.xxhash64(t, F.lit(i)))) for i in range(2)]
    beside = texts.join(protected.select("text_id").distinct(), "text_id", "left_semi").select("text_id", terms_in(F.col("text")).alias("terms"))
    places = tables.stored(beside.select("text_id", F.xxhash64(*least).alias("content"), F.explode("terms").alias("term")), "terms_beside_entities")
    common = tables.stored(_classes(places, "term").where(F.col("found") >= min_contexts), "terms_of_several_texts")
    blocks = bloom.blocks_for(common.count())
    words = texts.select(F.explode(terms_in(F.col("text"))).alias("term"))
    listed = bloom.possible(words, "term", bloom.build(common, "term", blocks), blocks).where("_possible")
    frequency = listed.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    telling = tables.stored(common.join(frequency, "term").where(F.col("found") >= min_share * F.col("df")).withColumn("terms", F.xxhash64("class", "df")), "telling_terms")

    met = places.join(telling, "term").select("text_id", "content", "terms", "df").distinct().join(protected, "text_id")
    alike = met.where(F.col("known") >= min_share * F.col("df")).groupBy("terms", "entities", "df", "known", "content").agg(F.count(F.lit(1)).alias("texts"))
    pairs = alike.groupBy("terms", "entities", "df", "known").agg(F.sum("texts").alias("together"), F.max("texts").alias("most"), F.count(F.lit(1)).alias("contexts"))
    return (
        pairs.where((F.col("contexts") >= min_contexts) & (2 * F.col("most") <= F.col("together")))
        .withColumn("share", F.col("together") / F.col("df")).withColumn("bits", F.log2(F.col("share") * total / F.col("known")))
        .where((F.col("share") >= min_share) & (F.col("bits") >= min_bits))
        .groupBy("terms").agg(F.max("share").alias("share"), F.max("bits").alias("bits"))
        .join(telling.select("terms", "term"), "terms").select("term", "share", "bits")
    )


def find(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: entities by kind and place, then revealing terms outside them.

    A null text has no span, a null doc_id is searched for entities only, and
    repeated rows are each searched.
    """
    terms = tables.stored(revealing_terms(docs, **thresholds), "revealing_terms").select("term")
    words = docs.select("doc_id", F.explode(terms_in(F.col("text"))).alias("term"))
    blocks = bloom.blocks_for(terms.count())
    hits = bloom.possible(words, "term", bloom.build(terms, "term", blocks), blocks).where("_possible").join(terms, "term")
    by_doc = tables.stored(hits.groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("_terms")), "documents_with_revealing_terms")
    whole = F.coalesce("text", F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "_terms", F.lit(r")(?!\p{L})"))
    outside = F.filter(_matches(whole, TERM, pattern, F.col("_terms").isNotNull()),
                       lambda t: ~F.exists("_entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    return (
        docs.drop("spans").withColumn("_entities", entities(F.col("text"))).join(by_doc, "doc_id", "left")
        .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("_entities")).otherwise(F.concat("_entities", outside)))
        .drop("_entities", "_terms")
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(found: DataFrame) -> DataFrame:
    """The output of :func:`find` with entities in ``text`` generalised to their
    kind, such as ``<email>``, and revealing terms removed.  Where spans
    overlap, the union is replaced once, by the kind of its first span."""
    def add(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        between = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when(~fresh | (s["kind"] == TERM), "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.array_append(done["parts"], F.concat(between, label)).alias("parts"))

    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    return found.withColumn("text", F.when(F.size("spans") > 0, F.aggregate(ordered, begin, add, rest)).otherwise(F.col("text"))).drop("spans")
