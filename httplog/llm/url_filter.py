"""URL filter: host rules first, then a block list of canonical URLs.

The list may hold billions of URLs, so pages meet it in two steps: a blocked
Bloom filter (sized by the list up to a bound, broadcast) lets only possible hits through, and an
exact hash join removes the false positives among them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.llm import bloom, tables


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One name for the variants of an address: no scheme, ``www.``, query,
    fragment or closing slash.  Null where there is no host."""
    bare = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))
    return F.when(host != "", bare)


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides (``rule`` names it); without one, a page
    is blocked if its canonical address equals that of any row of ``listed``
    (a column ``url``), else allowed.  A null or unusable address has an empty
    host and is allowed, repeated rows are judged alike, an empty list blocks
    nothing, and columns of ``pages`` with the four names are replaced.
    """
    by_length = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(by_length):
        fits = _fits(r, F.col("host"), F.col("path"))
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    address = F.col(url)
    judged = pages.withColumns({"_url": address}).withColumns({"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))})
    judged = judged.withColumns({"rule": rule, "verdict": verdict, "_key": canonical(F.col("host"), F.col("path"))})

    keys = listed.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("_key")).where("_key is not null").distinct()
    keys = tables.stored(keys, "listed_addresses")
    blocks = bloom.blocks_for(keys.count())
    tested = bloom.possible(judged, "_key", bloom.build(keys, "_key", blocks), blocks)
    open_hit = F.col("_possible") & F.col("verdict").isNull()
    clear = tested.where(~open_hit).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    hits = (
        tested.where(open_hit)
        .join(keys.withColumn("_listed", F.lit(True)), "_key", "left")
        .withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    )
    return clear.unionByName(hits.drop("_listed")).drop("_url", "_key", "_possible")


def spam_addresses(pages: DataFrame) -> DataFrame:
    """Addresses of pages whose title is spam, as a block list: at least three
    words of it, and half of all, end in ``!!`` or carry ``#*$%&`` marks.
    Listing one page blocks every variant of its address."""
    title = F.regexp_extract("html", r"(?is)<title>([^<]*)", 1)
    words = F.size(F.split(F.trim(title), r"\s+"))
    marked = F.regexp_count(title, F.lit(r"(!!|[#*$%&]{3})[.,]?(\s|$)"))
    return pages.where((marked >= 3) & (2 * marked >= words)).select("url")
