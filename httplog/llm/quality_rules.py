"""Quality rules: text statistics and a decision list learned from labels.

Sequential covering learns the list: each rule grows as a conjunction of
thresholds that best separates labelled low-quality documents, is pruned on a
held-out part, and the documents it covers are set aside before the next one.
The list is an ordered chain of Spark conditional expressions, so it can be
read, stored and applied without Python.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.llm.columns import let

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5


def _repeated(windows: Column) -> Column:
    """Words covered by windows that occur twice or more.  Sorted by hash, equal
    windows are neighbours; sorted by place, each adds what the next one doesn't cover."""
    def places(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])), lambda x: x["i"])))

    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(places(windows), covered))


def count_words(text: Column) -> Column:
    """Number of words (``n``), and of those that lie in five-word windows found
    twice or more in the text (``repeated``), in one pass."""
    def windows(words: Column) -> Column:
        last = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
        return F.transform(F.slice(words, F.lit(1), last), lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    bare = F.btrim(text, F.lit(WHITE))
    counted = let(F.split(bare, SPACE + "+"), lambda words: F.struct(
        F.size(words).alias("n"), let(windows(words), _repeated).alias("repeated")))
    return F.when(bare != "", counted)


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words, and for the
    learned rules n_shouts (``!!``) and n_capitals (A-Z).  Existing columns
    with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.length(whole)
    without = lambda chars: F.length(F.translate(whole, chars, ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    return docs.withColumn("_words", count_words(whole)).withColumns({
        "n_words": F.coalesce("_words.n", F.lit(0)).cast("long"),
        "word_chars": without(WHITE).cast("long"),
        "n_symbols": (size - without(SYMBOLS)).cast("long"),
        "n_dup_lines": F.when(F.contains(whole, F.lit("\n")), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0).cast("long"),
        "n_repeat_words": F.coalesce("_words.repeated", F.lit(0)).cast("long"),
        "n_shouts": ((size - F.length(F.replace(whole, F.lit("!!"), F.lit("")))) / 2).cast("long"),
        "n_capitals": (size - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long"),
    }).drop("_words")


def ratios() -> dict[str, Column]:
    """What the rules test: size, and shares that don't depend on it."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "shouts_per_word": F.col("n_shouts") / words,
        "capital_share": F.col("n_capitals") / chars,
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def _gain(bad: int, good: int, bad0: int, good0: int) -> float:
    """Information gained about low quality by narrowing (bad0, good0) to (bad, good)."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0)))


def _counts(rows: DataFrame, tests: dict[object, Column]) -> dict[object, tuple[int, int]]:
    """(bad, good) labelled rows that pass each test, in one aggregate."""
    if not tests:
        return {}
    sums = [F.count_if(test & (F.col("quality") == q)).alias(f"c{i}_{q}") for i, test in enumerate(tests.values()) for q in (0, 1)]
    row = rows.agg(*sums).first()
    return {key: (row[f"c{i}_0"], row[f"c{i}_1"]) for i, key in enumerate(tests)}


def learn(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9,
          min_support: int = 5, cuts: int = 16) -> list[Rule]:
    """Rules that mark low quality, in order of application.

    ``labelled`` has the columns of :func:`ratios`, ``quality`` (0 or 1; null
    rows are left out) and ``fold`` (0 to 2).  Rules grow on folds 0 and 1 and
    are pruned on fold 2.  Candidate thresholds are quantiles over all rows.
    A rule is kept if at least ``min_precision`` of what it covers in all folds
    is low quality, so clean documents stay.  No usable label gives no rule.
    """
    features = list(ratios())
    rows = labelled.where(F.col("quality").isin(0, 1))
    grid = rows.agg(*(F.percentile_approx(f, [i / cuts for i in range(cuts + 1)], 10_000).alias(f) for f in features)).first()
    candidates = [Condition(f, above, t) for f in features for t in sorted(set(grid[f] or ())) for above in (True, False)]
    grow, prune = F.col("fold") < 2, F.col("fold") == 2
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        rule: Rule = ()
        bad0, good0 = _counts(rows.where(left & grow), {0: F.lit(True)})[0]
        while bad0 and good0 and len(rule) < max_conditions:
            found = _counts(rows.where(left & grow & _all(rule)), {c: c.column() for c in candidates})
            best = max(found, key=lambda c: _gain(*found[c], bad0, good0))
            if found[best][0] < min_support or _gain(*found[best], bad0, good0) <= 0:
                break
            rule, (bad0, good0) = (*rule, best), found[best]
        if not rule:
            break
        prefixes = {n: _all(rule[:n]) for n in range(1, len(rule) + 1)}
        held = _counts(rows.where(left & prune), prefixes)
        everywhere = _counts(rows.where(left), prefixes)
        worth = lambda n: (held[n][0] - held[n][1]) / max(sum(held[n]), 1)
        keep = max(prefixes, key=lambda n: (worth(n), -n))
        bad, good = everywhere[keep]
        if bad < min_support or bad < min_precision * (bad + good):
            break
        rules.append(rule[:keep])
        left = left & ~_all(rule[:keep])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that marks the row as low quality, else null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), F.lit(i)).otherwise(out)
    return out


def judge(stats: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``stats`` (the output of :func:`statistics`, with ``doc_id``) with
    ``base_failed``, ``rule`` and ``kept``.

    The fixed rule fails texts under ten words or with over a fifth of their
    words in repeated windows; the learned list judges the rest.  Labels with
    a null id or quality teach nothing; without labels every other text stays.
    """
    shares = ratios()
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    counts = stats.select("doc_id", *(c.alias(n) for n, c in shares.items()))
    labelled = counts.join(known, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(3))).drop("doc_id").persist()
    try:
        rules = learn(labelled, **options)
    finally:
        labelled.unpersist()
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    names = {n: f"_{n}" for n in shares}
    renamed = [tuple(Condition(names[c.feature], c.above, c.threshold) for c in rule) for rule in rules]
    return (
        stats.withColumns({names[n]: c for n, c in shares.items()})
        .withColumns({"base_failed": base_failed, "rule": verdict(renamed)})
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
        .drop(*names.values())
    )
