"""Mixing sources to target weights.

Iterative proportional fitting rakes the tokens wanted of all (source,
language, topic) cells until their sums meet the target share of every source,
every language and every topic.  A token budget sets the size of the sample.
Cells that hold less than is wanted of them are taken whole, and the others
make up for it.  Documents are sampled with their cell's probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.llm import tables

# Topics by telling words, first match first; everything else is "prose".
TOPICS = {
    "licence": "(?i)licen[sc]e|all rights reserved|copyright",
    "contact": "@[A-Za-z0-9-]+[.]|[+][0-9]",
    "table": "[|]",
    "code": "[{};=]",
}
OTHER = "prose"
# Values of a dimension that are weighed on their own, largest first; smaller ones are weighed together.
# With three dimensions of a few large values each, this bounds the cells that the raking holds.
MOST_VALUES = 200
WORD_GAP, WHITE = r"[\x20\x09-\x0D]+", " \t\n\x0b\x0c\r"


def topic_of(text: Column) -> Column:
    """The first topic of :data:`TOPICS` whose pattern occurs; ``prose`` for all others, null texts included."""
    out = F.lit(OTHER)
    for topic, pattern in reversed(TOPICS.items()):
        out = F.when(text.rlike(pattern), topic).otherwise(out)
    return out


def rake(present: np.ndarray, sides: list[np.ndarray], targets: list[np.ndarray], budget: float, max_sweeps: int = 1000, tolerance: float = 1e-6) -> np.ndarray:
    """Tokens wanted of each cell, ``budget`` in all, of the ``present`` ones.

    ``sides`` numbers the cells' values in each dimension, and ``targets`` are
    the weights of these values.  Where a value can't supply its target, the
    other values share the rest in their proportions.  If targets contradict
    each other, the last dimension's hold.
    """
    sums = [lambda x, side=side: np.bincount(side, x) for side in sides]
    wanted, held = present * (budget / max(present.sum(), 1)), np.zeros(len(present), bool)
    while not held.all():
        for _ in range(max_sweeps):
            before = wanted
            for side, total, target in zip(sides, sums, targets, strict=True):
                fixed, free = total(wanted * held), total(wanted * ~held)
                target = target * (free > 0)
                target = target * ((budget - fixed[free == 0].sum()) / max(target.sum(), 1e-300))
                factor = np.maximum(target - fixed, 0) / np.where(free > 0, free, 1)
                wanted = np.where(held, wanted, wanted * factor[side])
            if np.allclose(wanted, before, rtol=tolerance, atol=0):
                break
        full = ~held & (wanted >= present)
        if not full.any():
            break
        wanted, held = np.where(full, present, wanted), held | full
    return wanted


def _weights(target: float | dict[str | None, float], values: list[str], tokens: np.ndarray) -> np.ndarray:
    """Target weights of a dimension's values, from a power or from stated weights."""
    if not isinstance(target, dict):
        return tokens**target
    stated = {_NULL if value is None else f"={value}": weight for value, weight in target.items()}
    named = np.array([value in stated for value in values], bool)
    rest = max(1 - sum(stated.values()), 0) * tokens / max(tokens[~named].sum(), 1)
    return np.where(named, [stated.get(value, 0.0) for value in values], rest)


_NULL, _REST = "null", "rest"


def mix(docs: DataFrame, targets: dict[str, float | dict[str | None, float]], seed: int = 0, share: float | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) with ``topic``, ``n_tokens``,
    ``weight`` (the cell's share of the sample), ``probability`` and ``sampled``.

    ``targets`` names the dimensions.  A number says how strongly large values
    yield to small ones (1: natural shares, 0: equal shares).  A dictionary
    states the weight of values, such as ``{"en": 0.6, "de": 0.3}``; all others
    share what is left of 1 by their tokens.  Values beyond the
    :data:`MOST_VALUES` largest of a dimension that no weight is stated for
    count as one value.

    ``share`` is the part of all tokens to sample; scarce cells are then taken
    whole and may fall short of their targets.  Without it, the sample is the
    largest in which all targets hold, which a single scarce cell can make very
    small.  A document's draw is a hash of its id and ``seed``: repeated rows
    share it.  A null source, language or topic is a value of its own; texts
    without words are never sampled; clashing columns are replaced.
    """
    words = F.when(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.size(F.split(F.btrim("text", F.lit(WHITE)), WORD_GAP))).otherwise(0)
    counted = docs.withColumns({"topic": topic_of(F.col("text")), "n_tokens": words.cast("long")})
    cells = tables.stored(counted.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "mixture_cells")

    def side(name: str) -> Column:
        largest = cells.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).agg(F.sum("tokens").alias("tokens"))
        stated = targets[name] if isinstance(targets[name], dict) else {}
        values = {r["value"] for r in largest.orderBy(F.desc("tokens"), "value").limit(MOST_VALUES).collect()} | {str(v) for v in stated if v is not None}
        value = F.col(name).cast("string")
        return F.when(value.isNull(), _NULL).when(value.isin(sorted(values)), F.concat(F.lit("="), value)).otherwise(_REST)

    sides = {f"_{name}": side(name) for name in targets}
    held = cells.withColumns(sides).groupBy(*sides).agg(F.sum("tokens").alias("tokens")).toArrow()
    present = held["tokens"].to_numpy().astype(float)
    numbered = [np.unique(np.array(held[name].to_pylist(), str), return_inverse=True) for name in sides]
    weights = [_weights(target, list(values), np.bincount(place, present)) for target, (values, place) in zip(targets.values(), numbered, strict=True)]
    budget = present.sum() * (1e-9 if share is None else min(share, 1.0))
    wanted = rake(present, [place for _, place in numbered], weights, budget) if len(present) else present
    rate = wanted / present
    rate = rate / rate.max(initial=0) if share is None and len(present) else rate
    chances = docs.sparkSession.createDataFrame(pa.table({
        **{name: held[name] for name in sides}, "probability": pa.array(np.minimum(rate, 1.0)), "weight": pa.array(wanted / max(wanted.sum(), 1e-300)),
    }))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    chance = F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return (
        counted.drop("weight", "probability", "sampled").withColumns(sides).join(F.broadcast(chances), [*sides], "left").drop(*sides)
        .withColumn("probability", chance).withColumn("sampled", draw < F.col("probability"))
    )
