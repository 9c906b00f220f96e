"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages of which perhaps one gives it away.  Every
passage is encoded from the shapes of its words; gated attention learns from
document labels alone how much each passage counts, and the weighted mean of
the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from httplog.llm import words

PASSAGE_WORDS = 64
# Kinds of bytes counted in each word: A-Z, 0-9, other ASCII marks, and |#*$%&! alone.
_CLASSES = np.zeros((4, 256), np.uint8)
_CLASSES[0, 0x41:0x5B] = 1
_CLASSES[1, 0x30:0x3A] = 1
_CLASSES[2, [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 1
_CLASSES[3, [ord(c) for c in "|#*$%&!"]] = 1
SHAPES = 2 * 3 * 2 * 3 * 3 * 4
HIDDEN, GATE = 24, 12


def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages of successive texts: shares of word shapes (one row each), and
    the index of each text's first passage (one more at the end)."""
    for part in words.pieces(texts):
        data, bounds = words.buffers(texts[part])
        starts, first = words.cut(data, bounds)
        counts = np.diff(first)
        passages = -(-counts // PASSAGE_WORDS)
        begins = np.concatenate([[0], np.cumsum(passages)])
        shares = np.zeros((int(begins[-1]), SHAPES), np.float32)
        if len(starts):
            ends = np.append(starts[1:], len(data))
            capitals, digits, marks, signs = (np.add.reduceat(c[data], starts, dtype=np.int32) for c in _CLASSES)
            size = np.digitize(ends - starts, (4, 8, 16))
            own = words.hashes(data, starts)
            text = np.repeat(np.arange(len(counts)), counts)
            again = np.zeros(len(own), bool)
            again[1:] = (own[1:] == own[:-1]) & (text[1:] == text[:-1])
            shape = np.ravel_multi_index((again, np.minimum(capitals, 2), digits > 0, np.minimum(marks, 2), np.minimum(signs, 2), size), (2, 3, 2, 3, 3, 4))
            passage = begins[text] + (np.arange(len(own)) - first[text]) // PASSAGE_WORDS
            np.add.at(shares, (passage, shape), 1)
            shares /= shares.sum(1, keepdims=True)
        yield np.sqrt(shares), begins


class Model(NamedTuple):
    encoder: np.ndarray
    bias: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    offset: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: Model, x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of bags without an empty one among them, and what training needs again."""
    hidden = np.tanh(x @ m.encoder + m.bias)
    left, right = np.tanh(hidden @ m.tanh), _sigmoid(hidden @ m.gate)
    raw = (left * right) @ m.attention
    bag = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    weight = np.exp(raw - np.maximum.reduceat(raw, begins[:-1])[bag])
    weight /= np.add.reduceat(weight, begins[:-1])[bag]
    pooled = np.add.reduceat(hidden * weight[:, None], begins[:-1])
    return _sigmoid(pooled @ m.head + m.offset[0]), hidden, left, right, weight, pooled, bag


def _gradients(m: Model, x: np.ndarray, begins: np.ndarray, label: np.ndarray) -> Model:
    """Gradients of the mean log loss."""
    score, hidden, left, right, weight, pooled, bag = _forward(m, x, begins)
    error = (score - label) / len(label)
    by_pool = error[:, None] * m.head
    by_raw = weight * ((hidden - pooled[bag]) * by_pool[bag]).sum(1)
    by_left = by_raw[:, None] * m.attention * right * (1 - left**2)
    by_right = by_raw[:, None] * m.attention * left * right * (1 - right)
    by_hidden = (weight[:, None] * by_pool[bag] + by_left @ m.tanh.T + by_right @ m.gate.T) * (1 - hidden**2)
    return Model(x.T @ by_hidden, by_hidden.sum(0), hidden.T @ by_left, hidden.T @ by_right, (left * right).T @ by_raw, pooled.T @ error, np.array([error.sum()]))


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 3000, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Model:
    """Fit by Adam on non-empty bags of encoded passages."""
    rng = np.random.default_rng(seed)
    drawn = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    model = Model(drawn(SHAPES, HIDDEN) * 3, np.zeros(HIDDEN, np.float32), drawn(HIDDEN, GATE), drawn(HIDDEN, GATE), drawn(GATE), drawn(HIDDEN), np.zeros(1, np.float32))
    mean, square = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    for step in range(1, steps + 1 if len(bags) else 0):
        chosen = rng.integers(0, len(bags), batch)
        begins = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
        found = _gradients(model, np.concatenate([bags[i] for i in chosen]), begins, labels[chosen])
        pace = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for i, g in enumerate(found):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
        model = Model(*((p - pace * a / (np.sqrt(b) + 1e-8)).astype(np.float32) for p, a, b in zip(model, mean, square, strict=True)))
    return model


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of high quality for each text; 0 for one without words."""
    out = []
    for x, begins in encode(texts):
        filled = np.diff(begins) > 0
        scores = np.zeros(len(filled))
        if filled.any():
            scores[filled] = _forward(model, x, np.append(begins[:-1][filled], begins[-1]))[0]
        out.append(scores)
    return np.concatenate(out) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 8000, **options) -> Model:
    """A model from ``docs`` (doc_id, text) with a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_docs`` labelled documents teach it, the first by hash of their
    ids: a bounded sample that a single task holds.  Rows with a null id or
    label are left out; with none left, every text scores near one half.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("int").alias("_label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [x[i:j].astype(np.float16).tobytes() for x, begins in encode(b.column("text")) for i, j in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id").cast(pa.string()), "label": b.column("_label"), "bag": pa.array(rows, pa.binary())})

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["label"], r["bag"]) for b in batches for r in b.to_pylist() if r["bag"])
        bags = [np.frombuffer(bag, np.float16).reshape(-1, SHAPES).astype(np.float32) for _, _, bag in rows]
        model = fit(bags, np.array([label for _, label, _ in rows], np.float32), **options)
        yield pa.RecordBatch.from_pydict({"part": pa.array([p.astype(np.float32).tobytes() for p in model], pa.binary()), "at": pa.array(range(len(model)), pa.int32())})

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    bags = known.mapInArrow(encoded, "doc_id string, label int, bag binary")
    parts = sorted(bags.repartition(1).mapInArrow(fitted, "part binary, at int").collect(), key=lambda r: r["at"])
    shapes = Model((SHAPES, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), (1,))
    return Model(*(np.frombuffer(bytes(p["part"]), np.float32).reshape(s) for p, s in zip(parts, shapes, strict=True)))


def classify(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for better texts) and ``predicted``
    (1 from ``threshold`` on).  A null or blank text scores 0; columns with
    these names are replaced."""
    kept = docs.drop("score", "predicted")
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score(model, b.column("text")), pa.float64())], [*b.schema.names, "score"])

    return kept.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
