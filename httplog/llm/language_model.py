"""Language-model scores by deleted interpolation.

The probability of a word mixes three estimates: its share after the word
before it, its share in the corpus, and an even share for every known word.
How much each counts depends on how often the word before was seen; for each
such bucket of context frequency, expectation-maximisation fits the mixture to
counts from which the predicted occurrence itself was taken out.

The model grows with the corpus, so nothing is broadcast.  Texts are packed
into batches; each batch asks for the counts of its distinct words and pairs
once, every range of keys is counted in one place, and the answers return to
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from httplog.llm import tables, words

BATCH_BYTES = 8 << 20
# What ends every text, and what stands before its first word.
END, START = words.mix(np.array([1, 2], np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
BUCKETS = 32
# Estimates are told apart by quarters of a power of two when the mixture is fitted.
FINE = 4
PACKED = "batch long, doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, vocabulary binary, tokens binary"


def _press(x: np.ndarray) -> bytes:
    """Integers with their bytes regrouped by significance, compressed."""
    return zstandard.compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), 3)


def _open(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in a vocabulary of their batch, commonest first."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for b in words.slices(batches, "text", BATCH_BYTES):
        hashes, sizes = [], []
        for _, h, first in words.hashed(b.column("text")):
            hashes.append(np.insert(h, first[1:], END))
            sizes.append(np.diff(first) + 1)
        known, at, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        yield pa.RecordBatch.from_pydict({
            "batch": pa.array([number], pa.int64()), "doc_ids": pa.array([b.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "held_out": pa.array([b.column("held_out").to_pylist()], pa.list_(pa.bool_())), "n_tokens": pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
            "vocabulary": pa.array([known[order].tobytes()], pa.binary()), "tokens": pa.array([_press(place[at])], pa.binary()),
        })
        number += 1


class Batch(NamedTuple):
    """A packed batch with its distinct words and pairs in ascending order of their keys."""

    row: dict
    begins: np.ndarray
    training: np.ndarray
    keys: tuple[np.ndarray, np.ndarray]
    at: tuple[np.ndarray, np.ndarray]
    before: np.ndarray


def _unpack(row: dict) -> Batch:
    sizes = np.array(row["n_tokens"], np.int64)
    begins = np.cumsum(sizes) - sizes
    own = np.frombuffer(row["vocabulary"], np.uint64)[_open(row["tokens"], np.uint32)]
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[begins] = START
    one, at_one = np.unique(own, return_inverse=True)
    two, at_two = np.unique(words.mix(before * _STEP + own), return_inverse=True)
    # The last word's place serves as that of the word before; a text's first word follows START, of which there is one for each END.
    context = np.empty_like(at_one)
    context[1:] = at_one[:-1]
    context[begins] = np.searchsorted(one, END)
    training = np.repeat(~np.array(row["held_out"], bool), sizes)
    return Batch(row, begins, training, (one, two), (at_one, at_two), context)


def _asked(parts: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _unpack(row)
                for order, (keys, at) in enumerate(zip(b.keys, b.at, strict=True), 1):
                    count = np.bincount(at[b.training], minlength=len(keys)).astype(np.uint32)
                    bounds = _ranges(keys, parts)
                    yield pa.RecordBatch.from_pydict({
                        "order": pa.array([order] * parts, pa.int32()), "part": pa.array(range(parts), pa.int32()), "batch": pa.array([row["batch"]] * parts, pa.int64()),
                        "keys": pa.array([_short(keys[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                        "counts": pa.array([_press(count[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    })

    return asked


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of the key space begins among sorted keys."""
    bounds = (np.arange(parts + 1, dtype=np.int64) << 32) // parts
    return np.searchsorted(keys >> np.uint64(32), bounds.astype(np.uint64))


def _short(keys: np.ndarray) -> bytes:
    """Keys as seven bytes each: 2**56 values tell billions of words and pairs apart within a range."""
    return keys.view(np.uint8).reshape(-1, 8)[:, 1:].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, 1:] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return out.view(np.uint64).ravel()


def _answered(group: pa.Table) -> pa.Table:
    """Corpus counts of all keys of one range, for every batch that asked."""
    keys = [_long(k) for k in group.column("keys").to_pylist()]
    counts = [_open(c, np.uint32) for c in group.column("counts").to_pylist()]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate(counts))
    sizes = np.cumsum([len(k) for k in keys])
    found = [_press(total[x].astype(np.uint64)) for x in np.split(at, sizes[:-1])]
    rest = [0] * (len(keys) - 1)
    return pa.table({"order": group.column("order"), "part": group.column("part"), "batch": group.column("batch"), "found": pa.array(found, pa.binary()),
                     "n_distinct": pa.array([int((total > 0).sum()), *rest], pa.int64()), "n_tokens": pa.array([int(total.sum()), *rest], pa.int64())})


def _counts(b: Batch, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corpus counts of each token, of its pair with the word before, and of that word."""
    ordered = sorted(answers, key=lambda a: (a["order"], a["part"]))
    one, two = (np.concatenate([_open(a["found"], np.uint64) for a in ordered if a["order"] == order]).astype(np.float64) for order in (1, 2))
    return one[b.at[0]], two[b.at[1]], one[b.before]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _level(x: np.ndarray) -> np.ndarray:
    """Fineness of an estimate for fitting; -999 for none."""
    with np.errstate(divide="ignore"):
        return np.where(x > 0, np.round(FINE * np.log2(x)), -999).astype(np.int64)


def _deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each combination of estimates occurs in training texts, the predicted occurrence left out."""
    for batch in batches:
        for row in batch.to_pylist():
            b = _unpack(row)
            own, pair, context = (np.maximum(x[b.training] - 1, 0) for x in _counts(b, row["answers"]))
            cells, count = np.unique(np.stack([_bucket(context), _level(pair / np.maximum(context, 1)), _level(own)]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*cells, count)], ["bucket", "pair", "own", "n"])


def fit_mixture(cells: np.ndarray, n_tokens: int, n_distinct: int, rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and even share for each bucket of context frequency.

    ``cells`` holds rows of (bucket, level of the pair's share, level of the
    word's count, occurrences).  A bucket without any keeps equal weights.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket in np.unique(cells[:, 0]).astype(int) if len(cells) else ():
        _, pair, own, n = cells[cells[:, 0] == bucket].T
        value = lambda level: np.where(level == -999, 0, 2.0 ** (level / FINE))
        shares = np.stack([value(pair), value(own) / max(n_tokens, 1), np.full(len(n), 1 / (n_distinct + 1))], 1)
        for _ in range(rounds):
            parts = shares * weights[bucket]
            weights[bucket] = (n[:, None] * parts / parts.sum(1, keepdims=True)).sum(0) / n.sum()
    return weights


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (doc_id, text, held_out).

    The model learns from the rows where ``held_out`` is false or null.  Each
    row has ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words, one added to
    every count) and ``score`` (the mixture).  A null text is empty: its one
    token is the end.  Without training texts all words share one probability.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = tables.stored(rows.mapInArrow(_pack, PACKED), "packed_texts")
    asked = packed.mapInArrow(_asked(parts), "order int, part int, batch long, keys binary, counts binary")
    answers = tables.stored(asked.groupBy("order", "part").applyInArrow(
        _answered, "order int, part int, batch long, found binary, n_distinct long, n_tokens long"), "ngram_counts")
    size = answers.where("order = 1").agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    n_tokens, n_distinct = size[0] or 0, size[1] or 0
    joined = packed.join(answers.groupBy("batch").agg(F.collect_list(F.struct("order", "part", "found")).alias("answers")), "batch")
    cells = joined.mapInArrow(_deleted, "bucket long, pair long, own long, n long").groupBy("bucket", "pair", "own").agg(F.sum("n").alias("n"))
    # At most one row for each bucket and pair of levels, whatever the corpus.
    weights = fit_mixture(np.array([tuple(r) for r in cells.collect()], np.float64), n_tokens, n_distinct)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _unpack(row)
                own, pair, context = _counts(b, row["answers"])
                mixed = weights[_bucket(context)]
                share = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * own / max(n_tokens, 1) + mixed[:, 2] / (n_distinct + 1)
                total = lambda x: np.add.reduceat(x, b.begins)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": pa.array(row["n_tokens"], pa.int64()),
                    "n_known": pa.array(total((own > 0).astype(np.int64))), "train_tokens": pa.array([n_tokens] * len(b.begins), pa.int64()),
                    "base_score": pa.array(total(np.log10((own + 1) / (n_tokens + n_distinct + 1)))), "score": pa.array(total(np.log10(share))),
                })

    return joined.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
