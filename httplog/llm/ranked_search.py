"""Ranked lexical search with the Best Position Algorithm.

Each part of the corpus keeps an impact list for every term: the documents
that hold it, by descending share of the score.  For one item the lists of its
terms are read from the top, side by side.  A document seen in one list is
looked up in all others, which gives its whole score and marks its places there
as seen.  No unseen document can score more than the sum of the impacts at the
last places up to which each list was seen without a gap.  Reading stops when
that sum is below the k-th best score, so documents of equal score aren't missed.

The lists never leave their part: only the best documents of each part are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.llm import tables, words

# Terms of items that are looked for in one pass over the documents; more items take more passes.
TERMS = 1 << 20
# A part of the corpus has at most about so many documents and list entries.
DOCUMENTS, ENTRIES = 1 << 16, 1 << 22
# Places of each list read in the first round; every round doubles them.
FIRST_DEPTH = 64
# Weight of the document's length in hundredths, and the share of a term's weight that saturates.
LENGTH_SHARE = 90
_ONE = 1_000_000_000

# Bytes that belong to no term become spaces.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[[i for i in range(0x80) if not chr(i).isalnum()]] = 0x20


def terms(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each run of texts: its place, the hashes of all terms (ASCII letters
    in lower case), and the index of each text's first term."""
    for part in words.pieces(texts):
        data, bounds = words.buffers(texts[part])
        data = _TERM[data]
        starts, first = words.cut(data, bounds)
        yield part, words.hashes(data, starts), first


def _asked(items: DataFrame) -> DataFrame:
    """(``item_id``, ``term``), each once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, found, first in terms(b.column("text")):
                ids = b.column("item_id").slice(part.start, part.stop - part.start).take(pa.array(np.repeat(np.arange(len(first) - 1), np.diff(first))))
                yield pa.RecordBatch.from_pydict({"item_id": ids, "term": pa.array(found.view(np.int64))})

    return items.selectExpr("cast(item_id as long) item_id", "text").mapInArrow(split, "item_id long, term long").distinct()


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(``doc_id``, ``n``, ``terms``, ``counts``): all terms of a document, and how often it holds those of a sorted vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "text"):
            for part, found, first in terms(b.column("text")):
                sizes = np.diff(first)
                number = np.searchsorted(vocabulary, found)
                known = vocabulary[np.minimum(number, len(vocabulary) - 1)] == found
                pair = (np.repeat(np.arange(len(sizes)), sizes) * len(vocabulary) + number)[known]
                pair, times = np.unique(pair, return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": b.column("doc_id").slice(part.start, len(sizes)), "n": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((pair % len(vocabulary)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The lists of one part of the corpus: for each entry its term, document and impact."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, size: int):
        by_document = np.lexsort((document, term))
        term, self.documents, self.impacts = term[by_document], document[by_document], impact[by_document]
        self.ranked = np.lexsort((-self.impacts, term))
        self.places = np.empty_like(self.ranked)
        self.places[self.ranked] = np.arange(len(term))
        found, begins = np.unique(term, return_index=True)
        self.bounds = dict(zip(found.tolist(), zip(begins.tolist(), np.append(begins, len(term))[1:].tolist(), strict=True), strict=True))
        self.size = size

    def best(self, asked: list[int], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest score above 0 for the terms asked, ties to the smaller id, and their scores."""
        lists = [self.bounds[t] for t in asked if t in self.bounds]
        score, known = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        seen = [np.zeros(end - begin + 1, bool) for begin, end in lists]
        gaps, depth, read = [0] * len(lists), FIRST_DEPTH, 0
        while lists:
            fresh = np.concatenate([self.documents[self.ranked[begin + read : min(end, begin + depth)]] for begin, end in lists])
            fresh = np.unique(fresh[~known[fresh]])
            known[fresh] = True
            threshold = 0
            for i, (begin, end) in enumerate(lists):
                own = self.documents[begin:end]
                at = np.searchsorted(own, fresh)
                at = at[own[np.minimum(at, len(own) - 1)] == fresh]
                score[own[at]] += self.impacts[begin + at]
                seen[i][self.places[begin + at] - begin] = True
                gaps[i] += int(np.argmin(seen[i][gaps[i] :]))
                # Up to the first gap all is seen; a list seen to its end adds nothing more.
                if gaps[i] < end - begin:
                    threshold += int(self.impacts[self.ranked[begin + max(gaps[i] - 1, 0)]])
            reached = score[known]
            if not threshold or len(reached) >= k and np.partition(reached, -k)[-k] > threshold:
                break
            read, depth = depth, 2 * depth
        found = np.flatnonzero(score)
        found = found[np.lexsort((ids[found], -score[found]))[:k]]
        return found, score[found]


def _ranked(items: list[tuple[int | None, list[int]]], weights: np.ndarray, documents: int, total: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, entries = [], 0, 0

        def searched() -> Iterator[pa.RecordBatch]:
            part = pa.Table.from_batches(held).combine_chunks()
            ids, n = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
            lists = part.column("terms").combine_chunks()
            term, times = lists.flatten().to_numpy().astype(np.int64), part.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            spread = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // total
            impact = weights[term] * (_ONE * times // (1000 * times + 8 * spread[document]))
            index = ImpactLists(term, document, impact, len(ids))
            for item_id, asked in items:
                found, score = index.best(asked, ids, k)
                if len(found):
                    yield pa.RecordBatch.from_pydict({"item_id": pa.array([item_id] * len(found), pa.int64()), "doc_id": pa.array(ids[found]), "score": pa.array(score)})

        for b in batches:
            held.append(b)
            rows, entries = rows + len(b), entries + len(b.column("terms").flatten())
            if rows >= DOCUMENTS or entries >= ENTRIES:
                yield from searched()
                held, rows, entries = [], 0, 0
        if rows:
            yield from searched()

    return rank


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each item best, of all ``docs`` (doc_id, text): (``item_id``, ``rank`` from 1, ``doc_id``, ``score``).

    ``items`` is (item_id, text).  A term is a run of ASCII letters and digits and of
    other characters beyond ASCII.  Rare terms weigh more; repeating a term adds
    less and less, and long documents need more of it.  Each term of an item
    counts once.  Equal scores go by ascending doc_id; only scores above 0
    count.  Null texts have no terms.  Rows that share an item_id are one item
    with the terms of all; rows with a null doc_id are left out, repeated ones
    rank each.
    """
    spark = docs.sparkSession
    asked = tables.stored(_asked(items), "search_terms")
    passes = -(-asked.count() // TERMS) or 1
    results = []
    for i in range(passes):
        table = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        names = table.column("term").to_numpy().view(np.uint64)
        vocabulary = np.unique(names) if len(names) else np.zeros(1, np.uint64)
        wanted: dict[int | None, list[int]] = {}
        for item_id, term in zip(table.column("item_id").to_pylist(), np.searchsorted(vocabulary, names).tolist(), strict=True):
            wanted.setdefault(item_id, []).append(term)
        counted = tables.stored(_counted(docs.where("doc_id is not null"), vocabulary), "search_lists")
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row for each term of the vocabulary at most.
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, n in zip(held.column("term").to_pylist(), held.column("count").to_pylist(), strict=True):
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        results.append(tables.written(counted.mapInArrow(_ranked([*wanted.items()], weights, documents, max(total, 1), k), "item_id long, doc_id long, score long"), "search_results"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = spark.read.schema("item_id long, doc_id long, score long").parquet(*results)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
