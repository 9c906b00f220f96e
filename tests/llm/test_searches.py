"""Vector search, periodic runs and ranked search against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from httplog.llm import periodic_runs, queries, ranked_search, vector_search, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_neighbours(vectors, asked, k):
    """(query, rank, id, score) by comparing everything."""
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for q in asked:
        order = sorted((-product(vectors[q], v), i) for i, v in vectors.items() if i != q)
        yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(order[:k]))


@pytest.mark.parametrize("size, k", [(3, 5), (400, 5), (400, 1)])
def test_vector_search_equals_full_comparison(spark, monkeypatch, size, k):
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    draw = random.Random(size)
    # Few distinct components and two repeated vectors give many ties; lengths differ.
    vectors = {i: [draw.randint(-3, 3) for _ in range(draw.choice([70, 130]))] for i in range(size)}
    vectors |= {size + i: vectors[i % 2] for i in range(40)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    asked = [i for i in vectors if i % 7 == 0]
    found = vector_search.search(rows, rows.where("vec_id % 7 = 0"), k)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_neighbours(vectors, asked, k))


def test_vectors_that_take_no_part(spark):
    rows = [(1, [0.5, -0.001], "x"), (2, None, "x"), (3, [1.0, None], None), (4, [float("nan"), 0.0], None), (5, [float("inf"), 0.0], None),
            (None, [1.0, 1.0], None), (6, [], None), (1, [0.5, -0.001], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = vector_search.whole(table, 256)
    assert {r["vec_id"]: r["vector"] for r in whole.collect()} == {1: [128, -1], 6: []} and whole.count() == 2
    assert [tuple(r) for r in vector_search.search(whole, whole, 5).orderBy("query_id").collect()] == [(1, 1, 6, 0), (6, 1, 1, 0)]
    assert vector_search.search(whole.limit(0), whole.limit(0), 5).count() == 0


def plain_runs(held):
    """Runs by comparing the words with themselves, shifted by every period."""
    found = {}
    for q in range(1, len(held) // 4 + 1):
        i = 0
        while i < len(held) - q:
            j = i
            while j < len(held) - q and held[j] == held[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_shifted_comparison():
    draw = random.Random(5)
    for _ in range(100):
        texts = [""]
        for _ in range(20):
            letters, held = "aAbcde"[: draw.choice([1, 2, 3, 6])], []
            while len(held) < draw.choice([5, 30, 150]):
                held += [draw.choice(letters) for _ in range(draw.randint(1, 9))] * draw.randint(1, 7)
            texts.append(" ".join(held))
        data, bounds = words.buffers(pa.array(texts))
        starts, first = words.cut(data, bounds)
        found = periodic_runs.runs_of(words.hashes(data, starts, lower=False), first)
        assert all(found.get(i, []) == plain_runs(t.split()) for i, t in enumerate(texts))


def test_runs_of_odd_documents(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in periodic_runs.find(odd_docs).collect()}
    assert len(rows) == len({r["doc_id"] for r in odd_docs.collect()}) and periodic_runs.find(odd_docs).count() == odd_docs.count()
    assert [tuple(r) for r in rows[7]["runs"]] == [(0, 6000, 2)] and rows[7]["collapsed"] == "a b"
    assert rows[0]["collapsed"] == rows[2]["collapsed"] == "" and rows[8]["collapsed"] == "line line line of text"
    report = {r["doc_id"]: r for r in queries.report_runs(odd_docs).collect()}
    assert tuple(report[7])[1:6] == (1, 0, 6000, 2, 3000_000) and tuple(report[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.find(no_docs).count() == 0


def plain_ranking(docs, items, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(i, Counter(split(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    for item_id, text in items.items():
        found = []
        for (i, c), size in zip(counts, sizes, strict=True):
            score = 0
            for term in set(split(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in x for _, x in counts) + 1)))
                score += weight * ((10**9 * c[term]) // (1000 * c[term] + 8 * (10 + 90 * size * n // total)))
            if score > 0:
                found.append((-score, i))
        yield from ((item_id, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k]))


@pytest.mark.parametrize("terms", [1 << 20, 40])
def test_ranked_search_equals_full_scoring(spark, odd_docs, monkeypatch, terms):
    monkeypatch.setattr(ranked_search, "TERMS", terms)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    draw = random.Random(3)
    # Frequencies fall steeply, so that reading stops early; repeated texts tie.
    texts = [" ".join(f"W{int(draw.paretovariate(0.6))}" for _ in range(draw.randint(0, 40))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts + texts[:100])] + [(1000 + i, t) for i, t in ((r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] is not None)]
    items = {1: "w1 w2 w3 w50", 2: "w7,w9;w7", 3: None, 4: "fox Straße 日本語 unseen", 5: "", 6: " ".join(f"w{i}" for i in range(60))}
    table = spark.createDataFrame([*docs, (None, "w1 w2")], "doc_id long, text string")
    asked = spark.createDataFrame([*items.items(), (1, "w2")], "item_id long, text string")
    found = ranked_search.search(table, asked, 10).collect()
    assert sorted(tuple(r) for r in found) == sorted(plain_ranking(docs, items, 10))
    assert ranked_search.search(table.limit(0), asked).count() == ranked_search.search(table, asked.limit(0)).count() == 0
