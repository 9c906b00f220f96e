"""Near-duplicates, the language model, the classifier and the piece codec."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from httplog.llm import components, language_model, near_dedup, piece_codec, quality_classifier, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_word_hashes_tell_words_apart():
    texts = ["One two ONE", None, "", " x\ty\x0bÉ é ", "one" * 400_000 + " end"]
    names = {}
    for part, hashes, first in words.hashed(pa.array(texts)):
        for i, text in enumerate(texts[part]):
            found = WORD.findall((text or "").translate(LOWER))
            assert first[i + 1] - first[i] == len(found)
            for word, h in zip(found, hashes[first[i] : first[i + 1]].tolist(), strict=True):
                assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def brute_groups(texts, size, percent):
    """Smallest id reachable over similar pairs, all of which are compared."""
    sets = {}
    for i, text in texts.items():
        found = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    least, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and least[b] < least[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("node", [2000, 12])
def test_groups_equal_all_pairs(spark, odd_docs, no_docs, monkeypatch, node):
    """Also where nodes are so small that large groups must branch on."""
    monkeypatch.setattr(near_dedup, "NODE", node)
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(60)]
        for _ in range(rng.choice((1, 2, 5, 30))):
            copy = base[:]
            copy[rng.randrange(60)] = "new" + str(rng.random())
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.groups(docs, 4).collect()}
    assert got == brute_groups(texts, 4, 80)
    assert near_dedup.groups(odd_docs).count() == odd_docs.count() and near_dedup.groups(no_docs).count() == 0


def test_pairs_within_a_family_of_one_template_are_all_found(spark, monkeypatch):
    """All texts share most of a template, few are similar enough to be linked."""
    monkeypatch.setattr(near_dedup, "NODE", 24)
    monkeypatch.setattr(near_dedup, "LEVELS", 3)
    template, texts = [f"t{i}" for i in range(150)], {}
    for i in range(100):
        own = [f"own{i}x{k}" for k in range(25)]
        texts[2 * i] = " ".join(template + own)
        texts[2 * i + 1] = " ".join(template + own[:10] + [f"new{i}x{k}" for k in range(15)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.groups(docs, 4).collect()}
    assert got == brute_groups(texts, 4, 80) and len({c for _, c in got.values()}) == 100


def test_one_of_each_group_stays(odd_docs):
    kept = [r["doc_id"] for r in near_dedup.deduplicate(odd_docs).collect()]
    assert 10 not in kept and {0, 1, 2, 9, None} <= set(kept)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 330)] + [(7, 2), (9, 9)]
    found = {r["a"]: r["b"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 2 for i in (7, *range(300, 330))}


def test_language_model_counts_and_prefers_seen_pairs(spark, odd_docs, no_docs):
    texts = [(i, "the cat sat on the mat " * (i % 3 + 1), i % 5 == 0) for i in range(50)] + [(90, "mat the on sat cat the", True), (91, None, True)]
    rows = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    tokens = lambda t: [*WORD.findall((t or "").translate(LOWER)), None]
    seen = Counter(w for _, t, held in texts if not held for w in tokens(t))
    total = sum(seen.values())
    for i, text, _ in texts:
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens(text))
        assert rows[i]["base_score"] == pytest.approx(want) and rows[i]["n_tokens"] == len(tokens(text)) and rows[i]["train_tokens"] == total
    assert rows[0]["score"] > rows[90]["score"] + 1
    held = odd_docs.selectExpr("doc_id", "text", "cast(null as boolean) held_out")
    assert language_model.score(held).count() == odd_docs.count()
    assert language_model.score(held.limit(0)).count() == 0


def test_classifier_learns_from_one_bad_passage(spark, odd_docs, no_docs):
    rng = random.Random(1)
    plain = lambda n: " ".join(rng.choice(("the", "walk", "river", "some", "Tree", "of")) for _ in range(n))
    rows = [(i, plain(150) + (" BUY!! NOW!! $$$" * 20 if i % 2 else "") + plain(100)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (2, None)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels, steps=500)
    held = quality_classifier.classify(docs, model).where("doc_id >= 200").collect()
    assert np.mean([r["predicted"] == 1 - r["doc_id"] % 2 for r in held]) > 0.95
    scored = quality_classifier.classify(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert quality_classifier.classify(no_docs, quality_classifier.train(no_docs, labels)).count() == 0


def test_pieces_without_dropout_are_those_of_the_library(odd_docs):
    import sentencepiece

    own, library = piece_codec.codec(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [r["text"] for r in odd_docs.collect()] + ["  a  b \n c", "x" * 300 + " " * 70]
    found = own.encode(texts, np.zeros(len(texts), np.int64), 0.0, 0)
    assert [x.tolist() for x in found] == [library.encode(t or "") for t in texts]


def test_dropout_varies_with_the_seed_and_decodes_exactly(odd_docs, no_docs):
    encoded = [piece_codec.encode(odd_docs, MODEL, 0.3, seed) for seed in (1, 1, 2)]
    a, b, c = ([r["piece_ids"] for r in e.orderBy("doc_id", "text").collect()] for e in encoded)
    assert a == b != c
    for r in piece_codec.decode(encoded[0], MODEL).collect():
        assert r["decoded"] == (r["text"] or "")
    assert piece_codec.encode(no_docs, MODEL).count() == 0


def test_each_occurrence_of_a_word_is_cut_anew():
    own = piece_codec.codec(MODEL)
    first, second = own.encode(["international\n" * 400] * 2, np.arange(2), 0.3, 1)
    cuts = {line for line in "".join(f"|{own.text[i].decode()}" for i in first).split("|\n")}
    assert len(cuts) > 20 and first.tolist() != second.tolist()


def test_heap_and_rounds_take_the_same_merges(monkeypatch):
    own, texts = piece_codec.codec(MODEL), ["international understanding " * 3, "a▁b ▁ abababab"]
    by_rounds = own.encode(texts, np.zeros(2, np.int64), 0.2, 4)
    monkeypatch.setattr(piece_codec, "SHORT", 0)
    by_heap = own.encode(texts, np.zeros(2, np.int64), 0.2, 4)
    assert [x.tolist() for x in by_rounds] == [x.tolist() for x in by_heap]


def test_corpus_counts_may_pass_32_bits():
    """Counts of many batches add up beyond four billion."""
    keys = np.array([1 << 60, 1 << 61], np.uint64)
    press, short = language_model._press, language_model._short
    rows = {"order": [1] * 3, "part": [0] * 3, "batch": [0, 1, 2], "keys": [short(keys)] * 3, "counts": [press(np.array([4_000_000_000, 1], np.uint32))] * 3}
    answer = language_model._answered(pa.table(rows))
    assert answer.column("n_tokens").to_pylist() == [12_000_000_003, 0, 0]
    one = {"order": 1, "part": 0, "found": answer.column("found")[0].as_py()}
    at = np.array([0, 1])
    batch = language_model.Batch({}, at, at, (keys, keys), (at, at), at)
    own, pair, before = language_model._counts(batch, [one, one | {"order": 2}])
    assert own.tolist() == pair.tolist() == before.tolist() == [12_000_000_000, 3]
