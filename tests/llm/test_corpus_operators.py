"""Fingerprints, token files, mixing and personal data."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from httplog.llm import fingerprints, mixing, privacy, succession, token_files


@pytest.mark.parametrize("ranges", [1, 4])
def test_edited_text_ends_with_the_next_document(spark, ranges):
    texts = {i * i: f"text number {i} " * (i % 7) for i in range(40)}
    rows = {r["doc_id"]: r for r in fingerprints.compare_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ranges).collect()}
    order = sorted(texts, reverse=True)
    for i, doc_id in enumerate(order):
        own, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
        k = len(own) // 3
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256((own[: len(own) - k] + following[:k]).encode()).hexdigest()
    assert len(rows) == len(texts)


def test_equal_texts_have_equal_fingerprints(odd_docs, no_docs):
    rows = fingerprints.compare_edits(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    same = {r["fingerprint"] for r in rows if r["doc_id"] in (9, 10)}
    assert len(same) == 1 and all(0 <= r["near_next"] <= 1 for r in rows)
    assert fingerprints.compare_edits(no_docs, 3).count() == 0


def test_texts_without_a_lexicon_term_agree_only_if_equal(spark):
    rare = {0: "alpha beta", 1: "gamma delta", 2: "delta gamma gamma", 3: ""}
    docs = spark.createDataFrame([*rare.items(), *((i, f"common words {i % 7}") for i in range(10, 110))], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fingerprints.compare_edits(docs, 2, min_share=0.05).collect()}
    assert rows[1]["near_next"] == 0 and rows[2]["near_next"] == 1 and rows[1]["fingerprint"] and not rows[3]["fingerprint"]


def test_ranges_hold_each_row_once_as_its_own(spark):
    dealt = succession.with_ranges(spark.createDataFrame([(5,), (5,), (None,), (7,), (9,)], "key long"), "key", 3)
    assert sorted(r["key"] or 0 for r in dealt.where("_own").collect()) == [0, 5, 5, 7, 9]


def test_token_files_return_what_the_tokenizer_gives(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    folder = token_files.write(docs, path, end_id=2)
    rows, plain, start = token_files.read_index(spark, folder).orderBy("doc_id").collect(), Tokenizer.from_file(path), 0
    held = {i: x.tolist() for b in spark.read.parquet(folder).collect() for i, x in zip(b["doc_ids"], token_files.documents_in(b.asDict(), *token_files.opener(spark, folder)), strict=True)}
    for row, doc in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc["doc_id"], start, len(ids)) and held[doc["doc_id"]] == ids
        start += len(ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert token_files.read_document(spark.newSession(), folder, 9) == held[9] and token_files.read_document(spark, folder, 77) is None
    assert token_files.read_index(spark, token_files.write(no_docs, path, end_id=2)).count() == 0


def test_wide_ids_are_read_as_written(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_files.write(odd_docs, path, end_id=70_000, vocabulary=1 << 17)
    assert token_files.read_document(spark, folder, 0) == [70_000]


def test_words_are_tokenized_as_in_their_text():
    """Punctuation, capitals, contractions and marks at the ends of words; made up for the test."""
    from tokenizers import Tokenizer

    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(4)
    plain, encode = Tokenizer.from_file(path), token_files.Encoder(path, 2, 2)
    signs = [*"aAbZ019.,;:!?'\"()-_/$%&#*", "'s", "'LL", "é", "É", "e\u0301", "\u0301", "ß", "İ", "ΑΣ", "²", "Ⅷ", "日", "ー", "\u00a0", "\t", "\r\n", "\n", " ", " ", " ", "<s>", "</w>", "\u200b", "😀"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    for text, found in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(found, "<u2").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_accented_words_are_tokenized_together():
    """Words made up for the test: none of letters and closing signs needs a call of its own."""
    from tokenizers import Tokenizer

    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(5)
    plain, encode, alone = Tokenizer.from_file(path), token_files.Encoder(path, 2, 2), []

    class Counted:
        def encode_batch_fast(self, texts, **how):
            alone.extend(t for t in texts if " " not in t)
            return plain.encode_batch_fast(texts, **how)

    encode.tokenizer = Counted()
    letters = [chr(i) for i in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(i).isalpha()]
    ends = ["", ".", "!!", "$$$", "%", "&&&", '")', "#*"]
    text = " ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) + draw.choice(ends) for _ in range(5000))
    assert np.frombuffer(next(encode([text])), "<u2").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert {t.strip(token_files._CLOSING) for t in alone} <= {""}


def test_block_refuses_another_dictionary():
    with pytest.raises(ValueError, match="dictionary"):
        next(token_files.documents_in({"dictionary": "other", "ends": [1], "payload": b"x"}, b"", 2))


def test_raked_weights_meet_all_targets(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 5), f"s{i % 3}", "en" if i % 4 else "de") for i in range(600)], "doc_id long, text string, source string, lang string")
    rows = mixing.mix(docs, {"source": 0.0, "lang": 0.0}).toPandas()
    rows["expected"] = rows.n_tokens * rows.probability
    for name in ("source", "lang"):
        share = rows.groupby(name).expected.sum() / rows.expected.sum()
        assert np.allclose(share, 1 / len(share), atol=0.01)
    assert rows.probability.max() == pytest.approx(1) and 0.5 < rows.sampled.sum() / rows.probability.sum() < 1.5
    odd = mixing.mix(odd_docs, {"source": 0.5, "lang": 0.5, "topic": 1.0})
    assert odd.count() == odd_docs.count() and odd.where("sampled and n_tokens = 0").count() == 0
    assert mixing.mix(no_docs, {"source": 0.5}).count() == 0


def test_one_odd_document_leaves_the_sample_its_size(spark):
    rows = [(i, "word " * 50, f"s{i % 3 // 2}", "en" if i % 4 else "de") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, "a few words", "new", "xx")], "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, {"source": 0.5, "lang": 0.5}, share=0.6).toPandas()
    expected = mixed.n_tokens * mixed.probability
    assert expected.sum() == pytest.approx(0.6 * mixed.n_tokens.sum(), rel=1e-3) and mixed.probability[mixed.doc_id == 900].item() == 1
    sources = expected.groupby(mixed.source).sum()
    assert sources["s0"] / sources["s1"] == pytest.approx(2**0.5, rel=1e-3)
    assert mixing.mix(docs, {"source": 0.5, "lang": 0.5}, share=1.0).where("sampled").count() == 601


def test_stated_weights_are_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_VALUES", 2)
    rows = [(i, "word " * (20 + i % 7), f"s{i % 5}" if i % 11 else None, ["en", "en", "de", "fr"][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, {"source": {"s4": 0.3, None: 0.1}, "lang": {"en": 0.4, "de": 0.35}}, share=0.4).toPandas()
    expected = mixed.n_tokens * mixed.probability
    langs, sources = (expected.groupby(mixed[name].fillna("none")).sum() / expected.sum() for name in ("lang", "source"))
    assert expected.sum() == pytest.approx(0.4 * mixed.n_tokens.sum(), rel=1e-3) and len(mixed) == 2000
    assert langs.to_dict() == pytest.approx({"en": 0.4, "de": 0.35, "fr": 0.25}, rel=1e-3)
    assert sources["s4"] == pytest.approx(0.3, rel=1e-3) and sources["none"] == pytest.approx(0.1, rel=1e-3)
    drawn = mixed[mixed.sampled].groupby("lang").n_tokens.sum()
    assert drawn["en"] / drawn.sum() == pytest.approx(0.4, abs=0.05)


# Invented addresses and numbers.
PERSONAL = ["a@b.c_x@d.e 1.2.3.4.5.6.7.8 256.1.1.1", "pay 4111 1111 1111 1111-1 or 4111-1111-1111-1111", "+1 (017) 555-7713 é 1.1.1.1 a@b", "a." * 3000 + "@b" + ".c" * 3000, "1 " * 3000]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_entities_are_those_of_the_plain_patterns(spark, odd_docs, no_docs):
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in PERSONAL], "text string"))
    for r in docs.select("text", privacy.listed(privacy.entities(F.col("text"))).alias("spans")).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, r["text"] or "") if valid(k, m[0])]
        assert r["spans"] == ",".join(want)
    assert privacy.find(odd_docs).count() == odd_docs.count() and privacy.find(no_docs).count() == 0


def test_terms_that_reveal_an_entity_are_removed_everywhere(spark):
    # An invented person whose name stands beside one address in several contexts.
    told = [(i, f"{w} jane@mail.example wrote Zebulon {w} too") for i, w in enumerate(["red apple", "green pear", "blue plum", "old fig", "new date"])]
    other = [(100 + i, f"wrote too many plain words {i}") for i in range(300)]
    docs = spark.createDataFrame([*told, *other, (900, "only Zebulon knows"), (901, None)], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(privacy.find(docs)).collect()}
    assert clean[0] == "red apple <email> wrote  red apple too" and clean[900] == "only  knows" and clean[901] is None and clean[100] == other[0][1]


def test_copies_of_a_text_hide_no_revealing_term(spark):
    # An invented person; one of the texts about them is copied many times.
    told = [f"{w} jane@mail.example wrote Zebulon {w} too" for w in ["red apple", "green pear", "blue plum", "old fig", "new date"]]
    texts = [*told, *told[:1] * 100, *(f"wrote too many plain words {i}" for i in range(300))]
    terms = privacy.revealing_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["term"]: r["share"] for r in terms} == {"zebulon": 1.0}


def test_revealing_terms_equal_a_full_count(spark):
    # Invented people, some named far from their address, among random words.
    rng = random.Random(5)
    names = ["Zebulon", "Ottilie", "Xu", "Marwin"]
    texts = []
    for i in range(400):
        filler = [f"w{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(60)] + rng.choices(["plain", "often", "said", "today"], k=20)
        rng.shuffle(filler)
        who = rng.randrange(12)
        head = names[who % 4] if who < 4 or who == 4 and i % 3 == 0 else "Someone"
        texts.append(f"{head} {' '.join(filler)} {f'p{who}@mail.example' if who < 6 and i % 7 else ''} {f'p{who}@home.example' if who == 1 else ''}")
    held = [({m[0] for m in re.finditer(PATTERNS["email"], t)}, set(re.findall("[a-z]{2,}", re.sub(PATTERNS["email"], " ", t).lower()))) for t in texts]
    together, df, known = Counter(), Counter(), Counter()
    for addresses, terms in held:
        df.update(terms)
        known.update(addresses)
        together.update((t, a) for t in terms for a in addresses)
    want = {}
    for (t, a), n in together.items():
        share = n / df[t]
        if n >= 3 and share >= 0.5 and math.log2(share * len(texts) / known[a]) >= 3:
            want[t] = max(want.get(t, 0), share)
    found = privacy.revealing_terms(spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string"), min_bits=3.0).collect()
    assert {"zebulon", "xu"} <= want.keys() and {r["term"]: pytest.approx(r["share"]) for r in found} == want


def test_versions_of_one_text_reveal_nothing(spark):
    # An invented notice in many versions, each with another word changed.
    notice = "the town library opens again next monday after long repairs please ask our desk about lost cards and late books write to desk@library.example".split()
    versions = [" ".join([*notice[:i % 20], f"changed{'abcdefghij'[i // 20]}", *notice[i % 20 + 1 :]]) for i in range(200)]
    other = [f"entirely different words {i}" for i in range(8000)]
    docs = spark.createDataFrame(list(enumerate([*versions, *other])), "doc_id long, text string")
    assert privacy.revealing_terms(docs).count() == 0
