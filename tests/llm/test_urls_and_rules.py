"""The URL filter and the quality rules against plain Python."""

import random
import re

from pyspark.sql import functions as F

from httplog.llm import bloom, quality_rules, url_filter

RULES = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]


def test_longest_rule_wins_then_the_list_decides(spark):
    urls = ["http://A.example.ORG/es/1", "https://example.org/en", "http://org", "http://notorg/", "ftp://x.com/a/?q#f", "https://www.x.com/a", "x.com/a", None, "", "http://x.com/b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    listed = spark.createDataFrame([("http://x.com/a",), ("http://x.com/a",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, listed, RULES).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en", "org/", "allow"), 2: ("org", "", None, "allow"), 3: ("notorg", "/", None, "allow"),
        4: ("x.com", "/a/", None, "block"), 5: ("www.x.com", "/a", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("x.com", "/b", None, "allow"),
    }
    assert url_filter.filter_urls(pages, listed.limit(0)).where("verdict = 'block'").count() == 0
    assert url_filter.filter_urls(pages.limit(0), listed, RULES).count() == 0


def test_bloom_filter_misses_no_key_and_passes_few_others(spark):
    keys = spark.range(0, 4000, 2).select(F.col("id").cast("string").alias("key"))
    tested = bloom.possible(spark.range(4000).select("id", F.col("id").cast("string").alias("key")), "key", bloom.build(keys, "key", 1024), 1024)
    odd = {r["odd"]: (r["n"], r["hits"]) for r in tested.groupBy((F.col("id") % 2).alias("odd")).agg(F.count("id").alias("n"), F.count_if("_possible").alias("hits")).collect()}
    assert odd[0] == (2000, 2000) and odd[1][1] < 200


def brute_statistics(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, seen, doubled, places = word.findall(text or ""), set(), 0, {}
    for line in (text or "").split("\n"):
        if word.search(line):
            doubled += line in seen
            seen.add(line)
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(covered)


def test_statistics_equal_a_direct_count(spark, odd_docs, no_docs):
    rng = random.Random(5)
    more = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in more], "text string"))
    for r in quality_rules.statistics(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == brute_statistics(r["text"])
    assert quality_rules.statistics(no_docs).count() == 0


def test_rules_learn_a_planted_threshold_and_keep_clean_texts(spark):
    clean = "plain words of an ordinary text that says number {} and nothing more than that"
    docs = spark.createDataFrame([(i, (clean + " ###" * (i % 4 == 0) * 5).format(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    stats = quality_rules.statistics(docs)
    judged = quality_rules.judge(stats, labels).select("doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in judged) and len(judged) == 400
    assert quality_rules.judge(stats, labels.limit(0)).where("kept").count() == 400
