"""Word statistics against brute-force counts in Python."""

import collections
import math

from raqim.functions.patterns import WHITE_SPACE_CHARS
from raqim.operators import words
from raqim.operators.common import in_small_tasks
from raqim.operators.corpus import clean_corpus
from tests.conftest import corpus_frame


def _py_tokens(text):
    out, cur = [], []
    for ch in text:
        if ch in WHITE_SPACE_CHARS:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def _corpus(spark, sf001_dir):
    return clean_corpus(spark.read.parquet(f"{sf001_dir}/labeled_texts.parquet"))


def test_word_and_bigram_counts(spark):
    df = corpus_frame(spark, [(1, "ai", "a b a"), (2, "human", "a b"), (3, "ai", "c")])
    assert {r["word"]: r["count"] for r in words.word_counts(df).collect()} == {"a": 3, "b": 2, "c": 1}
    assert {r["bigram"]: r["count"] for r in words.bigram_counts(df).collect()} == {"a b": 2, "b a": 1}
    by_label = {(r["label"], r["bigram"]): r["count"] for r in words.bigram_counts(df, by_label=True).collect()}
    assert by_label == {("ai", "a b"): 1, ("ai", "b a"): 1, ("human", "a b"): 1}


def test_word_pairs_are_counted_in_small_tasks(spark, monkeypatch):
    texts = spark.createDataFrame([(i, "ai", f"a b {i}") for i in range(60)], "doc_id long, label string, text string").coalesce(1)
    monkeypatch.setattr(words, "PAIR_TEXTS_PER_TASK", 5)
    assert in_small_tasks(texts, 5).rdd.getNumPartitions() == 12
    assert in_small_tasks(texts, 50).rdd.getNumPartitions() == 1
    counts = words.bigram_counts(texts)
    assert "RoundRobinPartitioning(12)" in counts._jdf.queryExecution().toString()
    assert {row.bigram: row["count"] for row in counts.collect()} == {"a b": 60} | {f"b {i}": 1 for i in range(60)}



def test_top_words_ties_by_code_point(spark):
    counts = spark.createDataFrame(
        [("ai", "b", 5), ("ai", "a", 5), ("ai", "c", 7), ("ai", "d", 1), ("human", "z", 2)],
        "label string, word string, count long",
    )
    got = [tuple(r) for r in words.top_words(counts, k=3).orderBy("label", "rank").collect()]
    assert got == [("ai", 1, "c", 7), ("ai", 2, "a", 5), ("ai", 3, "b", 5), ("human", 1, "z", 2)]


def test_heavy_hitters_guarantee(spark, sf001_dir):
    corpus = _corpus(spark, sf001_dir)
    exact = collections.Counter()
    for row in corpus.select("text").collect():
        exact.update(_py_tokens(row["text"]))
    total = sum(exact.values())
    phi, eps = 0.001, 0.0001
    got = {r["word"]: r["estimated_count"] for r in words.heavy_hitters(corpus.repartition(5), phi, eps).collect()}
    for word, count in exact.items():
        if count >= phi * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= (phi - eps) * total
        assert abs(est - exact[word]) <= eps * total


def test_heavy_hitters_with_tight_counters(spark):
    # Many distinct words force the summary to shrink; the bound still holds.
    text = " ".join(["hot"] * 400 + [f"w{i}" for i in range(3000)])
    df = corpus_frame(spark, [(i, "ai", text) for i in range(4)])
    got = {r["word"]: r["estimated_count"] for r in words.heavy_hitters(df, phi=0.05, epsilon=0.01).collect()}
    total = 4 * 3400
    assert set(got) == {"hot"} and abs(got["hot"] - 1600) <= 0.01 * total


def test_approx_distinct_within_five_percent(spark, sf001_dir):
    corpus = _corpus(spark, sf001_dir)
    exact = collections.defaultdict(set)
    for row in corpus.select("label", "text").collect():
        exact[row["label"]].update(_py_tokens(row["text"]))
    got = {r["label"]: r["distinct_words"] for r in words.approx_distinct_words(corpus).collect()}
    for label in ("ai", "human"):
        assert math.isclose(got[label], len(exact[label]), rel_tol=0.05)


def test_approx_distinct_zero_for_missing_label(spark):
    got = {r["label"]: r["distinct_words"] for r in words.approx_distinct_words(corpus_frame(spark, [(1, "ai", "a b")])).collect()}
    assert got == {"ai": 2.0, "human": 0.0}
