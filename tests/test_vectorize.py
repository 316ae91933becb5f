"""Tokenising, hashing and TF-IDF on the documented small examples."""

import math

import pytest

from raqim.operators import vectorize as vec
from tests.conftest import corpus_frame

DOCS = [(1, "ai", "a a b"), (2, "ai", "a c"), (3, "human", "a b c")]


def test_tokenize_keeps_inner_empties(spark):
    rows = corpus_frame(spark, [(1, "ai", "A  b "), (2, "ai", ""), (3, "ai", " \t"), (4, "ai", "x y")])
    got = {r["doc_id"]: (r["words"], r["word_count"]) for r in vec.tokenize(rows).collect()}
    assert got == {1: (["a", "", "b"], 3), 2: ([""], 1), 3: ([], 0), 4: (["x y"], 1)}


def test_term_frequencies_buckets(spark):
    tf = {(r["doc_id"], r["bucket"]): r["tf"] for r in vec.term_frequencies(corpus_frame(spark, DOCS)).collect()}
    assert tf == {(1, 6467): 2.0, (1, 4165): 1.0, (2, 6467): 1.0, (2, 3768): 1.0, (3, 6467): 1.0, (3, 4165): 1.0, (3, 3768): 1.0}


def test_idf_and_vectors(spark):
    docs = corpus_frame(spark, DOCS)
    tf = vec.term_frequencies(docs)
    idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in vec.idf_weights(tf, docs).collect()}
    assert idf[6467] == (3, 0.0)
    assert idf[4165] == (2, pytest.approx(math.log(4 / 3)))
    weights = {(r["doc_id"], r["bucket"]): r["weight"] for r in vec.tfidf_vectors(tf, vec.idf_weights(tf, docs)).collect()}
    assert weights[(1, 6467)] == 0.0 and weights[(1, 4165)] == pytest.approx(math.log(4 / 3))


def test_summary_lowest_indices(spark):
    docs = corpus_frame(spark, DOCS)
    summary = {r["doc_id"]: (r["word_count"], r["tfidf_sample"]) for r in vec.tfidf_summary(docs, vec.fit_tfidf(docs)).collect()}
    assert summary[1] == (3, {4165: 0.2877, 6467: 0.0})


def test_vectors_match_fitted_pipeline(spark, sf001_dir):
    from pyspark.sql import functions as F

    from raqim.operators.corpus import drop_invalid

    docs = drop_invalid(spark.read.parquet(f"{sf001_dir}/labeled_texts.parquet"))
    tf = vec.term_frequencies(docs)
    ours = vec.tfidf_vectors(tf, vec.idf_weights(tf, docs))
    fitted = vec.fit_tfidf(docs).transform(docs).select("doc_id", vec.sparse_entries("features", "bucket", "w"))
    diff = ours.join(fitted, ["doc_id", "bucket"], "full_outer").filter(
        F.col("weight").isNull() | F.col("w").isNull() | (F.abs(F.col("weight") - F.col("w")) > 1e-12)
    )
    assert diff.count() == 0
    per_doc = tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).join(vec.tokenize(docs), "doc_id")
    assert per_doc.filter(F.col("s") != F.col("word_count")).count() == 0
