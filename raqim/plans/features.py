"""TF-IDF queries over the valid corpus (known labels, texts untrimmed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raqim.operators import vectorize as vec
from raqim.plans.inputs import valid
from raqim.session import work_dir


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.tokenize(valid(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.term_frequencies(valid(spark, data_dir))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = valid(spark, data_dir)
    return vec.idf_weights(vec.term_frequencies(docs), docs)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse TF-IDF entries, written as a feature table for reuse and
    returned read back."""
    docs = valid(spark, data_dir)
    tf = vec.term_frequencies(docs)
    path = work_dir(spark, "tfidf-vectors")
    vec.tfidf_vectors(tf, vec.idf_weights(tf, docs)).write.parquet(path)
    return spark.read.parquet(path)


def tfidf_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = valid(spark, data_dir)
    return vec.tfidf_summary(docs, vec.fit_tfidf(docs))


