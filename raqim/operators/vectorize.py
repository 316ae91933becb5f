"""Hashed TF-IDF features.

Tokenising lower-cases and splits at each single ASCII white-space character;
terms hash with 32-bit MurmurHash3 (seed 42) into ``num_features`` buckets, so
no vocabulary is ever collected.  Vectors stay sparse: rows are read through
``unwrap_udt`` rather than densified.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 10_000


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(num_features: int = NUM_FEATURES, input_col: str = "words", output_col: str = "tf") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id, label, words, word_count``: empty tokens between separators
    and from a leading separator are kept; trailing ones are not."""
    words = tokenizer().transform(docs.select("doc_id", "label", "text"))
    return words.select("doc_id", "label", "words", F.size("words").cast("int").alias("word_count"))


def sparse_entries(vector_col: str, index_name: str = "bucket", value_name: str = "value"):
    """Explode a sparse vector column into ``(index, value)`` rows."""
    u = F.unwrap_udt(F.col(vector_col))
    return F.inline(F.arrays_zip(u["indices"].alias(index_name), u["values"].alias(value_name)))


def term_frequencies(docs: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``doc_id, bucket, tf``: one row per document and non-empty bucket."""
    tf = hashing_tf(num_features).transform(tokenizer().transform(docs.select("doc_id", "text")))
    return tf.select("doc_id", sparse_entries("tf", "bucket", "tf"))


def idf_weights(tf_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``bucket, doc_freq, idf`` with idf = ln((N + 1) / (doc_freq + 1)),
    where N counts ``documents``.  The aggregate has at most one row per
    bucket, whatever the corpus size."""
    n_docs = documents.select(F.count(F.lit(1)).cast("double")).scalar()
    df = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.log((n_docs + F.lit(1.0)) / (F.col("doc_freq").cast("double") + F.lit(1.0)))
    return df.select(F.col("bucket").cast("int").alias("bucket"), "doc_freq", idf.alias("idf"))


def tfidf_vectors(tf_rows: DataFrame, idf: DataFrame) -> DataFrame:
    """``doc_id, bucket, weight`` = tf * idf, zero weights kept.  The IDF table
    has at most ``num_features`` rows, a fixed bound, so it is broadcast."""
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "doc_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def feature_pipeline(num_features: int = NUM_FEATURES, output_col: str = "features") -> Pipeline:
    """Tokenizer, HashingTF and IDF (no normalisation) as one pipeline."""
    return Pipeline(
        stages=[tokenizer(), hashing_tf(num_features), IDF(inputCol="tf", outputCol=output_col)]
    )


def fit_tfidf(docs: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the TF-IDF pipeline on ``docs``."""
    return feature_pipeline(num_features).fit(docs)


def tfidf_summary(docs: DataFrame, model: PipelineModel, k: int = 5) -> DataFrame:
    """``doc_id, label, word_count, tfidf_sample``: the ``k`` lowest bucket
    indices of each document mapped to their weight, half-up to four places."""
    scored = model.transform(docs.select("doc_id", "label", "text"))
    u = F.unwrap_udt(F.col("features"))
    idx = F.slice(u["indices"], 1, k)
    vals = F.transform(F.slice(u["values"], 1, k), lambda v: F.round(v, 4))
    return scored.select(
        "doc_id",
        "label",
        F.size("words").cast("int").alias("word_count"),
        F.map_from_arrays(idx, vals).alias("tfidf_sample"),
    )
