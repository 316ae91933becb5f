"""Why a linear detector judged a text as it did: what each word adds to the score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verdict_words(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """What each distinct word of ``docs`` (``doc_id``, ``text``) adds to the score
    that the fitted linear detector ``model`` gives its text: ``doc_id, token,
    occurrences, bucket, share, intercept, score``.

    A word's ``share`` is its number of occurrences times the IDF and the
    classifier's weight of the bucket that it hashes to, positive toward class
    1.  Words of one bucket can't be told apart by the detector, so they count
    the same.  The shares of a text and one ``intercept`` add up to its ``score``.
    """
    _, hashing, idf, classifier, _ = model.stages
    weights = idf.idf.toArray() * classifier.coefficients.toArray()
    # One row per bucket, a number that the model fixes.
    by_bucket = docs.sparkSession.createDataFrame(list(enumerate(weights.tolist())), "bucket int, weight double")

    score = F.unwrap_udt("rawPrediction")["values"].getItem(1)
    each = model.transform(docs.select("doc_id", "text")).select("doc_id", score.alias("score"), F.explode("words").alias("token"))
    counted = each.groupBy("doc_id", "token").agg(F.count(F.lit(1)).cast("int").alias("occurrences"), F.first("score").alias("score"))
    one_word = hashing.copy({hashing.inputCol: "alone", hashing.outputCol: "hashed"})
    hashed = one_word.transform(counted.withColumn("alone", F.array("token")))
    placed = hashed.withColumn("bucket", F.unwrap_udt("hashed")["indices"].getItem(0))
    return placed.join(F.broadcast(by_bucket), "bucket").select(
        "doc_id",
        "token",
        "occurrences",
        "bucket",
        (F.col("occurrences") * F.col("weight")).alias("share"),
        F.lit(float(classifier.intercept)).alias("intercept"),
        "score",
    )
