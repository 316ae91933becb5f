"""Whose style a text is closer to, machine or human: Burrows's Delta over the
most frequent words, and the perplexity of word-pair language models."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.functions.text import tokens
from raqim.operators.common import LABELS, count_where
from raqim.operators.words import word_counts
from raqim.session import work_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def delta_attribution(corpus: DataFrame, markers: int = 100) -> DataFrame:
    """Burrows's Delta of each document with a token: ``doc_id, label,
    delta_ai, delta_human, nearest``.

    The ``markers`` most frequent words (ties in code-point order) are counted
    in each document, as shares of its tokens, and standardised over all
    documents.  A delta is the mean distance to the label's average document;
    it is null for a label without documents, and ``nearest`` is "ai" on a tie.
    """
    top = word_counts(corpus).orderBy(F.desc("count"), "word").limit(markers)
    words = [row["word"] for row in top.collect()]
    if not words:  # then no document has a token; a vocabulary may not be empty
        words = [""]
    split = corpus.select("doc_id", "label", tokens("text").alias("words")).filter(F.size("words") > 0)
    counted = CountVectorizerModel.from_vocabulary(words, "words", "counts").transform(split)
    share = F.transform(vector_to_array("counts"), lambda n: n / F.size("words"))
    shares = _stored(counted.select("doc_id", "label", share.alias("shares")), "marker-shares")

    of_label = [F.avg(F.when(F.col("label") == label, F.col("share"))).alias(label) for label in LABELS]
    per_word = (
        shares.select("label", F.posexplode("shares").alias("at", "share"))
        .groupBy("at")
        .agg(F.stddev_pop("share").alias("deviation"), *of_label)
    )
    # One entry per marker word, so the list is as short as the parameter says.
    style = per_word.agg(F.sort_array(F.collect_list(F.struct("at", "deviation", *LABELS)))).scalar()

    def delta(label: str) -> Column:
        apart = F.zip_with(
            "shares", "style", lambda share, word: F.when(word["deviation"] == 0, word[label] * 0).otherwise(F.abs(share - word[label]) / word["deviation"])
        )
        return F.aggregate(apart, F.lit(0.0), lambda total, one: total + one) / F.size("shares")

    judged = shares.withColumn("style", style).select("doc_id", "label", *[delta(label).alias(f"delta_{label}") for label in LABELS])
    human = F.col("delta_ai").isNull() | (F.col("delta_human") < F.col("delta_ai"))
    return judged.withColumn("nearest", F.when(human, "human").otherwise("ai"))


def word_pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``before`` and ``word`` for every token of ``text``; the first
    token follows the empty string."""
    split = texts.select(*keep, tokens("text").alias("words"))
    before = F.concat(F.array(F.lit("")), "words")
    pairs = F.zip_with(before, "words", lambda a, b: F.struct(a.alias("before"), b.alias("word")))
    return split.select(*keep, F.inline(pairs)).filter(F.col("word").isNotNull())


def _pair_models(train: DataFrame, asked: DataFrame) -> DataFrame:
    """The logarithm of each label's probability for the pairs ``asked`` for.

    All counts come from one table of the pairs of ``train``.  A word's
    probability after another is half its share there and half its own
    frequency, smoothed by one occurrence."""
    total = lambda label: F.sum(label).alias(label)
    seen = word_pairs(train, "label").groupBy("before", "word").agg(*[count_where(F.col("label") == label).alias(label) for label in LABELS])
    seen = _stored(seen, "word-pairs")
    single = seen.groupBy("word").agg(*map(total, LABELS))
    follows = seen.filter("before <> ''").groupBy("before").agg(*map(total, LABELS))
    sizes = single.agg(F.struct((F.count("*") + 1).alias("words"), *[F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in LABELS])).scalar()
    named = lambda df, prefix: df.withColumnsRenamed({label: f"{prefix}_{label}" for label in LABELS})
    found = (
        asked.join(named(seen, "pair"), ["before", "word"], "left")
        .join(named(single, "word"), "word", "left")
        .join(named(follows, "before"), "before", "left")
        .na.fill(0)
        .withColumn("sizes", sizes)
    )

    def log_probability(label: str) -> Column:
        own = (F.col(f"word_{label}") + 1) / (F.col("sizes")[label] + F.col("sizes")["words"])
        after = F.col(f"before_{label}")
        return F.log(F.when(after == 0, own).otherwise(F.col(f"pair_{label}") / (2 * after) + own / 2)).alias(f"log_{label}")

    return found.select("before", "word", *map(log_probability, LABELS))


def language_model_verdicts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Judge each row of ``test`` by which label's word-pair model, learned from
    ``train``, finds its text less surprising: ``doc_id, label, perplexity_ai,
    perplexity_human, predicted_label``, the last three null without a token.

    Each different text is judged once, so a text that a tenth of the rows share
    costs no more than another, and equal texts get equal results."""
    keyed = test.withColumn("text_key", F.sha2("text", 256))
    pairs = word_pairs(keyed.dropDuplicates(["text_key"]), "text_key").groupBy("text_key", "before", "word").agg(F.count("*").alias("n"))
    pairs = _stored(pairs, "test-pairs")
    models = _pair_models(train, pairs.select("before", "word").distinct())
    surprise = lambda label: F.exp(-F.sum(F.col("n") * F.col(f"log_{label}")) / F.sum("n")).alias(f"perplexity_{label}")
    judged = pairs.join(models, ["before", "word"]).groupBy("text_key").agg(*map(surprise, LABELS))
    verdict = F.when(F.col("perplexity_ai") < F.col("perplexity_human"), "ai").when(F.col("perplexity_ai").isNotNull(), "human")
    return keyed.join(judged, "text_key", "left").select(
        "doc_id", "label", "perplexity_ai", "perplexity_human", verdict.alias("predicted_label")
    )
