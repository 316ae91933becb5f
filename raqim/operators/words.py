"""Word and word-pair statistics: exact frequencies, per-label top-k, heavy
hitters in bounded memory and approximate distinct counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raqim.functions.text import bigrams, tokens
from raqim.operators.common import LABELS, in_small_tasks, with_all_labels

# Texts whose word pairs one task counts before the shuffle.  Most pairs are rare, so it
# holds nearly all of them: some 20 KB for an abstract.
PAIR_TEXTS_PER_TASK = 10_000


def word_counts(corpus: DataFrame, by_label: bool = False) -> DataFrame:
    """Token frequencies (``[label,] word, count``), combined map-side, so a
    very frequent word costs one row per task in the shuffle."""
    keys = ["label"] if by_label else []
    words = corpus.select(*keys, F.explode(tokens("text")).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def bigram_counts(corpus: DataFrame, by_label: bool = False) -> DataFrame:
    """Frequencies of adjacent token pairs within documents, written
    'first second' (``[label,] bigram, count``)."""
    keys = ["label"] if by_label else []
    texts = in_small_tasks(corpus.select(*keys, "text"), PAIR_TEXTS_PER_TASK)
    pairs = texts.select(*keys, F.explode(bigrams(tokens("text"))).alias("bigram"))
    return pairs.groupBy(*keys, "bigram").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20, by: Sequence[str] = ("label",), item: str = "word") -> DataFrame:
    """The ``k`` most frequent items per group, ties by item in code-point
    order, with a gap-free ``rank``.

    A row-number filter lets Spark keep only the top ``k`` per group inside
    each task before the shuffle, so the exchange carries at most ``k`` rows
    per group per task."""
    w = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*by, F.col("rank").cast("int").alias("rank"), item, "count")
    )


def heavy_hitters(corpus: DataFrame, phi: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """Words whose count is at least ``phi`` of all tokens, with estimates
    within ``epsilon`` of the total, from sketches of bounded size.

    A frequent-items sketch with a table of m entries, three quarters of them in
    use, overestimates a count by at most 3.5/m of the total.  So a word is
    reported when its estimate reaches ``phi`` of all tokens: every true heavy
    hitter is, and no word below ``phi - epsilon``."""
    tracked = math.ceil(0.75 * 3.5 / epsilon)
    words = corpus.select(F.explode(tokens("text")).alias("word"))
    top = F.expr(f"approx_top_k(word, {min(tracked, math.ceil(1 / (phi - epsilon)))}, {tracked})")
    found = words.agg(top.alias("top"), F.count("*").alias("total"))
    return (
        found.select(F.explode("top").alias("top"), "total")
        .filter(F.col("top.count") >= phi * F.col("total"))
        .select("top.item", F.col("top.count").cast("double").alias("estimated_count"))
        .withColumnRenamed("item", "word")
    )


def approx_distinct_words(corpus: DataFrame, rsd: float = 0.01, labels: Sequence[str] = LABELS) -> DataFrame:
    """Estimated distinct tokens per label (HyperLogLog++ sketches merged
    map-side), 0 for a label without tokens."""
    words = corpus.select("label", F.explode(tokens("text")).alias("word"))
    est = words.groupBy("label").agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
    return with_all_labels(corpus.sparkSession, est, ["distinct_words"], labels)


def distinctive_words(counts: DataFrame) -> DataFrame:
    """How strongly each word tells the two labels apart: ``word, ai_count,
    human_count, log_likelihood`` (of its frequencies, against the same rate
    under both labels) and ``typical_of``, the label that uses it more.

    ``counts`` holds ``label, word, count``."""
    both = counts.groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == label, F.col("count"))), F.lit(0)).alias(f"{label}_count") for label in LABELS]
    )
    total = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("count"))), F.lit(0)).alias(f"{label}_total")
    totals = counts.agg(F.struct(*map(total, LABELS))).scalar()
    both_counts, both_totals = F.expr("ai_count + human_count"), F.expr("ai_total + human_total")

    def term(label: str):
        seen = F.col(f"{label}_count")
        return F.when(seen > 0, seen * F.log(seen * both_totals / (F.col(f"{label}_total") * both_counts))).otherwise(F.lit(0.0))

    more = F.expr("cast(ai_count as decimal(19,0)) * human_total - cast(human_count as decimal(19,0)) * ai_total")
    return both.withColumn("totals", totals).select("*", "totals.*").select(
        "word",
        *[f"{label}_count" for label in LABELS],
        F.round(F.greatest(2 * (term("ai") + term("human")), F.lit(0.0)), 4).alias("log_likelihood"),
        F.when(more > 0, "ai").when(more < 0, "human").alias("typical_of"),
    )
