"""Word statistics over the clean corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raqim.operators import words as ops
from raqim.plans.inputs import SQL_TOKENS, clean

_BIGRAMS_SQL = (
    "SELECT label, token || ' ' || nxt AS bigram FROM (SELECT label, token, "
    f"lead(token) OVER (PARTITION BY doc_id ORDER BY position) AS nxt FROM ({SQL_TOKENS})) WHERE nxt IS NOT NULL"
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(clean(spark, data_dir))


WORD_COUNTS_SQL = f"SELECT token AS word, CAST(count(*) AS BIGINT) AS count FROM ({SQL_TOKENS}) GROUP BY token"


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(clean(spark, data_dir), by_label=True)


WORD_COUNTS_BY_LABEL_SQL = (
    f"SELECT label, token AS word, CAST(count(*) AS BIGINT) AS count FROM ({SQL_TOKENS}) GROUP BY label, token"
)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_counts(clean(spark, data_dir))


BIGRAM_COUNTS_SQL = f"SELECT bigram, CAST(count(*) AS BIGINT) AS count FROM ({_BIGRAMS_SQL}) GROUP BY bigram"


def bigram_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_counts(clean(spark, data_dir), by_label=True)


BIGRAM_COUNTS_BY_LABEL_SQL = (
    f"SELECT label, bigram, CAST(count(*) AS BIGINT) AS count FROM ({_BIGRAMS_SQL}) GROUP BY label, bigram"
)


def top_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words of each label."""
    return ops.top_words(ops.word_counts(clean(spark, data_dir), by_label=True), k=20)


TOP_WORDS_BY_LABEL_SQL = (
    "SELECT label, CAST(rank AS INTEGER) AS rank, word, count FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY label ORDER BY count DESC, word) AS rank FROM ({WORD_COUNTS_BY_LABEL_SQL})) WHERE rank <= 20"
)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of all tokens) from bounded summaries."""
    return ops.heavy_hitters(clean(spark, data_dir), phi=0.001, epsilon=0.0001)


def approx_distinct_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_words(clean(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set machine and human texts apart."""
    return ops.distinctive_words(ops.word_counts(clean(spark, data_dir), by_label=True))


DISTINCTIVE_WORDS_SQL = (
    "SELECT word, a, b, round(greatest(2 * (CASE WHEN a > 0 THEN a * ln(a * (ta + tb) / (ta * (a + b))) ELSE 0 END + "
    "CASE WHEN b > 0 THEN b * ln(b * (ta + tb) / (tb * (a + b))) ELSE 0 END), 0), 4), "
    "CASE WHEN a * tb > b * ta THEN 'ai' WHEN a * tb < b * ta THEN 'human' END FROM (SELECT word, "
    "CAST(sum(CASE WHEN label = 'ai' THEN count ELSE 0 END) AS BIGINT) AS a, "
    "CAST(sum(CASE WHEN label = 'human' THEN count ELSE 0 END) AS BIGINT) AS b "
    f"FROM ({WORD_COUNTS_BY_LABEL_SQL}) GROUP BY word), (SELECT "
    "CAST(sum(CASE WHEN label = 'ai' THEN count ELSE 0 END) AS DOUBLE) AS ta, "
    f"CAST(sum(CASE WHEN label = 'human' THEN count ELSE 0 END) AS DOUBLE) AS tb FROM ({WORD_COUNTS_BY_LABEL_SQL}))"
)
