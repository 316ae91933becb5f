"""Stylometric features that need no lexicon: elongated words, sentences and
dual-suffix words, with their per-label vocabularies and totals.

Per-document extraction is a regular expression evaluated inside the JVM and
exploded with its position, so nothing leaves generated code.  Totals are sums
of array sizes, aggregated map-side before the (tiny, per-label) shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.functions.text import clean_text, dual_matches, elongation_matches, sentence_matches, strip_space, tokens
from raqim.operators.common import count_where, with_all_labels


def _explode_matches(corpus: DataFrame, matches: Column, item: str, count: str | None) -> DataFrame:
    """One row per match with its position (and the document's match count).

    The outer generator plus a null filter keeps the optimiser from inferring a
    ``size(matches) > 0`` pre-filter, which would evaluate the regular
    expression a second time below the generator."""
    df = corpus.select(F.col("doc_id"), F.col("label"), matches.alias("_m"))
    if count is not None:
        df = df.withColumn(count, F.size("_m"))
    exploded = df.select(
        "doc_id", "label", *([count] if count else []), F.posexplode_outer("_m").alias("position", item)
    ).filter(F.col(item).isNotNull())
    order = ["doc_id", "label", "position"] + ([count] if count else []) + [item]
    return exploded.select(*order)


def elongations(corpus: DataFrame) -> DataFrame:
    """One row per elongated Arabic word: ``doc_id, label, position, elongated_word``."""
    return _explode_matches(corpus, elongation_matches("text"), "elongated_word", None)


def sentences(corpus: DataFrame) -> DataFrame:
    """One row per terminated sentence, trimmed, with the document's sentence
    count: ``doc_id, label, position, period_count, sentence``."""
    df = _explode_matches(corpus, sentence_matches("text"), "sentence", "period_count")
    return df.withColumn("sentence", strip_space("sentence"))


def dual_words(corpus: DataFrame) -> DataFrame:
    """One row per dual-suffix word with the document's count:
    ``doc_id, label, position, dual_count, dual_word``."""
    return _explode_matches(corpus, dual_matches("text"), "dual_word", "dual_count")


def first_occurrence(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each ``keys`` group keep ``values`` from the earliest row, ordered by
    ``(doc_id, position)``.  A min over a struct is combined map-side, so a hot
    group never lands whole in one task."""
    earliest = F.min(F.struct("doc_id", "position", *values)).alias("_first")
    return rows.groupBy(*keys).agg(earliest).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def elongation_vocabulary(corpus: DataFrame) -> DataFrame:
    """Distinct ``(label, elongated_word)`` pairs."""
    return elongations(corpus).select("label", "elongated_word").distinct()


def sentence_samples(corpus: DataFrame, prefix: int = 50) -> DataFrame:
    """One whole sentence per label and ``prefix``-character sentence prefix,
    from its earliest occurrence, with that document's sentence count."""
    rows = sentences(corpus).withColumn("_prefix", F.substring("sentence", 1, prefix))
    first = first_occurrence(rows, ["label", "_prefix"], ["period_count", "sentence"])
    return first.select("label", "period_count", F.col("sentence").alias("sentence_sample"))


def count_totals(per_doc: DataFrame, count: str, total_name: str) -> DataFrame:
    """Per-label sum of a per-document count ``n`` and of ``n * n`` (each
    document's count weighted by itself), for every label."""
    n = F.col(count).cast("long")
    agg = per_doc.groupBy("label").agg(
        F.sum(n).alias(total_name), F.sum(n * n).alias("weighted_total")
    )
    return with_all_labels(per_doc.sparkSession, agg, [total_name, "weighted_total"])


def sentence_totals(corpus: DataFrame) -> DataFrame:
    """``label, total_periods, weighted_total`` from per-document sentence counts."""
    per_doc = corpus.select("label", F.size(sentence_matches("text")).alias("n"))
    return count_totals(per_doc, "n", "total_periods")


def dual_vocabulary(corpus: DataFrame) -> DataFrame:
    """One row per label and dual word, with the count of its first document."""
    first = first_occurrence(dual_words(corpus), ["label", "dual_word"], ["dual_count"])
    return first.select("label", "dual_count", "dual_word")


def dual_totals(corpus: DataFrame) -> DataFrame:
    """``label, total_dual_words, weighted_total`` from per-document dual counts."""
    per_doc = corpus.select("label", F.size(dual_matches("text")).alias("n"))
    return count_totals(per_doc, "n", "total_dual_words")


# What is counted in a text without a lexicon.
COUNTED = {"tokens": tokens, "sentences": sentence_matches, "elongations": elongation_matches, "duals": dual_matches}


def text_features(corpus: DataFrame) -> DataFrame:
    """Per-document counts that need no lexicon: tokens, sentences, elongations
    and duals; a narrow projection, no shuffle."""
    return corpus.select("doc_id", "label", *[F.size(matches("text")).alias(name) for name, matches in COUNTED.items()])


def style_shift(records: DataFrame, original: str, generated: Sequence[str], id_column: str = "record_id") -> DataFrame:
    """How each column of ``generated`` texts differs in style from the
    ``original`` of the same record: ``origin, pairs``, the mean difference of
    each count of ``text_features`` and ``shared_words``, the mean share of a
    generated text's distinct tokens that its original has too.

    Texts are cleaned, and a pair needs both of them.  Records that share
    ``id_column`` count once.  The texts of a record are compared where they
    are, so nothing is joined."""

    def counted(name: str) -> Column:
        text = clean_text(name)
        return F.when(text != "", F.struct(tokens(text).alias("words"), *[F.size(find(text)).alias(n) for n, find in COUNTED.items()])).alias(name)

    counts = records.dropDuplicates([id_column]).select(*map(counted, [original, *generated]))
    pairs = F.array(*[F.struct(F.lit(name).alias("origin"), F.col(original).alias("old"), F.col(name).alias("new")) for name in generated])
    distinct = F.nullif(F.size(F.array_distinct("new.words")), F.lit(0))
    complete = F.col("old").isNotNull() & F.col("new").isNotNull()
    per_origin = (
        counts.select(F.inline(pairs))
        .select(
            "origin",
            complete.alias("complete"),
            *[(F.col(f"new.{name}") - F.col(f"old.{name}")).alias(f"{name}_shift") for name in COUNTED],
            (F.size(F.array_intersect("new.words", "old.words")) / distinct).alias("shared_words"),
        )
        .groupBy("origin")
        .agg(count_where(F.col("complete")).alias("pairs"), *[F.avg(F.when(F.col("complete"), F.col(name))).alias(name) for name in [*(f"{n}_shift" for n in COUNTED), "shared_words"]])
    )
    return with_all_labels(records.sparkSession, per_origin.withColumnRenamed("origin", "label"), ["pairs"], generated).withColumnRenamed("label", "origin")


def text_variety(corpus: DataFrame) -> DataFrame:
    """How varied each document is: ``doc_id, label, tokens, distinct_tokens,
    single_tokens`` (those that occur once), and the mean and standard deviation
    of its sentence lengths in tokens, null without a sentence."""
    found = corpus.select(
        "doc_id",
        "label",
        F.sort_array(tokens("text")).alias("words"),
        F.transform(sentence_matches("text"), lambda sentence: F.size(tokens(sentence)).cast("long")).alias("lengths"),
    )
    repeated = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.when(a == b, a))
    total = lambda of: F.aggregate("lengths", F.lit(0).cast("long"), lambda sum_, n: sum_ + of(n))
    sums = found.select(
        "doc_id",
        "label",
        F.size("words").alias("tokens"),
        F.size(F.array_distinct("words")).alias("distinct_tokens"),
        F.size(F.array_distinct(F.array_compact(repeated))).alias("repeated"),
        F.nullif(F.size("lengths"), F.lit(0)).alias("n"),
        total(lambda n: n).alias("total"),
        total(lambda n: n * n).alias("squares"),
    )
    return sums.select(
        "doc_id",
        "label",
        "tokens",
        "distinct_tokens",
        (F.col("distinct_tokens") - F.col("repeated")).alias("single_tokens"),
        F.round(F.col("total") / F.col("n"), 4).alias("mean_length"),
        F.round(F.sqrt(F.expr("n * squares - total * total")) / F.col("n"), 4).alias("length_deviation"),
    )
