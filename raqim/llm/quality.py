"""Quality rules whose cutoffs are proven on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# What each rule measures, as a whole number per hundred words or lines.
RULES = {
    "symbols": "100 * n_symbols div greatest(n_words, 1)",
    "exclamations": "100 * n_exclamations div greatest(n_words, 1)",
    "duplicate_lines": "100 * n_dup_lines div greatest(n_lines, 1)",
}
# A rule with cutoff c rejects documents that measure more than c.
CUTOFFS = (0, 1, 2, 5, 10, 20, 30, 50, 75)


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more in ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    equal = F.zip_with(
        ordered,
        F.slice(ordered, 2, F.size(windows)),
        lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(equal)))
    fresh = F.zip_with(starts, F.slice(starts, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id, text_hash, stratum`` of each row of ``documents`` and the
    counts the rules need, over the whole ``text``: ``n_words, word_chars,
    n_symbols, n_exclamations, n_lines, n_dup_lines, n_repeat_words`` and
    ``base_failed`` (under ten words, or over a fifth of the words in repeated
    windows of five).  A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(stratum).alias("stratum"),
        F.array_remove(F.split(text, WHITE_SPACE_RUN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclamations"),
    )
    counted = split.select(
        "doc_id",
        "text_hash",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
    )
    n_windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    windows = F.transform(
        F.arrays_zip(*[F.slice("words", i + 1, n_windows).alias(f"w{i}") for i in range(WINDOW)]),
        lambda window: F.xxhash64(*[window[f"w{i}"] for i in range(WINDOW)]),
    )
    repeats = F.when(F.size(F.array_distinct("words")) == F.size("words"), 0).otherwise(_repeated_words(F.col("words")))
    return (
        counted.withColumn("words", windows)
        .withColumn("words", repeats.cast("long"))
        .withColumnRenamed("words", "n_repeat_words")
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    )


def _stirling_error(n: Column) -> Column:
    """What Stirling's formula lacks of ln(n!), for ``n`` of at least 1."""
    formula = (n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2
    exact = F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))
    return F.when(n <= 20, exact - formula).otherwise(1 / (12 * n) - 1 / (360 * F.pow(n, 3)) + 1 / (1260 * F.pow(n, 5)))


def at_most(successes: Column, trials: Column, rate: float) -> Column:
    """The exact probability of at most ``successes`` out of ``trials`` when
    each has probability ``rate``; 1 where there are more than expected.

    The largest term comes from its distance to the expected counts, which
    keeps its digits for billions of trials.  The smaller ones follow from it, down
    to where they no longer change the sum: their number grows with the square
    root of ``trials``."""
    x, n = successes.cast("double"), trials.cast("double")

    def distance(seen: Column, expected: Column) -> Column:
        return seen * F.log1p((seen - expected) / expected) - (seen - expected)

    log = _stirling_error(n) - _stirling_error(x) - _stirling_error(n - x) - distance(x, n * rate) - distance(n - x, n * (1 - rate))
    largest = F.exp(log) * F.sqrt(n / (2 * math.pi * x * (n - x)))
    terms = F.least(x, F.ceil(9 * F.sqrt(n * rate)) + 40).cast("int")
    relative = F.aggregate(
        F.sequence(F.lit(0), terms - 1),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda seen, i: _next_term(seen, (x - i) / (n - x + i + 1) * ((1 - rate) / rate)),
        lambda seen: seen["sum"],
    )
    return F.when(x > n * rate, 1.0).when(x == 0, F.exp(n * math.log1p(-rate))).otherwise(largest * relative)


def _next_term(seen: Column, ratio: Column) -> Column:
    term = seen["term"] * ratio
    return F.struct(term.alias("term"), (seen["sum"] + term).alias("sum"))


def certify_cutoffs(measured: DataFrame, max_false: float = 0.02, error: float = 0.05, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """``stratum`` and one cutoff for each rule, or null where none is proven.

    ``measured`` holds the labelled documents: ``stratum``, ``good`` (boolean)
    and the columns of ``measure``.  In every stratum, a cutoff is admitted if
    an exact binomial test shows that the rule rejects less than its share of
    ``max_false`` of the good documents.  All tests together are wrong with
    probability ``error`` at most (Bonferroni over strata, rules and cutoffs).
    Of the admitted ones, the cutoff that best parts poor from good is taken,
    and the most lenient of equals.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(rule).alias("level")) for name, rule in RULES.items()]))
    tested = (
        measured.select("stratum", "good", levels.alias("found"))
        .groupBy("stratum", "good", "found.rule", F.least("found.level", F.lit(max(cutoffs) + 1)).alias("level"))
        .count()
        .withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.expr("coalesce(sum(count) filter (where good), 0)").alias("n_good"),
            F.expr("coalesce(sum(count) filter (where good and level > cutoff), 0)").alias("lost"),
            F.expr("coalesce(sum(count) filter (where not good), 0)").alias("n_poor"),
            F.expr("coalesce(sum(count) filter (where not good and level > cutoff), 0)").alias("caught"),
        )
    )
    tests = tested.agg(F.count("*")).scalar()
    gain = F.expr("caught / greatest(n_poor, 1) - lost / greatest(n_good, 1)")
    return (
        tested.where((at_most(F.col("lost"), F.col("n_good"), max_false / len(RULES)) <= error / tests) & (gain > 0))
        .groupBy("stratum")
        .pivot("rule", list(RULES))
        .agg(F.max_by("cutoff", F.struct(gain, "cutoff")))
    )


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """The columns of ``measure`` and ``kept``: false if the document fails the
    base rules or measures more than a cutoff of its stratum.

    ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for poor) marks the
    documents on which ``certify_cutoffs`` proves the cutoffs; those that fail
    the base rules anyway don't count there.  In a stratum with too few of them
    nothing is proven, and only the base rules reject.  A null stratum is one of
    its own.  Repeated rows are judged alike, and labels that are null or lack
    a document are passed over.
    """
    measured = stored(measure(documents, stratum), "quality-measures")
    marked = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = certify_cutoffs(measured.where("not base_failed").join(marked, "doc_id"), max_false, error)
    # Stored, so that Spark knows its size and sends it to every task only if it is small.
    cutoffs = stored(cutoffs.withColumnRenamed("stratum", "of"), "quality-cutoffs")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    fails = F.lit(False)
    for name, rule in RULES.items():
        fails = fails | F.coalesce(F.expr(rule) > F.col(name), F.lit(False))
    return judged.select(*measured.columns, (~F.col("base_failed") & ~fails).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""
    kept = judge(documents, labels, stratum).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_hash"])
    return documents.join(kept, same, "left_semi")
