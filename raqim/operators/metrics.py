"""Metrics over a scored table ``label, predicted_label, score``.

Every metric is an aggregate: the confusion counts and per-class figures come
from one map-side-combined pass, and the exact ROC area is computed from the
distinct scores with a distributed running count, never on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raqim.operators.common import LABELS, count_where


def accuracy(scored: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Share of rows whose prediction equals the label; null without rows."""
    hit = (F.col(label) == F.col(predicted)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"))


def confusion_matrix(
    scored: DataFrame, labels: Sequence[str] = LABELS, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """``label, predicted_label, count`` for every pair of ``labels``."""
    spark = scored.sparkSession
    cells = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted_label")) for a in labels for b in labels]
    grid = spark.range(1).select(F.inline(F.array(*cells)))
    counts = scored.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return grid.join(F.broadcast(counts), ["label", "predicted_label"], "left").select(
        "label", "predicted_label", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def confusion_counts(
    scored: DataFrame, positive: str, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """``tp, fp, fn, tn`` for an explicit positive label; cells follow the
    actual label, so FP and FN never swap."""
    actual_pos = F.col(label) == positive
    pred_pos = F.col(predicted) == positive
    return scored.agg(
        count_where(actual_pos & pred_pos).alias("tp"),
        count_where(~actual_pos & pred_pos).alias("fp"),
        count_where(actual_pos & ~pred_pos).alias("fn"),
        count_where(~actual_pos & ~pred_pos).alias("tn"),
    )


def weighted_f1(scored: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Per-class F1 weighted by true class size (not binary F1)."""
    cells = scored.groupBy(F.col(label).alias("c"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    # Each cell counts toward its true class and its predicted class; per class
    # F1 = 2*tp / (actual + predicted), which is 0 when nothing hits.
    per_class = cells.select(
        F.explode(
            F.array(
                F.struct(F.col("c").alias("cls"), F.col("n").alias("actual"), F.lit(0).cast("long").alias("pred"),
                         F.when(F.col("c") == F.col("p"), F.col("n")).otherwise(0).alias("tp")),
                F.struct(F.col("p").alias("cls"), F.lit(0).cast("long").alias("actual"), F.col("n").alias("pred"),
                         F.lit(0).cast("long").alias("tp")),
            )
        ).alias("e")
    ).select("e.*").groupBy("cls").agg(F.sum("actual").alias("actual"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp"))
    f1 = F.when(F.col("actual") + F.col("pred") == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / (F.col("actual") + F.col("pred")))
    return per_class.filter(F.col("actual") > 0).agg(
        (F.sum(f1 * F.col("actual")) / F.sum("actual")).alias("f1")
    )


def _score_counts(scored: DataFrame, positive: str, label: str, score: str) -> DataFrame:
    is_pos = F.col(label) == positive
    return (
        scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(count_where(is_pos).alias("p"), count_where(~is_pos).alias("n"))
    )


def _ranked_scores(scored: DataFrame, positive: str, label: str, score: str, buckets: int) -> DataFrame:
    """``s, p, n, below``: each distinct score with its positive and negative
    rows, and the number of negative rows that score lower.

    ``buckets - 1`` quantile cut points (a list bounded by the parameter, not by
    the data) split the score range into ordered buckets, each bucket computes
    its running negative count in its own task, and per-bucket offsets (one row
    per bucket) complete the global running count."""
    counts = _score_counts(scored, positive, label, score)
    fractions = [i / buckets for i in range(1, buckets)]
    cut_values = counts.select(F.percentile_approx("s", fractions, 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(cut_values))]).cast("array<double>")
    bucketed = counts.withColumn("bucket", F.size(F.filter(cuts, lambda c: c < F.col("s"))))
    within = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("below", F.coalesce(F.sum("n").over(within), F.lit(0)))
    totals = bucketed.groupBy("bucket").agg(F.sum("n").alias("bucket_n"))
    # At most ``buckets`` rows: the unpartitioned window is a tiny sort.
    offsets = totals.select(
        "bucket",
        F.coalesce(
            F.sum("bucket_n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    joined = bucketed.join(F.broadcast(offsets), "bucket")
    return joined.select("s", "p", "n", (F.col("offset") + F.col("below")).alias("below"))


def roc_auc(
    scored: DataFrame, positive: str, label: str = "label", score: str = "score", buckets: int = 256
) -> DataFrame:
    """Exact area under the ROC curve of ``score`` for ``positive``: the chance a
    random positive scores above a random negative, ties counting one half.
    Null when either class is empty.  See ``_ranked_scores`` for how it scales."""
    credit = F.col("p").cast("double") * (F.col("below") + F.col("n") / 2.0)
    pairs = F.sum("p").cast("double") * F.sum("n").cast("double")
    return _ranked_scores(scored, positive, label, score, buckets).agg(F.when(pairs > 0, F.sum(credit) / pairs).alias("roc_auc"))


def false_alarm_thresholds(
    scored: DataFrame, positive: str = "ai", per_thousand: Sequence[int] = (1, 10, 50), buckets: int = 256
) -> DataFrame:
    """Thresholds that rarely accuse a negative row, and what they catch.

    ``scored`` holds ``label, split`` and ``score``, toward ``positive``.  For
    each entry of ``per_thousand`` the threshold is the lowest validation score
    at which no larger share of the negative validation rows scores as high;
    null if there is none, which accuses nobody.  The test rows only show what
    it does.  Pass a written table, as it is read several times."""
    validation, test = F.col("split") == "validation", F.col("split") == "test"
    ranked = _ranked_scores(scored.filter(validation), positive, "label", "score", buckets)
    negatives = scored.filter(validation & (F.col("label") != positive)).count()
    accused = negatives - F.col("below")
    found = ranked.agg(*[F.min(F.when(accused * 1000 <= most * negatives, F.col("s"))) for most in per_thousand]).first()
    human, machine = F.col("label") != positive, F.col("label") == positive
    groups = {
        "validation_human": validation & human,
        "validation_accused": validation & human,
        "test_human": test & human,
        "test_accused": test & human,
        "test_ai": test & machine,
        "detected": test & machine,
    }

    def row(most: int, threshold: float | None) -> Column:
        hit = F.lit(False) if threshold is None else F.col("score") >= threshold
        counts = [
            count_where(group & hit if name in ("validation_accused", "test_accused", "detected") else group).alias(name)
            for name, group in groups.items()
        ]
        return F.struct(F.lit(most).alias("max_per_thousand"), F.lit(threshold).cast("double").alias("threshold"), *counts)

    return scored.agg(F.array(*map(row, per_thousand, found)).alias("rows")).select(F.inline("rows"))


def approx_roc_auc(
    scored: DataFrame, positive: str, label: str = "label", score: str = "score", bins: int = 1000
) -> DataFrame:
    """Trapezoid ROC area from a curve reduced to about ``bins`` thresholds
    (MLlib's binary evaluator); exact when there are at most ``bins`` distinct
    scores."""
    data = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("raw"), (F.col(label) == positive).cast("double").alias("y")
    )
    value = BinaryClassificationEvaluator(
        rawPredictionCol="raw", labelCol="y", metricName="areaUnderROC", numBins=bins
    ).evaluate(data)
    return scored.sparkSession.range(1).select(F.lit(float(value)).alias("roc_auc_estimate"))


def rounded(col: Column, places: int = 4) -> Column:
    return F.round(col, places)


def summary_row(scored: DataFrame, positive: str, name: str | None = None) -> DataFrame:
    """One row of test metrics: ``[model,] test_rows, accuracy, f1, roc_auc``
    (four places) and ``tp, fp, fn, tn`` for ``positive``.

    Counts, accuracy and the confusion cells come from one aggregation read
    through a single scalar subquery; F1 and the ROC area add their own small
    aggregations.  Pass a materialised scored table (written or persisted), as
    each figure reads it."""
    actual_pos = F.col("label") == positive
    pred_pos = F.col("predicted_label") == positive
    base = scored.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("accuracy"),
            count_where(actual_pos & pred_pos).alias("tp"),
            count_where(~actual_pos & pred_pos).alias("fp"),
            count_where(actual_pos & ~pred_pos).alias("fn"),
            count_where(~actual_pos & ~pred_pos).alias("tn"),
        )
    ).scalar()
    cols = [] if name is None else [F.lit(name).alias("model")]
    cols += [
        base.getField("rows").alias("test_rows"),
        rounded(base.getField("accuracy")).alias("accuracy"),
        rounded(weighted_f1(scored).scalar()).alias("f1"),
        rounded(roc_auc(scored, positive).scalar()).alias("roc_auc"),
        *[base.getField(c).alias(c) for c in ("tp", "fp", "fn", "tn")],
    ]
    return scored.sparkSession.range(1).select(*cols)
