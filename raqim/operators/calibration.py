"""How far a detector's figures can be trusted: ranges of its metrics, and
scores turned into probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raqim.operators import metrics
from raqim.operators.common import count_where

# Predicted and actual class of a row, as a confusion matrix names them.
CELLS = ("tp", "fp", "fn", "tn")


def _resampled(counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Per range of scores and resample the resampled ``CELLS``, the lowest score
    ``start``, and ``credit``: the pairs within the range in which the positive row
    scores higher, a tie counting one half.

    ``counts`` holds one row per score.  A row of the data stands in a resample as
    often as a Poisson variable of mean 1 says, so ``n`` equal rows together follow one of
    mean ``n``.  Draws depend only on ``seed`` and the scores, so a task that
    runs again gives the same."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, totals, credit = None, np.zeros((len(CELLS), resamples)), np.zeros(resamples)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                first = part.column(0)[0].as_py()
                start = first if start is None else start
                random = np.random.default_rng([seed, int(np.float64(first).view(np.uint64))])
                means = np.stack([column.to_numpy() for column in part.columns[1:]], axis=1)
                tp, fp, fn, tn = drawn = random.poisson(means[:, :, None], (*means.shape, resamples)).swapaxes(0, 1)
                negative = fp + tn
                below = totals[1] + totals[3] + np.cumsum(negative, axis=0) - negative / 2
                credit += ((tp + fn) * below).sum(axis=0)
                totals += drawn.sum(axis=1)
        if start is not None:
            columns = [np.arange(resamples, dtype=np.int32), np.full(resamples, start), *totals, credit]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["resample", "start", *CELLS, "credit"])

    doubles = ", ".join(f"{name} double" for name in ("start", *CELLS, "credit"))
    return counts.repartitionByRange("score").sortWithinPartitions("score").mapInArrow(draw, f"resample int, {doubles}")


def confidence_ranges(scored: DataFrame, positive: str, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """``metric, value, low, high`` for ``accuracy``, ``f1`` (weighted by class) and
    ``roc_auc`` of ``scored`` (``label, predicted_label, score``, the score toward
    ``positive``): the figure and the range that holds 95 % of it when the rows are
    drawn anew with replacement.

    All resamples are drawn in one pass over the distinct scores, each range of
    scores in its own task; what the tasks return has ``resamples`` rows each,
    whatever the size of the data.  Rows that lack one of the three columns don't count.
    A metric without a value, such as the ROC area of a single class, has no
    range either.  Pass a written table, as it is read several times."""
    rows = scored.dropna(subset=["label", "predicted_label", "score"])
    actual, accused = F.col("label") == positive, F.col("predicted_label") == positive
    cells = dict(zip(CELLS, (actual & accused, ~actual & accused, actual & ~accused, ~actual & ~accused)))
    counts = rows.groupBy(F.col("score").cast("double").alias("score")).agg(*[count_where(cell).alias(name) for name, cell in cells.items()])
    lower = Window.partitionBy("resample").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    merged = (
        _resampled(counts, resamples, seed)
        .withColumn("below", F.coalesce(F.sum(F.expr("fp + tn")).over(lower), F.lit(0.0)))
        .groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in CELLS], F.sum(F.expr("credit + (tp + fn) * below")).alias("credit"))
    )
    figures = {
        "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
        "f1": "try_divide((tp + fn) * coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"
        " + (fp + tn) * coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0), tp + fp + fn + tn)",
        "roc_auc": "try_divide(credit, (tp + fn) * (fp + tn))",
    }
    values = {"accuracy": metrics.accuracy(rows), "f1": metrics.weighted_f1(rows), "roc_auc": metrics.roc_auc(rows, positive)}
    ranges = merged.agg(*[F.percentile(F.expr(figure), F.array(F.lit(0.025), F.lit(0.975))).alias(name) for name, figure in figures.items()])
    lines = [
        F.struct(F.lit(name).alias("metric"), value.scalar().alias("value"), F.col(name)[0].alias("low"), F.col(name)[1].alias("high"))
        for name, value in values.items()
    ]
    return ranges.select(F.inline(F.array(*lines)))


def calibrate(known: DataFrame, scored: DataFrame, positive: str, score: str = "score") -> DataFrame:
    """``scored`` with ``probability``: how likely a row with its ``score`` is ``positive``.

    The probability is the never-falling function of the score that fits the
    labels of ``known`` (``label`` and the score) best by least squares.  Between
    two known scores it is interpolated, beyond them it stays level.  ``known``
    is first reduced to its distinct scores.  Rows of ``known`` without label or score
    don't count; without any other, and for rows without a score, it is null."""
    outcomes = (
        known.dropna(subset=["label", score])
        .groupBy(F.col(score).alias("at"))
        .agg(F.avg((F.col("label") == positive).cast("double")).alias("share"), F.count("*").cast("double").alias("rows"))
    )
    if outcomes.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="at", labelCol="share", weightCol="rows", predictionCol="found").fit(outcomes)
    lacking = F.col(score).isNull()
    found = model.setFeaturesCol("_at").setPredictionCol("_found").transform(scored.withColumn("_at", F.coalesce(score, F.lit(0.0))))
    return found.withColumn("probability", F.when(~lacking, F.col("_found"))).drop("_at", "_found")
