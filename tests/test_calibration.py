import numpy as np
import pytest
from pyspark.sql import functions as F

from raqim.operators import calibration

SCORED = "label string, predicted_label string, score double"


def test_ranges_agree_with_plain_resampling(spark):
    random = np.random.default_rng(3)
    machine = random.random(1500) < 0.3
    score = np.round(random.normal(machine * 1.2, 1.0), 2)  # rounded, so that scores tie
    accused = score > 0.8
    names = np.array(["human", "ai"])
    rows = list(zip(names[machine.astype(int)].tolist(), names[accused.astype(int)].tolist(), score.tolist()))

    def figures(take):
        actual, hit, s = machine[take], accused[take], score[take]
        f1 = 0.0
        for side in (True, False):
            own = actual == side
            f1 += own.mean() * 2 * (own & (hit == side)).sum() / (own.sum() + (hit == side).sum())
        low = np.sort(s[~actual])
        wins = (np.searchsorted(low, s[actual]) + np.searchsorted(low, s[actual], "right")) / 2
        return (actual == hit).mean(), f1, wins.mean() / len(low)

    plain = np.array([figures(random.integers(0, 1500, 1500)) for _ in range(4000)])
    found = calibration.confidence_ranges(spark.createDataFrame(rows + [(None, "ai", 1.0)], SCORED).repartition(5), "ai").collect()
    assert [row.metric for row in found] == ["accuracy", "f1", "roc_auc"]
    for row, value, low, high in zip(found, figures(np.arange(1500)), *np.percentile(plain, [2.5, 97.5], axis=0)):
        assert row.value == pytest.approx(value)
        assert [row.low, row.high] == pytest.approx([low, high], abs=(high - low) / 10)


def test_ranges_without_rows_or_with_one_class(spark):
    one = spark.createDataFrame([("ai", "ai", 1.0), ("ai", "human", -1.0)], SCORED)
    assert [(r.value, r.low is None, r.high is None) for r in calibration.confidence_ranges(one, "ai", 50).collect()][2] == (None, True, True)
    assert all(row[1:] == (None, None, None) for row in calibration.confidence_ranges(one.limit(0), "ai", 50).collect())


def test_probabilities_pool_scores_that_fall(spark):
    known = spark.createDataFrame(
        [("human", 0.0), ("ai", 1.0), ("human", 2.0), ("human", 2.0), ("ai", 3.0), (None, 9.0), ("ai", None)], "label string, score double"
    )
    asked = spark.createDataFrame([(-5.0,), (0.5,), (1.0,), (2.0,), (3.0,), (8.0,), (None,)], "score double")
    found = [row.probability for row in calibration.calibrate(known, asked, "ai").collect()]
    assert found == pytest.approx([0, 1 / 6, 1 / 3, 1 / 3, 1, 1, None])
    assert calibration.calibrate(known.limit(0), asked, "ai").where("probability is not null").isEmpty()


def test_calibration_error_falls(spark):
    """Scores whose logistic function is far too sure of itself."""
    rows = spark.range(20_000).select(F.randn(1).alias("score"), F.rand(2).alias("u"), (F.col("id") % 2 == 0).alias("known"))
    rows = rows.withColumn("label", F.when(F.col("u") < 1 / (1 + F.exp(-F.col("score"))), "ai").otherwise("human"))
    judged = calibration.calibrate(rows.where("known"), rows.where("not known"), "ai").withColumn("sure", 1 / (1 + F.exp(-5 * F.col("score"))))

    def error(probability):
        bins = judged.groupBy(F.least(F.floor(F.col(probability) * 10), F.lit(9)).alias("bin"))
        gaps = bins.agg(F.count("*").alias("n"), F.abs(F.avg(probability) - F.avg((F.col("label") == "ai").cast("int"))).alias("gap"))
        return gaps.agg(F.sum(F.expr("n * gap")) / F.sum("n")).first()[0]

    assert error("probability") < 0.03 < 0.1 < error("sure")
