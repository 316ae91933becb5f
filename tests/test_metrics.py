"""Metrics against a hand-computed case and a brute-force ROC area."""

import random

import pytest

from raqim.operators import metrics

# (true class, predicted class, score) with a tied score and unequal FP and FN.
CASE = [(0, 0, -2.0), (0, 0, -1.0), (0, 0, -0.5), (0, 1, 0.5), (0, 1, 1.0), (1, 0, -0.5), (1, 1, 1.5), (1, 1, 2.0)]
NAMES = {0: "ai", 1: "human"}


def _scored(spark, rows):
    return spark.createDataFrame(
        [(NAMES[a], NAMES[p], s) for a, p, s in rows], "label string, predicted_label string, score double"
    )


def test_hand_case(spark):
    df = _scored(spark, CASE)
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(0.625)
    assert metrics.weighted_f1(df).first()["f1"] == pytest.approx(0.630952, abs=1e-6)
    assert metrics.roc_auc(df, "human").first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.approx_roc_auc(df, "human").first()["roc_auc_estimate"] == pytest.approx(0.833333, abs=1e-6)
    cm = {(r["label"], r["predicted_label"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {("ai", "ai"): 3, ("ai", "human"): 2, ("human", "ai"): 1, ("human", "human"): 2}
    assert tuple(metrics.confusion_counts(df, "human").first()) == (2, 2, 1, 3)
    assert tuple(metrics.confusion_counts(df, "ai").first()) == (3, 1, 2, 2)


def test_empty_and_one_class(spark):
    empty = _scored(spark, [])
    assert metrics.accuracy(empty).first()["accuracy"] is None
    one = _scored(spark, [(0, 0, 1.0), (0, 1, 2.0)])
    assert metrics.roc_auc(one, "human").first()["roc_auc"] is None


def _brute_auc(rows, positive=1):
    pos = [s for a, _, s in rows if a == positive]
    neg = [s for a, _, s in rows if a != positive]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.random() < 0.3, 0, float(rnd.randint(-40, 40)) / 4) for _ in range(1500)]
    rows = [(int(a), p, s) for a, p, s in rows]
    got = metrics.roc_auc(_scored(spark, rows), "human", buckets=16).first()["roc_auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)
    approx = metrics.approx_roc_auc(_scored(spark, rows), "human").first()["roc_auc_estimate"]
    assert approx == pytest.approx(got, abs=1e-9)


def test_weighted_f1_counts_unpredicted_class_as_zero(spark):
    rows = [(0, 0, 0.0), (0, 0, 0.0), (1, 0, 0.0)]
    # F1(ai) = 2*2/(2+3) = 0.8 with weight 2/3; F1(human) = 0 with weight 1/3.
    assert metrics.weighted_f1(_scored(spark, rows)).first()["f1"] == pytest.approx(0.8 * 2 / 3)


def test_summary_row_laws(spark):
    row = metrics.summary_row(_scored(spark, CASE), "human", "rule").first()
    assert row["test_rows"] == 8 and row["tp"] + row["fp"] + row["fn"] + row["tn"] == 8
    assert row["accuracy"] == round((row["tp"] + row["tn"]) / 8, 4)
