"""Laws of the detector queries over the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from raqim.operators.corpus import split_bucket
from raqim.plans import detectors


@pytest.fixture(scope="module")
def svm_rows(spark, sf001_dir):
    return {r["doc_id"]: r for r in detectors.train_svm(spark, sf001_dir).collect()}


def test_predict_corpus_agrees_with_test_predictions(spark, sf001_dir, svm_rows):
    rows = detectors.predict_corpus(spark, sf001_dir).collect()
    assert len(rows) == detectors.split_valid(spark, sf001_dir).count()
    for r in rows:
        assert (r["prediction"] == 1.0) == (r["score"] > 0)
        if r["split"] == "test":
            assert r["score"] == svm_rows[r["doc_id"]]["score"]
            assert r["predicted_label"] == svm_rows[r["doc_id"]]["predicted_label"]
    texts = {r["doc_id"]: r["text"] for r in detectors.split_valid(spark, sf001_dir).select("doc_id", "text").collect()}
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r["doc_id"]], r["score"]) == r["score"]


def test_misclassified_are_the_errors(spark, sf001_dir, svm_rows):
    wrong = detectors.misclassified_texts(spark, sf001_dir).collect()
    expected = {d for d, r in svm_rows.items() if r["predicted_label"] != r["label"]}
    assert {r["doc_id"] for r in wrong} == expected
    assert all(r["text"] is not None and r["predicted_label"] != r["label"] for r in wrong)


def test_compare_and_agreement_laws(spark, sf001_dir, svm_rows):
    n = len(svm_rows)
    rows = {r["model"]: r for r in detectors.compare_models(spark, sf001_dir).collect()}
    assert set(rows) == {"logistic", "forest", "svm"}
    for r in rows.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == n
        assert r["accuracy"] == pytest.approx(round((r["tp"] + r["tn"]) / n, 4), abs=1e-9)
    svm_acc = sum(r["predicted_label"] == r["label"] for r in svm_rows.values()) / n
    assert rows["svm"]["accuracy"] == pytest.approx(round(svm_acc, 4), abs=1e-9)
    agreement = [tuple(r) for r in detectors.model_agreement(spark, sf001_dir).orderBy("model_a", "model_b").collect()]
    assert [(a, b) for a, b, *_ in agreement] == [("forest", "logistic"), ("forest", "svm"), ("logistic", "svm")]
    assert all(rows_ == n and 0 <= agree <= n and share == pytest.approx(agree / n) for _, _, rows_, agree, share in agreement)


def test_raw_records_queries(spark, sf001_dir):
    labeled = detectors.labeled_raw_records(spark, sf001_dir)
    metrics_row = detectors.raw_to_metrics(spark, sf001_dir).first()
    test_count = labeled.filter(split_bucket() >= 85).count()
    assert metrics_row["test_rows"] == test_count
    assert metrics_row["tp"] + metrics_row["fp"] + metrics_row["fn"] + metrics_row["tn"] == test_count
    origin = detectors.detection_rate_by_origin(spark, sf001_dir).collect()
    per_origin = {r["origin"]: r["texts"] for r in labeled.groupBy("origin").count().withColumnRenamed("count", "texts").collect()}
    assert {r["origin"]: r["texts"] for r in origin} == per_origin
    assert all(r["ai_share"] == pytest.approx(r["predicted_ai"] / r["texts"]) for r in origin)
    subject = detectors.detection_rate_by_subject(spark, sf001_dir)
    assert subject.agg(F.sum("texts")).first()[0] == labeled.count()
