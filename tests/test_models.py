"""Detector laws, saving and loading, and quality at the larger scale."""

import pytest
from pyspark.sql import functions as F

from raqim.operators import corpus as corpus_ops
from raqim.operators import metrics
from raqim.operators import models as mdl
from raqim.operators.explain import verdict_words


def _split(spark, data_dir):
    return corpus_ops.split_corpus(corpus_ops.drop_invalid(spark.read.parquet(f"{data_dir}/labeled_texts.parquet")))


@pytest.fixture(scope="module")
def fitted(spark, sf001_dir):
    split_df = _split(spark, sf001_dir)
    models = mdl.fit_detectors(split_df.filter(F.col("split") == "train"))
    return split_df, models


def test_label_index_matches_string_indexer(spark, fitted):
    split_df, models = fitted
    train = split_df.filter(F.col("split") == "train")
    ours = [r["label"] for r in mdl.label_index(train).orderBy("label_index").collect()]
    assert ours == mdl.class_labels(models["svm"]) == list(mdl.fit_label_indexer(train).labels)


@pytest.mark.parametrize("kind", ["logistic", "forest", "svm"])
def test_prediction_laws(spark, fitted, kind):
    split_df, models = fitted
    test = split_df.filter(F.col("split") == "test")
    scored = mdl.predict(models[kind], test).collect()
    labels = mdl.class_labels(models[kind])
    assert len(scored) == test.count()
    cut = 25.0 if kind == "forest" else 0.0
    for row in scored:
        assert row["predicted_label"] == labels[int(row["prediction"])]
        assert (row["prediction"] == 1.0) == (row["score"] > cut)
        if kind == "forest":
            assert 0.0 <= row["score"] <= 50.0
    again = {r["doc_id"]: tuple(r) for r in mdl.predict(models[kind], test.repartition(5)).collect()}
    assert again == {r["doc_id"]: tuple(r) for r in scored}


def test_predict_many_equals_single(spark, fitted):
    split_df, models = fitted
    test = split_df.filter(F.col("split") == "test")
    many = {r["doc_id"]: r for r in mdl.predict_many(models, test).collect()}
    for name, model in models.items():
        for row in mdl.predict(model, test).collect():
            assert many[row["doc_id"]][f"{name}_score"] == row["score"]
            assert many[row["doc_id"]][f"{name}_predicted_label"] == row["predicted_label"]


def test_saved_model_scores_identically(spark, fitted, tmp_path):
    split_df, models = fitted
    test = split_df.filter(F.col("split") == "test")
    path = str(tmp_path / "svm")
    mdl.save_model(models["svm"], path)
    mdl.save_model(models["svm"], path)
    loaded = mdl.load_model(path)
    assert sorted(mdl.predict(loaded, test).collect()) == sorted(mdl.predict(models["svm"], test).collect())
    unlabelled = test.select("doc_id", "text")
    assert mdl.predict(loaded, unlabelled, keep=("doc_id",)).count() == test.count()


def test_single_class_training_is_rejected(spark):
    rows = spark.createDataFrame([(1, "ai", "a b"), (2, "ai", "c")], "doc_id long, label string, text string")
    with pytest.raises(ValueError):
        mdl.fit_detectors(rows)


def test_quality_at_larger_scale(spark, sf01_dir):
    split_df = _split(spark, sf01_dir)
    test = split_df.filter(F.col("split") == "test")
    assert test.count() >= 1000
    models = mdl.fit_detectors(split_df.filter(F.col("split") == "train"))
    scored = mdl.predict_many(models, test).cache()
    floors = {"logistic": (0.85, 0.85), "svm": (0.85, 0.85), "forest": (0.0, 0.60)}
    for name, (acc_floor, auc_floor) in floors.items():
        one = scored.select(
            "label", F.col(f"{name}_predicted_label").alias("predicted_label"), F.col(f"{name}_score").alias("score")
        )
        positive = mdl.class_labels(models[name])[1]
        assert metrics.accuracy(one).first()[0] >= acc_floor
        assert metrics.roc_auc(one, positive).first()[0] >= auc_floor
    scored.unpersist()


def test_fits_do_not_depend_on_partitions(spark):
    rows = [(i, "ai" if i % 3 else "human", f"نص {i % 7} {i % 11} " + ("آلي" if i % 3 and i % 5 else "قلمين")) for i in range(300)]
    train = spark.createDataFrame(rows, "doc_id long, label string, text string")
    scores = [
        sorted(map(tuple, mdl.predict(mdl.fit_detector(train.repartition(n), "forest"), train).collect())) for n in (4, 8)
    ]
    assert scores[0] == scores[1]


def test_fits_use_a_bounded_share(spark):
    rows = [(i, "ai" if i % 2 else "human", f"نص {i}") for i in range(2000)]
    train = spark.createDataFrame(rows, "doc_id long, label string, text string")
    chosen, every = mdl.fitting_rows(train, max_rows=500)
    assert 350 < chosen.count() < 650 and every.count() == 2000
    model = mdl.fit_detectors(train, ["forest"], max_rows=500)["forest"]
    assert mdl.predict(model, train).count() == 2000


def test_labels_are_numbered_from_all_rows(spark):
    # Of the rarer label just those rows are there that a quarter of the hashes draws.
    rows = [(i, label, f"نص {i % 9}") for i in range(800) for label in ("ai", "human") if label == "ai" or i < 400]
    drawn = F.pmod(F.xxhash64("doc_id", "label", "text"), F.lit(1_000_000)) < 250_000
    train = spark.createDataFrame(rows, "doc_id long, label string, text string").where(drawn | (F.col("label") == "human"))
    common = train.where("label = 'human'").count()
    assert common > train.where("label = 'ai'").count()
    model = mdl.fit_detectors(train, ["forest"], max_rows=train.count() // 4)["forest"]
    assert mdl.class_labels(model) == [row.label for row in mdl.label_index(train).orderBy("label_index").collect()] == ["human", "ai"]


def test_idf_covers_rows_the_classifier_leaves_out(spark, small_dir):
    train = _split(spark, small_dir).filter(F.col("split") == "train")
    model = mdl.fit_detectors(train, ["logistic"], num_features=100, max_rows=train.count() // 2)["logistic"]
    assert model.stages[2].numDocs == train.count()


def test_shares_of_words_add_up_to_the_score(spark):
    rows = [(i, "ai" if i % 3 else "human", f"كلمة {'آلة' if i % 3 else 'إنسان'}  نص{i % 7} نص{i % 7} ") for i in range(120)]
    docs = spark.createDataFrame([*rows, (200, "ai", ""), (201, "ai", " ")], "doc_id long, label string, text string")
    model = mdl.fit_detector(docs, "svm", num_features=20)  # few buckets, so that words share them
    scores = {row.doc_id: row.score for row in mdl.predict(model, docs).collect()}
    words = verdict_words(model, docs).collect()
    by_text = {}
    for row in words:
        by_text.setdefault(row.doc_id, []).append(row)
    for doc_id, found in by_text.items():
        assert sum(row.share for row in found) + found[0].intercept == pytest.approx(scores[doc_id]) == found[0].score
    assert {row.token: row.occurrences for row in by_text[1]} == {"كلمة": 1, "آلة": 1, "": 1, "نص1": 2}
    assert len({(row.bucket, round(row.share / row.occurrences, 12)) for row in words}) == len({row.bucket for row in words})


def test_larger_training_sets_get_more_partitions(spark):
    train = spark.range(35_000).selectExpr("'ai' AS label", "cast(id AS string) AS text")
    chosen, _ = mdl.fitting_rows(train, partitions=2)
    assert chosen.rdd.getNumPartitions() == 4
    assert mdl.fitting_rows(train.limit(100), partitions=2)[0].rdd.getNumPartitions() == 2
