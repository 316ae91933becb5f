"""Fitting several detectors on one split and comparing them on its test rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from raqim.operators import metrics
from raqim.operators import models as mdl
from raqim.operators.common import count_where
from raqim.operators.corpus import split_corpus
from raqim.operators.vectorize import hashing_tf, tokenizer
from raqim.session import work_dir


def score_all(
    train: DataFrame, test: DataFrame, kinds: Sequence[str] = mdl.DETECTORS, keep: Sequence[str] = ("doc_id", "label")
):
    """Fit ``kinds`` on ``train`` (features computed once), score ``test`` with
    all of them in one pass, and write the scores under the shared folder.
    Returns the scores read back and the fitted models."""
    spark = train.sparkSession
    models = mdl.fit_detectors(train, kinds)
    path = work_dir(spark, "test-scores")
    mdl.predict_many(models, test, keep).write.parquet(path)
    return spark.read.parquet(path), models


def one_model(scored_all: DataFrame, name: str, keep: Sequence[str] = ("doc_id", "label")) -> DataFrame:
    """The columns of detector ``name`` from a ``predict_many`` table."""
    return scored_all.select(
        *keep,
        F.col(f"{name}_prediction").alias("prediction"),
        F.col(f"{name}_predicted_label").alias("predicted_label"),
        F.col(f"{name}_score").alias("score"),
    )


def comparison(scored_all: DataFrame, models: dict) -> DataFrame:
    """One metrics row per detector (``model, accuracy, f1, roc_auc, tp, fp,
    fn, tn``); each detector's positive class is its class index 1."""
    rows = None
    for name, model in models.items():
        positive = mdl.class_labels(model)[1]
        row = metrics.summary_row(one_model(scored_all, name), positive, name).drop("test_rows")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def compare_models(train: DataFrame, test: DataFrame, kinds: Sequence[str] = mdl.DETECTORS) -> DataFrame:
    """Fit the detectors on ``train`` and report their ``test`` metrics side by side."""
    scored_all, models = score_all(train, test, kinds)
    return comparison(scored_all, models)


def agreement(scored_all: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each unordered pair of detectors (first name lower): test rows,
    rows where both predict the same label, and that share."""
    names = sorted(names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    agg = scored_all.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            count_where(F.col(f"{a}_predicted_label") == F.col(f"{b}_predicted_label")).alias(f"{a}__{b}")
            for a, b in pairs
        ],
    )
    cells = [
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"{a}__{b}").alias("agree"))
        for a, b in pairs
    ]
    return agg.select("rows", F.inline(F.array(*cells))).select(
        "model_a",
        "model_b",
        "rows",
        "agree",
        F.when(F.col("rows") > 0, F.col("agree") / F.col("rows")).alias("agreement"),
    )


def model_agreement(train: DataFrame, test: DataFrame, kinds: Sequence[str] = mdl.DETECTORS) -> DataFrame:
    """Fit the detectors on ``train`` and measure pairwise agreement on ``test``."""
    scored_all, models = score_all(train, test, kinds)
    return agreement(scored_all, list(models))


def _together(spark, work: Callable, items: Sequence[str]) -> list:
    """``work`` on each of a few ``items`` from concurrent threads: fits are chains
    of small jobs, which then share the cluster."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def compare_feature_sets(train: DataFrame, test: DataFrame, style: Sequence[str], positive: str = "human") -> DataFrame:
    """What the numeric ``style`` columns add to the words of a text: the test
    metrics of a linear SVM on style alone, on TF-IDF alone and on both, as
    ``features, test_rows, accuracy, f1, roc_auc``.  The SVM standardises its
    features, so their scales don't matter."""
    spark = train.sparkSession
    chosen, every = mdl.fitting_rows(train)
    labels = mdl.fit_label_indexer(every)
    features = Pipeline(
        stages=[
            tokenizer(),
            hashing_tf(),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorAssembler(inputCols=list(style), outputCol="style"),
            VectorAssembler(inputCols=["tfidf", "style"], outputCol="both"),
        ]
    ).fit(every)
    sets = ("style", "tfidf", "both")
    table = features.transform(labels.transform(chosen)).select("label_index", *sets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = table.count()
        narrow = table.coalesce(max(1, min(mdl.FIT_PARTITIONS, -(-rows // mdl.LINEAR_ROWS_PER_TASK))))
        fitted = _together(spark, lambda name: mdl.classifier("svm").setFeaturesCol(name).fit(narrow), sets)
    finally:
        table.unpersist()
    naming = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    models = {name: PipelineModel(stages=[*features.stages, model, naming]) for name, model in zip(sets, fitted)}
    path = work_dir(spark, "feature-set-scores")
    mdl.predict_many(models, test, keep=("label",)).write.parquet(path)
    scored_all, out = spark.read.parquet(path), None
    for name, model in models.items():
        scored = one_model(scored_all, name, keep=("label",)).withColumn("score", mdl.score_toward(model, positive))
        row = spark.range(1).select(
            F.lit(name).alias("features"),
            scored.agg(F.count("*")).scalar().alias("test_rows"),
            metrics.accuracy(scored).scalar().alias("accuracy"),
            metrics.weighted_f1(scored).scalar().alias("f1"),
            metrics.roc_auc(scored, positive).scalar().alias("roc_auc"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def leave_one_origin_out(
    split_df: DataFrame, generated: Sequence[str], original: str = "original_abstract", machine: str = "ai"
) -> DataFrame:
    """Whether a detector recognises texts of a generator it never saw.

    ``split_df`` holds ``origin, label, text, split``.  For each origin in
    ``generated`` a linear SVM, its label index and its IDF are fitted on the
    train rows of all others; it then scores the test rows of that origin and of
    ``original``.  Returns ``origin, test_human, test_ai, false_alarms, detected,
    roc_auc``."""
    spark = split_df.sparkSession

    def leave_out(origin: str) -> DataFrame:
        model = mdl.fit_detector(split_df.filter((F.col("split") == "train") & (F.col("origin") != origin)), "svm")
        test = split_df.filter((F.col("split") == "test") & F.col("origin").isin(origin, original))
        path = work_dir(spark, "left-out-scores")
        mdl.predict(model, test, keep=("label",)).withColumn("score", mdl.score_toward(model, machine)).write.parquet(path)
        scored = spark.read.parquet(path)
        is_machine, accused = F.col("label") == machine, F.col("predicted_label") == machine
        area = metrics.roc_auc(scored, machine).scalar()
        return scored.agg(
            count_where(~is_machine).alias("test_human"),
            count_where(is_machine).alias("test_ai"),
            count_where(~is_machine & accused).alias("false_alarms"),
            count_where(is_machine & accused).alias("detected"),
        ).select(F.lit(origin).alias("origin"), "*", area.alias("roc_auc"))

    first, *rest = _together(spark, leave_out, generated)
    for row in rest:
        first = first.unionByName(row)
    return first


def compare_splits(labeled: DataFrame, record: str = "record_id", positive: str = "human") -> DataFrame:
    """How much a detector's test result owes to texts of the same record in training.

    ``labeled`` holds ``label, text`` and the column ``record``.  It is split once by
    text and once by whole records, and each time a linear SVM is fitted on the train
    rows and scores the test rows: ``split_by`` (``text`` or ``record``),
    ``train_rows, test_rows``, the test rows whose record or text training has too
    (``shared_records``, ``shared_texts``), ``accuracy, f1, roc_auc``.  Pass a
    written table, as it is read several times."""
    spark = labeled.sparkSession

    def split_by(name: str) -> DataFrame:
        split_df = split_corpus(labeled, by=record if name == "record" else "text")
        train, test = (split_df.filter(F.col("split") == part) for part in ("train", "test"))
        model = mdl.fit_detector(train, "svm")
        path = work_dir(spark, "split-scores")
        mdl.predict(model, test, keep=("label",)).withColumn("score", mdl.score_toward(model, positive)).write.parquet(path)
        scored = spark.read.parquet(path)

        def shared(column: str) -> DataFrame:
            return test.join(train.select(column).distinct(), column, "left_semi")

        counted = {"train_rows": train, "test_rows": test, "shared_records": shared(record), "shared_texts": shared("text")}
        return spark.range(1).select(
            F.lit(name).alias("split_by"),
            *[rows.agg(F.count("*")).scalar().alias(column) for column, rows in counted.items()],
            metrics.accuracy(scored).scalar().alias("accuracy"),
            metrics.weighted_f1(scored).scalar().alias("f1"),
            metrics.roc_auc(scored, positive).scalar().alias("roc_auc"),
        )

    by_text, by_record = _together(spark, split_by, ("text", "record"))
    return by_text.unionByName(by_record)
