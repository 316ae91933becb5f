"""Detector queries: label indexing, the three classifiers on the hash split,
scoring, model comparison and agreement, saved-model scoring and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raqim.operators import corpus as corpus_ops
from raqim.operators import evaluation, explain
from raqim.operators import models as mdl
from raqim.operators.common import count_where
from raqim.plans import jobs
from raqim.plans.corpus import SPLIT_CORPUS_SQL
from raqim.plans.inputs import SQL_SPACE, valid
from raqim.session import work_dir
from raqim.sources.tables import read_table, table_path


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled rows with their hash split."""
    return corpus_ops.split_corpus(valid(spark, data_dir))


def split_part(split_df: DataFrame, name: str) -> DataFrame:
    """The rows of one split (``train``, ``validation`` or ``test``)."""
    return split_df.filter(F.col("split") == name)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels numbered by falling frequency."""
    return mdl.label_index(split_part(split_valid(spark, data_dir), "train"))


LABEL_INDEX_SQL = (
    "SELECT label, records, CAST(row_number() OVER (ORDER BY records DESC, label) - 1 AS DOUBLE) AS label_index "
    f"FROM (SELECT label, CAST(count(*) AS BIGINT) AS records FROM ({SPLIT_CORPUS_SQL}) WHERE split = 'train' GROUP BY label)"
)


def train_and_predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Fit detector ``kind`` on the train split and score the test split."""
    split_df = split_valid(spark, data_dir)
    model = mdl.fit_detector(split_part(split_df, "train"), kind)
    return mdl.predict(model, split_part(split_df, "test"))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_predict(spark, data_dir, "logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_predict(spark, data_dir, "forest")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_predict(spark, data_dir, "svm")


def predict_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid row scored by the linear SVM fitted on the train split."""
    split_df = split_valid(spark, data_dir)
    model = mdl.fit_detector(split_part(split_df, "train"), "svm")
    return mdl.predict(model, split_df, keep=("doc_id", "label", "split"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the three detectors fitted on one shared split."""
    split_df = split_valid(spark, data_dir)
    return evaluation.compare_models(split_part(split_df, "train"), split_part(split_df, "test"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of detectors predicts the same label on the test split."""
    split_df = split_valid(spark, data_dir)
    return evaluation.model_agreement(split_part(split_df, "train"), split_part(split_df, "test"))


def misclassified_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows the linear SVM gets wrong, with their text, for error analysis."""
    split_df = split_valid(spark, data_dir)
    model = mdl.fit_detector(split_part(split_df, "train"), "svm")
    scored = mdl.predict(model, split_part(split_df, "test"), keep=("doc_id", "label", "text"))
    return scored.filter(F.col("predicted_label") != F.col("label")).select(
        "doc_id", "label", "predicted_label", "score", "text"
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the SVM, save it whole, load it in a fresh session and score the
    test split with the loaded model."""
    split_df = split_valid(spark, data_dir)
    path = work_dir(spark, "svm-model")
    mdl.save_model(mdl.fit_detector(split_part(split_df, "train"), "svm"), path)
    fresh = spark.newSession()
    loaded = mdl.load_model(path)
    return mdl.predict(loaded, split_part(split_valid(fresh, data_dir), "test"))


def labeled_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.label_raw_records(read_table(spark, data_dir, "abstract_records"))


def detection_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw abstract with the saved SVM (fitted on the labelled
    corpus) and report the share judged machine-written per source column."""
    split_df = split_valid(spark, data_dir)
    path = work_dir(spark, "svm-model")
    mdl.save_model(mdl.fit_detector(split_part(split_df, "train"), "svm"), path)
    scored = mdl.predict(mdl.load_model(path), labeled_raw_records(spark, data_dir), keep=("origin",))
    return jobs.rate_by_origin(scored)


def raw_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw records to the linear detector's test metrics in one run."""
    return jobs.raw_to_metrics(spark, f"{data_dir.rstrip('/')}/abstract_records.parquet", work_dir(spark, "raw-to-metrics"))


def label_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records turned into a labelled corpus, written as CSV by the job."""
    return jobs.label_raw_records(spark, f"{data_dir.rstrip('/')}/abstract_records.parquet", work_dir(spark, "raw-labeled"))



LABEL_RAW_RECORDS_SQL = (
    "SELECT DISTINCT record_id, origin, CASE WHEN origin = 'original_abstract' THEN 'human' ELSE 'ai' END AS label, "
    f"t AS text FROM (SELECT record_id, origin, trim(trim(text, '{SQL_SPACE}'), '\"') AS t FROM "
    "(UNPIVOT (SELECT record_id, original_abstract, generated_a, generated_b, generated_c, generated_d "
    "FROM abstract_records) ON original_abstract, generated_a, generated_b, generated_c, generated_d "
    "INTO NAME origin VALUE text)) WHERE t IS NOT NULL AND t <> ''"
)


def detection_rate_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of study and source kind (original or generated), how many raw
    abstracts the saved SVM judges machine-written."""
    split_df = split_valid(spark, data_dir)
    path = work_dir(spark, "svm-model")
    mdl.save_model(mdl.fit_detector(split_part(split_df, "train"), "svm"), path)
    raw = corpus_ops.label_raw_records(read_table(spark, data_dir, "abstract_records"), keep=("subject",))
    scored = mdl.predict(mdl.load_model(path), raw, keep=("subject", "label"))
    agg = scored.groupBy("subject", "label").agg(
        F.count(F.lit(1)).alias("texts"), count_where(F.col("predicted_label") == "ai").alias("predicted_ai")
    )
    return agg.select("subject", "label", "texts", "predicted_ai", (F.col("predicted_ai") / F.col("texts")).alias("ai_share"))


def false_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision thresholds that rarely accuse human authors, and what they catch."""
    return jobs.false_alarm_threshold(spark, table_path(data_dir, "labeled_texts"), work_dir(spark, "thresholds"))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stylometric features add to the words of a text."""
    return jobs.feature_set_comparison(
        spark, table_path(data_dir, "labeled_texts"), work_dir(spark, "feature-sets"), table_path(data_dir, "morph_lexicon")
    )


def unseen_generator_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the detector recognises each generator when it never saw it."""
    return jobs.unseen_generator_test(spark, table_path(data_dir, "abstract_records"), work_dir(spark, "unseen-generators"))


def language_model_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test texts judged by two word-pair language models."""
    return jobs.language_model_detector(spark, table_path(data_dir, "labeled_texts"), work_dir(spark, "language-models"))


def verdict_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each word of the test texts adds to the linear detector's score."""
    split_df = split_valid(spark, data_dir)
    model = mdl.fit_detector(split_part(split_df, "train"), "svm")
    return explain.verdict_words(model, split_part(split_df, "test"))


def detector_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detectors' test metrics with their confidence ranges."""
    return jobs.detector_confidence(spark, table_path(data_dir, "labeled_texts"), work_dir(spark, "confidence"))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear detector's test scores as probabilities."""
    return jobs.calibrated_scores(spark, table_path(data_dir, "labeled_texts"), work_dir(spark, "calibrated-scores"))


def record_split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the detector's test result owes to texts of the same record in training."""
    return jobs.record_split_test(spark, table_path(data_dir, "abstract_records"), work_dir(spark, "record-split"))
