"""Batch jobs with command-line entry points.

Each job reads its input from a path, writes its output under another path and
returns its result as a DataFrame.  It replaces output of the same run only and
stops at a folder it did not write.  Run one with

    python -m raqim.plans.jobs <job> --input PATH --output PATH [--lexicon PATH]

Report jobs read a labelled CSV folder whose header names ``label`` and ``text``,
such as the one ``label_raw_records`` writes; model jobs read train and test
folders of the same form, such as those of ``split_corpus_files``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raqim.operators import attribution, calibration
from raqim.operators import corpus as corpus_ops
from raqim.operators import evaluation
from raqim.operators import lexicon as lex
from raqim.operators import metrics
from raqim.operators import models as mdl
from raqim.operators import stylometry as sty
from raqim.operators import vectorize as vec
from raqim.operators import words
from raqim.operators.common import count_where, spread
from raqim.plans.style import profile
from raqim.session import build_session, work_dir
from raqim.sources.csv import header_schema, read_csv, write_csv, write_report
from raqim.sources.outputs import require_writable


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("token", "pos")


def read_corpus_input(spark: SparkSession, input_path: str) -> DataFrame:
    """The labelled CSV at ``input_path`` as ``doc_id, label, text``, columns
    found by their names in the header.  A path that ends in ``.parquet`` is
    read as a Parquet table with these columns.

    The CSV is parsed once, into a table under the shared folder.  A multi-line
    CSV file is read by one task however large it is, so its rows are first
    spread over all cores.  Rows without a ``doc_id`` column get ids there, which
    every later step then sees."""
    if input_path.endswith(".parquet"):
        return spread(spark.read.parquet(input_path).select("doc_id", "label", "text"), "doc_id")
    schema = header_schema(spark, input_path)
    rows, path = spread(read_csv(spark, input_path, schema)), work_dir(spark, "corpus")
    if "doc_id" not in schema.fieldNames():
        return corpus_ops.with_doc_ids(rows.select("label", "text"), path)
    rows.select("doc_id", "label", "text").write.parquet(path)
    return spark.read.parquet(path)


def _clean_input(spark: SparkSession, input_path: str) -> DataFrame:
    return corpus_ops.clean_corpus(read_corpus_input(spark, input_path))


def _valid_input(spark: SparkSession, input_path: str) -> DataFrame:
    return corpus_ops.drop_invalid(read_corpus_input(spark, input_path))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the rows read back under its schema; the
    returned frame starts from the written files, not from the whole plan."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


# ---------------------------------------------------------------- corpus jobs


def label_raw_records(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Raw records (one original and four generated abstracts each) to a
    labelled corpus ``record_id, origin, label, text`` written as CSV."""
    raw = spark.read.format(input_format).load(input_path)
    return _write_and_read(corpus_ops.label_raw_records(raw), output_path)


def split_corpus_files(
    spark: SparkSession, input_path: str, output_path: str, columns: Sequence[str] = ("doc_id", "label", "text")
) -> DataFrame:
    """Split the valid corpus 70/15/15 by text hash and write ``train``,
    ``validation`` and ``test`` CSV folders of ``columns`` that read back unchanged."""
    split_df = corpus_ops.split_corpus(_valid_input(spark, input_path))
    staged = work_dir(spark, "split-stage")
    # Partitioned by split, so each CSV folder below reads only its own rows.
    split_df.write.partitionBy("split").parquet(staged)
    split_df = spark.read.parquet(staged)
    for name in corpus_ops.SPLITS:
        write_csv(split_df.filter(F.col("split") == name).select(*columns), _join(output_path, name))
    sizes = corpus_ops.split_sizes(split_df)
    for row in sizes.collect():
        print(f"{row['split']}\t{row['label']}\t{row['records']}")
    return split_df.select("doc_id", "label", "split")


# ---------------------------------------------------------------- report jobs


def elongation_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Distinct elongated words per label."""
    return _write_and_read(sty.elongation_vocabulary(_clean_input(spark, input_path)), output_path)


def _report(detail: DataFrame, summary: DataFrame, output_path: str) -> DataFrame:
    write_report(detail, summary, output_path)
    return read_csv(detail.sparkSession, _join(output_path, "detail"), detail.schema)


def sentence_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Sample sentences per label and prefix, plus per-label sentence totals."""
    corpus = _clean_input(spark, input_path)
    return _report(sty.sentence_samples(corpus), sty.sentence_totals(corpus), output_path)


def verb_report(spark: SparkSession, input_path: str, output_path: str, lexicon_path: str) -> DataFrame:
    """Verbs per label with document counts, plus per-label verb totals."""
    corpus, lexicon = _clean_input(spark, input_path), _read_lexicon(spark, lexicon_path)
    return _report(lex.verb_vocabulary(corpus, lexicon), lex.verb_totals(corpus, lexicon), output_path)


def dual_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Dual-suffix words per label with document counts, plus per-label totals."""
    corpus = _clean_input(spark, input_path)
    return _report(sty.dual_vocabulary(corpus), sty.dual_totals(corpus), output_path)


def entity_report(spark: SparkSession, input_path: str, output_path: str, lexicon_path: str) -> DataFrame:
    """Proper nouns per label with document statistics, plus diversity totals."""
    corpus, lexicon = _clean_input(spark, input_path), _read_lexicon(spark, lexicon_path)
    return _report(lex.entity_vocabulary(corpus, lexicon), lex.entity_totals(corpus, lexicon), output_path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word frequencies per label."""
    return _write_and_read(words.word_counts(_clean_input(spark, input_path), by_label=True), output_path)


def bigram_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Adjacent word-pair frequencies per label."""
    return _write_and_read(words.bigram_counts(_clean_input(spark, input_path), by_label=True), output_path)


def tfidf_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """TF-IDF fitted on the whole valid corpus; each document's token count and
    vector sample, the sample written as JSON text."""
    docs = _valid_input(spark, input_path)
    summary = vec.tfidf_summary(docs, vec.fit_tfidf(docs))
    staged = work_dir(spark, "tfidf-summary")
    summary.write.parquet(staged)
    summary = spark.read.parquet(staged)
    write_csv(summary.select("label", "word_count", F.to_json("tfidf_sample").alias("tfidf_sample")), output_path)
    return summary


# ----------------------------------------------------------------- model jobs


def _read_split(spark: SparkSession, split_path: str, name: str) -> DataFrame:
    return read_corpus_input(spark, _join(split_path, name)).dropna(subset=["label", "text"])


def _print_metrics(df: DataFrame) -> None:
    for row in df.collect():
        print("\t".join(f"{k}={v}" for k, v in row.asDict().items()))


def _fit_and_score(spark: SparkSession, split_path: str, kinds):
    train, test = _read_split(spark, split_path, "train"), _read_split(spark, split_path, "test")
    return evaluation.score_all(train, test, kinds)


def _metrics_row(scored: DataFrame, model, name: str) -> DataFrame:
    return metrics.summary_row(scored, mdl.class_labels(model)[1], name).drop("test_rows")


def logistic_baseline(spark: SparkSession, split_path: str, output_path: str) -> DataFrame:
    """Fit logistic regression on the train set, score the test set, report
    accuracy, weighted F1 and ROC AUC, and write label and prediction."""
    require_writable(spark, output_path)
    scored_all, models = _fit_and_score(spark, split_path, ["logistic"])
    scored = evaluation.one_model(scored_all, "logistic")
    report = _metrics_row(scored, models["logistic"], "logistic")
    write_csv(report, _join(output_path, "metrics"))
    _print_metrics(report)
    write_csv(scored.select("doc_id", "label", "prediction", "predicted_label"), _join(output_path, "predictions"))
    return scored


def forest_and_svm_models(spark: SparkSession, split_path: str, output_path: str) -> DataFrame:
    """Fit a random forest and a linear SVM, report metrics and write both
    sets of test predictions."""
    require_writable(spark, output_path)
    scored_all, models = _fit_and_score(spark, split_path, ["forest", "svm"])
    out = None
    for name in ("forest", "svm"):
        scored = evaluation.one_model(scored_all, name)
        report = _metrics_row(scored, models[name], name)
        write_csv(report, _join(output_path, name, "metrics"))
        _print_metrics(report)
        write_csv(scored.select("doc_id", "label", "prediction", "predicted_label"), _join(output_path, name, "predictions"))
        tagged = scored.select(F.lit(name).alias("model"), *scored.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def model_evaluation(spark: SparkSession, split_path: str, output_path: str) -> DataFrame:
    """Fit all three detectors on one feature table and report accuracy,
    weighted F1, ROC AUC and named confusion cells for each."""
    require_writable(spark, output_path)
    scored_all, models = _fit_and_score(spark, split_path, list(mdl.DETECTORS))
    rows = evaluation.comparison(scored_all, models)
    write_csv(rows, output_path)
    _print_metrics(rows)
    return read_csv(spark, output_path, rows.schema)


def train_detector(spark: SparkSession, split_path: str, output_path: str, kind: str = "svm") -> DataFrame:
    """Fit one detector on the train set and save the whole fitted pipeline
    (features, classifier and label names) at ``output_path`` for the
    streaming job; returns its test-set predictions."""
    require_writable(spark, output_path)
    train, test = _read_split(spark, split_path, "train"), _read_split(spark, split_path, "test")
    model = mdl.fit_detector(train, kind)
    mdl.save_model(model, output_path)
    return mdl.predict(mdl.load_model(output_path), test)


def evaluate_and_save(spark: SparkSession, split_path: str, metrics_path: str, model_path: str) -> DataFrame:
    """Fit all three detectors on the train set, report their test metrics and
    save the linear SVM."""
    scored_all, models = _fit_and_score(spark, split_path, list(mdl.DETECTORS))
    rows = _write_and_read(evaluation.comparison(scored_all, models), metrics_path)
    _print_metrics(rows)
    mdl.save_model(models["svm"], model_path)
    return rows


def rate_by_origin(scored: DataFrame, machine_label: str = "ai") -> DataFrame:
    """Per source column: texts scored, how many judged machine-written, share."""
    agg = scored.groupBy("origin").agg(
        F.count(F.lit(1)).alias("texts"), count_where(F.col("predicted_label") == machine_label).alias("predicted_ai")
    )
    return agg.select("origin", "texts", "predicted_ai", (F.col("predicted_ai") / F.col("texts")).alias("ai_share"))


def raw_metrics(labeled: DataFrame) -> DataFrame:
    """Split labelled raw records by text hash, fit the SVM on the train part
    and report its test metrics in one row."""
    spark = labeled.sparkSession
    split_df = corpus_ops.split_corpus(labeled)
    model = mdl.fit_detector(split_df.filter(F.col("split") == "train"), "svm")
    staged = work_dir(spark, "raw-test-scores")
    mdl.predict(model, split_df.filter(F.col("split") == "test"), keep=("label",)).write.parquet(staged)
    return metrics.summary_row(spark.read.parquet(staged), mdl.class_labels(model)[1])


def raw_to_metrics(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Raw records to labelled corpus, hash split, SVM fit on train and its test
    metrics, in one run."""
    labeled = label_raw_records(spark, input_path, _join(output_path, "labeled"), input_format)
    report = raw_metrics(labeled)
    write_csv(report, _join(output_path, "metrics"))
    _print_metrics(report)
    return read_csv(spark, _join(output_path, "metrics"), report.schema)


# ------------------------------------------------------------- detector studies


def _part(split_df: DataFrame, name: str) -> DataFrame:
    return split_df.filter(F.col("split") == name)


def false_alarm_threshold(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Decision thresholds of the linear SVM that accuse at most 1, 10 and 50 in
    a thousand human authors of the validation set, and what they catch."""
    require_writable(spark, output_path)
    split_df = corpus_ops.split_corpus(_valid_input(spark, input_path))
    model = mdl.fit_detector(_part(split_df, "train"), "svm")
    staged = work_dir(spark, "held-out-scores")
    held_out = mdl.predict(model, split_df.filter(F.col("split") != "train"), keep=("label", "split"))
    held_out.withColumn("score", mdl.score_toward(model, "ai")).write.parquet(staged)
    return _write_and_read(metrics.false_alarm_thresholds(spark.read.parquet(staged)), output_path)


def feature_set_comparison(spark: SparkSession, input_path: str, output_path: str, lexicon_path: str) -> DataFrame:
    """Test metrics of the linear SVM on style features, on words and on both."""
    require_writable(spark, output_path)
    corpus = _clean_input(spark, input_path)
    features = ["sentences", "elongations", "duals", "verbs", "diversity_ratio"]
    styled = corpus.join(profile(corpus, _read_lexicon(spark, lexicon_path)).select("doc_id", *features), "doc_id")
    staged = work_dir(spark, "styled-corpus")
    corpus_ops.split_corpus(styled).write.parquet(staged)
    split_df = spark.read.parquet(staged)
    return _write_and_read(evaluation.compare_feature_sets(_part(split_df, "train"), _part(split_df, "test"), features), output_path)


def unseen_generator_test(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Leave out each generator of the raw records in turn, fit the linear SVM on
    the others and report how well it recognises the one it never saw."""
    require_writable(spark, output_path)
    staged = work_dir(spark, "labeled-records")
    labeled = corpus_ops.label_raw_records(spark.read.format(input_format).load(input_path))
    corpus_ops.split_corpus(labeled).write.parquet(staged)
    generated = [column for column, label in corpus_ops.RAW_TEXT_LABELS.items() if label == "ai"]
    return _write_and_read(evaluation.leave_one_origin_out(spark.read.parquet(staged), generated), output_path)


def record_split_test(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Split the raw records' texts by text and by whole records, and compare the
    linear SVM's test results: the difference is what it owes to having seen other texts
    of the same record."""
    require_writable(spark, output_path)
    staged = work_dir(spark, "labeled-records")
    corpus_ops.label_raw_records(spark.read.format(input_format).load(input_path)).write.parquet(staged)
    return _write_and_read(evaluation.compare_splits(spark.read.parquet(staged)), output_path)


def language_model_detector(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Judge each test text by which label's word-pair model it surprises less."""
    require_writable(spark, output_path)
    split_df = corpus_ops.split_corpus(_clean_input(spark, input_path))
    return _write_and_read(attribution.language_model_verdicts(_part(split_df, "train"), _part(split_df, "test")), output_path)


def detector_confidence(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Test metrics of the three detectors, each with the range in which it would
    lie for 95 % of test sets drawn like this one."""
    require_writable(spark, output_path)
    split_df = corpus_ops.split_corpus(_valid_input(spark, input_path))
    scored_all, models = evaluation.score_all(_part(split_df, "train"), _part(split_df, "test"))
    out = None
    for name, model in models.items():
        ranges = calibration.confidence_ranges(evaluation.one_model(scored_all, name), mdl.class_labels(model)[1])
        rows = ranges.select(F.lit(name).alias("model"), "*")
        out = rows if out is None else out.unionByName(rows)
    return _write_and_read(out, output_path)


def calibrated_scores(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Test texts with the linear SVM's margin toward machine-written text, and the
    probability that it stands for among the validation texts."""
    require_writable(spark, output_path)
    split_df = corpus_ops.split_corpus(_valid_input(spark, input_path))
    model = mdl.fit_detector(_part(split_df, "train"), "svm")
    held_out = mdl.predict(model, split_df.filter(F.col("split") != "train"), keep=("doc_id", "label", "split"))
    staged = work_dir(spark, "held-out-scores")
    held_out.select("doc_id", "label", "split", mdl.score_toward(model, "ai").alias("machine_score")).write.parquet(staged)
    scores = spark.read.parquet(staged)
    judged = calibration.calibrate(_part(scores, "validation"), _part(scores, "test"), "ai", "machine_score")
    return _write_and_read(judged.drop("split").withColumnRenamed("probability", "probability_ai"), output_path)


# ------------------------------------------------------------- command line

_CSV_JOBS = {
    "elongation_report": elongation_report,
    "sentence_report": sentence_report,
    "dual_report": dual_report,
    "word_count_job": word_count_job,
    "bigram_job": bigram_job,
    "tfidf_report": tfidf_report,
    "split_corpus_files": split_corpus_files,
    "logistic_baseline": logistic_baseline,
    "forest_and_svm_models": forest_and_svm_models,
    "model_evaluation": model_evaluation,
    "label_raw_records": label_raw_records,
    "raw_to_metrics": raw_to_metrics,
    "train_detector": train_detector,
    "false_alarm_threshold": false_alarm_threshold,
    "unseen_generator_test": unseen_generator_test,
    "language_model_detector": language_model_detector,
    "record_split_test": record_split_test,
    "detector_confidence": detector_confidence,
    "calibrated_scores": calibrated_scores,
}
_LEXICON_JOBS = {"verb_report": verb_report, "entity_report": entity_report, "feature_set_comparison": feature_set_comparison}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m raqim.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*_CSV_JOBS, *_LEXICON_JOBS]))
    parser.add_argument("--input", required=True, help="input folder or file")
    parser.add_argument("--output", required=True, help="new output folder (an existing one is left alone and the job stops)")
    parser.add_argument("--lexicon", help="Parquet lexicon (token, pos) for jobs that look words up")
    parser.add_argument("--kind", choices=mdl.DETECTORS, default="svm", help="detector for train_detector")
    parser.add_argument("--master", help="Spark master URL when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"raqim-{args.job}", args.master)
    if args.job in _LEXICON_JOBS:
        if not args.lexicon:
            parser.error(f"{args.job} needs --lexicon")
        result = _LEXICON_JOBS[args.job](spark, args.input, args.output, args.lexicon)
    elif args.job == "train_detector":
        result = train_detector(spark, args.input, args.output, args.kind)
    else:
        result = _CSV_JOBS[args.job](spark, args.input, args.output)
    print(f"{args.job}: {result.count()} rows", file=sys.stderr)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

