"""The command-line jobs on a small made-up labelled CSV."""

import glob
import os

import pytest

from raqim.plans import jobs
from raqim.sources.csv import LABELED_SCHEMA, read_csv, write_csv
from raqim.streaming import jobs as stream_jobs
from tests.conftest import corpus_frame

# Made-up labelled rows; texts are nonsense built from the style rules.
ROWS = [
    (1, "ai", "كتابان قلمين. جمـــيل!"),
    (2, " human ", '"نص، بسيط. ثم نهاية"'),
    (3, "ai", "Mark ran Cairo."),
    (4, "other", "x"),
    (5, "human", None),
]


def _input(spark, tmp_path):
    path = str(tmp_path / "labeled")
    write_csv(corpus_frame(spark, ROWS).repartition(2), path)
    return path


def test_report_jobs_write_detail_and_summary(spark, tmp_path):
    src, out = _input(spark, tmp_path), str(tmp_path / "dual")
    detail = jobs.dual_report(spark, src, out)
    assert sorted(tuple(r) for r in detail.collect()) == sorted([("ai", 2, "كتابان"), ("ai", 2, "قلمين")])
    summary_schema = spark.createDataFrame([], "label string, total_dual_words long, weighted_total long").schema
    summary = read_csv(spark, out + "/summary", summary_schema)
    assert sorted(tuple(r) for r in summary.collect()) == [("ai", 2, 4), ("human", 0, 0)]
    jobs.dual_report(spark, src, out)
    assert len(glob.glob(out + "/detail/*.csv")) >= 1


def test_main_runs_a_job(spark, tmp_path):
    src, out = _input(spark, tmp_path), str(tmp_path / "words")
    assert jobs.main(["word_count_job", "--input", src, "--output", out]) == 0
    assert os.path.isdir(out)


def test_split_files_read_back(spark, tmp_path):
    src, out = _input(spark, tmp_path), str(tmp_path / "split")
    split = {r["doc_id"]: r["split"] for r in jobs.split_corpus_files(spark, src, out).collect()}
    back = {}
    for name in ("train", "validation", "test"):
        for row in read_csv(spark, f"{out}/{name}", LABELED_SCHEMA).collect():
            back[row["doc_id"]] = (name, row["label"], row["text"])
    assert set(back) == set(split) == {1, 3}
    assert back[1][2] == ROWS[0][2] and back[1][0] == split[1]


def test_tfidf_report_matches_summary(spark, tmp_path):
    from raqim.operators import vectorize as vec
    from raqim.operators.corpus import drop_invalid

    src, out = _input(spark, tmp_path), str(tmp_path / "tfidf")
    got = {r["doc_id"]: (r["word_count"], r["tfidf_sample"]) for r in jobs.tfidf_report(spark, src, out).collect()}
    docs = drop_invalid(corpus_frame(spark, ROWS))
    expected = {r["doc_id"]: (r["word_count"], r["tfidf_sample"]) for r in vec.tfidf_summary(docs, vec.fit_tfidf(docs)).collect()}
    assert got == expected
    written = spark.read.csv(out, header=True)
    assert written.columns == ["label", "word_count", "tfidf_sample"] and written.count() == len(expected)


def test_label_raw_records_command(spark, tmp_path):
    raw = spark.createDataFrame(
        [(7, "bio", ' "orig" ', "gen", None, "", "d")],
        "record_id bigint, subject string, original_abstract string, generated_a string, "
        "generated_b string, generated_c string, generated_d string",
    )
    src, out = str(tmp_path / "raw"), str(tmp_path / "labeled")
    raw.write.parquet(src)
    assert jobs.main(["label_raw_records", "--input", src, "--output", out]) == 0
    schema = spark.createDataFrame([], "record_id long, origin string, label string, text string").schema
    got = sorted(tuple(r) for r in read_csv(spark, out, schema).collect())
    assert got == [(7, "generated_a", "ai", "gen"), (7, "generated_d", "ai", "d"), (7, "original_abstract", "human", "orig")]



def test_train_detector_saves_a_loadable_model(spark, tmp_path):
    from raqim.operators.models import load_model, predict

    rows = [(i, "ai" if i % 3 else "human", ("نص آلي " if i % 3 else "كتابان قلمين ") * (1 + i % 4)) for i in range(60)]
    src = str(tmp_path / "labeled")
    write_csv(corpus_frame(spark, rows), src)
    split_dir, model_dir = str(tmp_path / "split"), str(tmp_path / "model")
    jobs.split_corpus_files(spark, src, split_dir)
    assert jobs.main(["train_detector", "--input", split_dir, "--output", model_dir, "--kind", "logistic"]) == 0
    test = read_csv(spark, split_dir + "/test", LABELED_SCHEMA)
    scored = predict(load_model(model_dir), test).collect()
    assert len(scored) == test.count() and all(r["predicted_label"] in ("ai", "human") for r in scored)



def test_plain_label_text_input(spark, tmp_path):
    # A made-up CSV in the two-column layout, without document ids.
    src = tmp_path / "plain"
    src.mkdir()
    (src / "part-0.csv").write_text('label,text\nai,"كتابان قلمين."\nhuman,"نص. آخر!"\n', encoding="utf-8")
    out = jobs.sentence_report(spark, str(src), str(tmp_path / "sentences"))
    assert sorted((r["label"], r["sentence_sample"]) for r in out.collect()) == [
        ("ai", "كتابان قلمين."), ("human", "آخر!"), ("human", "نص.")
    ]


def _abstracts(n):
    # Made-up abstracts: machine texts repeat one phrase, human ones another.
    return [(i, f"كتابان قلمين {i}.", *[f"نص آلي {i} {kind}." for kind in "abcd"]) for i in range(n)]


@pytest.mark.parametrize("plain", [False, True])
def test_jobs_chain_from_input_to_stream(spark, tmp_path, plain):
    """From raw records, or from files with only label and text, to stream scores."""
    at = lambda name: str(tmp_path / name)
    if plain:
        rows = [(label, text) for row in _abstracts(30) for label, text in zip(("human", "ai", "ai", "ai", "ai"), row[1:], strict=True)]
        write_csv(spark.createDataFrame(rows, "label string, text string"), at("labeled"))
    else:
        columns = "record_id long, original_abstract string, " + ", ".join(f"generated_{kind} string" for kind in "abcd")
        spark.createDataFrame(_abstracts(30), columns).write.parquet(at("raw"))
        jobs.main(["label_raw_records", "--input", at("raw"), "--output", at("labeled")])
    jobs.main(["sentence_report", "--input", at("labeled"), "--output", at("sentences")])
    jobs.main(["split_corpus_files", "--input", at("labeled"), "--output", at("split")])
    jobs.main(["train_detector", "--input", at("split"), "--output", at("model"), "--kind", "logistic"])
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "file").touch()
    with pytest.raises(FileExistsError):
        jobs.logistic_baseline(spark, at("split"), at("taken"))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.csv").write_text('label,text\nhuman,"كتابان قلمين 3."\n,"نص آلي 5 a."\n', encoding="utf-8")
    stream_jobs.main(
        ["--model", at("model"), "--input", at("landing"), "--output", at("scores"), "--checkpoint", at("check"), "--columns", "label,text"]
    )
    assert sorted(r["predicted_label"] for r in spark.read.parquet(at("scores")).collect()) == ["ai", "human"]


def test_one_large_file_is_spread_before_cleaning(spark, tmp_path):
    path = str(tmp_path / "labeled")
    write_csv(corpus_frame(spark, [(i, "ai", f"text {i}") for i in range(400)]).coalesce(1), path)
    rows = jobs.read_corpus_input(spark, path)
    assert len(rows.inputFiles()) >= spark.sparkContext.defaultParallelism and rows.count() == 400
