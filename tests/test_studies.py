"""Studies of the detector and of generators, and the reports of a stream."""

import math
import os
import random
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from raqim.operators.metrics import false_alarm_thresholds
from raqim.plans import detectors, style
from raqim.sources.csv import WRITE_OPTIONS
from raqim.streaming.pipelines import machine_share_by_hour, start_append
from raqim.streaming.progress import batch_latency, name_files, record_progress
from raqim.streaming.source import read_text_stream


@pytest.mark.parametrize("humans", [0, 1, 30, 700])
def test_thresholds_equal_brute_force(spark, humans):
    rng = random.Random(humans)
    rows = [("human", rng.choice(["validation", "test"]), float(rng.randrange(-40, 20))) for _ in range(humans)]
    rows += [("ai", rng.choice(["validation", "test"]), float(rng.randrange(-20, 40))) for _ in range(200)]
    scored = spark.createDataFrame(rows, "label string, split string, score double")
    count = lambda label, split, at=-math.inf: sum(r[:2] == (label, split) and r[2] >= at for r in rows)
    for found in false_alarm_thresholds(scored, buckets=8).collect():
        allowed = found["max_per_thousand"] * count("human", "validation")
        fitting = [s for _, split, s in rows if split == "validation" and count("human", "validation", s) * 1000 <= allowed]
        at = min(fitting, default=None)
        assert found["threshold"] == at
        limit = math.inf if at is None else at
        assert tuple(found)[2:] == (
            count("human", "validation"), count("human", "validation", limit),
            count("human", "test"), count("human", "test", limit), count("ai", "test"), count("ai", "test", limit),
        )


def test_nobody_is_accused_without_a_threshold(spark):
    scored = spark.createDataFrame([("human", "validation", 1.0), ("human", "test", 5.0)], "label string, split string, score double")
    assert {tuple(r)[1:] for r in false_alarm_thresholds(scored).collect()} == {(None, 1, 0, 1, 0, 0, 0)}


def test_left_out_generators(spark, sf001_dir):
    rows = detectors.unseen_generator_test(spark, sf001_dir).collect()
    assert sorted(r["origin"] for r in rows) == ["generated_a", "generated_b", "generated_c", "generated_d"]
    assert len({r["test_human"] for r in rows}) == 1
    assert all(r["false_alarms"] <= r["test_human"] and r["detected"] <= r["test_ai"] and r["roc_auc"] > 0.6 for r in rows)


def test_splits_by_text_and_by_record(spark, sf001_dir):
    rows = {r["split_by"]: r for r in detectors.record_split_test(spark, sf001_dir).collect()}
    assert rows.keys() == {"text", "record"}
    assert rows["record"]["shared_records"] == 0 < rows["text"]["shared_records"]
    assert rows["text"]["shared_texts"] == 0
    assert all(r["train_rows"] > r["test_rows"] > 0 and r["roc_auc"] > 0.6 for r in rows.values())


def test_feature_sets(spark, sf001_dir):
    rows = {r["features"]: r for r in detectors.feature_set_comparison(spark, sf001_dir).collect()}
    assert rows.keys() == {"style", "tfidf", "both"}
    assert len({r["test_rows"] for r in rows.values()}) == 1
    assert rows["style"]["roc_auc"] > 0.65 and min(rows["tfidf"]["roc_auc"], rows["both"]["roc_auc"]) > 0.8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_style_shift_equals_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW abstract_records AS SELECT * FROM '{path}/abstract_records.parquet'")
    expected = {row[0]: row[1:] for row in duck.sql(style.GENERATOR_SHIFT_WITHOUT_PATTERNS_SQL).fetchall()}
    rows = style.generator_style_shift(spark, path).collect()
    assert len(rows) == 4
    for r in rows:
        got = (r["pairs"], r["tokens_shift"], r["sentences_shift"], r["shared_words"])
        assert got == pytest.approx(expected.get(r["origin"], (0, None, None, None)))


def test_hours_count_each_delivery_once(spark):
    at = lambda text: datetime.fromisoformat(f"2026-05-01T{text}+00:00")
    rows = [
        ("one.csv", 1, at("10:59:59"), True, "ai"),
        ("one_copy.csv", 1, at("11:00:00"), True, "human"),  # sent again later: changes nothing
        ("two.csv", 1, at("12:10:00"), True, "ai"),
        ("two_copy.csv", 1, at("10:10:00"), True, "human"),  # the copy came first
        ("two.csv", 2, at("12:10:00"), True, "ai"),
        ("three.csv", 1, at("12:20:00"), True, "human"),
        ("three_copy.csv", 1, at("12:20:00"), True, "ai"),  # a tie
        ("four.csv", 1, at("13:00:00"), False, "ai"),
        ("four_copy.csv", 1, at("14:00:00"), True, "ai"),  # the one that counts has no text
    ]
    scored = spark.createDataFrame(rows, "file_name string, row_in_file int, arrived_at timestamp, has_text boolean, predicted_label string")
    hours = machine_share_by_hour(scored).selectExpr("date_format(hour, 'HH:mm')", "texts", "predicted_ai", "ai_share").collect()
    assert sorted(map(tuple, hours)) == [("10:00", 2, 1, 0.5), ("12:00", 2, 1, 0.5)]


def test_recorded_reports_name_each_file_once(spark, tmp_path):
    landing, reports = str(tmp_path / "landing"), str(tmp_path / "reports")
    rows = spark.range(5).selectExpr("1 as row_in_file", "current_timestamp() as arrived_at", "'ai' as label", "concat('text ', id) as text")
    rows.repartition(5, "text").write.option("maxRecordsPerFile", 1).options(**WRITE_OPTIONS).csv(landing)
    names = {name for name in os.listdir(landing) if name.endswith(".csv")}
    stream = name_files(read_text_stream(spark, landing, max_files_per_trigger=2))
    query = start_append(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    record_progress(spark, query, reports, seconds=1)
    found = spark.read.parquet(reports)
    listed = [name for row in found.collect() for name in row["files"] or []]
    assert set(listed) == names and len(listed) == len(names)
    assert all(row["duration_ms"] >= 0 and row["triggered_at"] is not None for row in found.collect())
    started = datetime.now(timezone.utc) - timedelta(hours=1)
    landed = spark.createDataFrame([(name, started) for name in names], "file_name string, arrived_at timestamp")
    latency = batch_latency(found, landed).collect()
    assert sum(row["files"] for row in latency) == len(names)
    assert all(3500 < row["mean_seconds"] <= row["max_seconds"] < 4000 for row in latency)
