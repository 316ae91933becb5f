"""Streams over small made-up landing files: equal to batch, restart-safe."""

import os
from datetime import datetime, timedelta
from random import Random

import pytest

from raqim.operators import models as mdl
from raqim.operators.corpus import clean_corpus
from raqim.operators.stylometry import sentence_totals as batch_sentence_totals
from raqim.streaming import pipelines as sp
from raqim.streaming.jobs import stream_prediction
from raqim.streaming.source import read_text_stream

# Made-up landing files: (file name, arrival epoch seconds, rows of (label, text)).
FILES = [
    ("batch_1.csv", 1_800_000_000, [("ai", "نص أول. ثم جملة! باقي"), (None, "بلا تسمية")]),
    ("batch_2.csv", 1_800_000_100, [(" human ", '"كتابان قلمين"'), ("ai", None), ("AI", "x")]),
    ("batch_3.csv", 1_800_000_050, [("human", "سطر\nثان. وثالث.")]),
    ("batch_2_copy.csv", 1_800_000_200, [(" human ", '"كتابان قلمين"'), ("ai", None), ("AI", "x")]),
]


def _write_file(folder, name, t, rows):
    def q(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    stamp = "2027-01-15T08:00:00.123456Z"
    body = "row_in_file,arrived_at,label,text\n" + "".join(
        f"{i},{stamp},{q(label)},{q(text)}\n" for i, (label, text) in enumerate(rows, 1)
    )
    tmp = os.path.join(folder, "." + name)
    with open(tmp, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    os.utime(tmp, (t, t))
    os.rename(tmp, os.path.join(folder, name))


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, t, rows in files:
        _write_file(folder, name, t, rows)


def _expected_rows():
    return sorted(
        (name, i, label, text) for name, _, rows in FILES for i, (label, text) in enumerate(rows, 1)
    )


def test_stream_reads_every_row_once(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, FILES)
    stream = read_text_stream(spark, landing, max_files_per_trigger=1).select("file_name", "row_in_file", "label", "text")
    out = sp.drain(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in out.collect()) == _expected_rows()
    again = sp.drain(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert again.count() == len(_expected_rows())


def test_running_totals_equal_batch(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, FILES)
    stream = read_text_stream(spark, landing, max_files_per_trigger=1)
    got = sp.running_totals(sp.sentence_totals(stream), str(tmp_path / "t"), str(tmp_path / "ck"), ["label"])
    rows = [(i, label, text) for i, (_, _, rs) in enumerate(FILES) for (label, text) in rs]
    batch = batch_sentence_totals(
        clean_corpus(spark.createDataFrame(rows, "doc_id long, label string, text string"))
    )
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in batch.collect()}
    labels = {r["label"]: r["rows"] for r in sp.running_totals(
        sp.label_counts(stream), str(tmp_path / "l"), str(tmp_path / "ckl"), ["label"]).collect()}
    assert labels == {"ai": 3, None: 1, "human": 3, "AI": 2}


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    train = spark.createDataFrame(
        [(i, "ai" if i % 3 else "human", ("نص آلي " if i % 3 else "كتابان قلمين ") * (1 + i % 4)) for i in range(60)],
        "doc_id long, label string, text string",
    )
    path = str(tmp_path_factory.mktemp("model") / "svm")
    mdl.save_model(mdl.fit_detector(train, "svm"), path)
    return path


def test_restart_adds_no_duplicates_and_equals_batch(spark, tmp_path, model_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(landing, FILES[:2])
    stream_prediction(spark, model_path, landing, out, ck)
    _land(landing, FILES[2:])
    result = stream_prediction(spark, model_path, landing, out, ck)
    result = stream_prediction(spark, model_path, landing, out, ck)
    keys = [(r["file_name"], r["row_in_file"]) for r in result.collect()]
    assert len(keys) == len(set(keys)) == sum(1 for r in _expected_rows() if r[3] is not None)
    model = mdl.load_model(model_path)
    stream = read_text_stream(spark, landing)
    batch = sp.drain(sp.score_stream(model, stream), str(tmp_path / "b"), str(tmp_path / "bck"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_style_counts(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, FILES[:1])
    out = sp.drain(sp.style_counts(read_text_stream(spark, landing)), str(tmp_path / "o"), str(tmp_path / "c"))
    got = {r["row_in_file"]: tuple(r)[3:] for r in out.collect()}
    assert got == {1: (5, 2, 0, 0), 2: (2, 0, 0, 0)}


def test_console_sink_starts_and_stops(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, FILES[:1])
    query = sp.start_console(read_text_stream(spark, landing), str(tmp_path / "ck"), trigger_seconds=1)
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress is not None


def test_style_by_arrival_windows(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, FILES)
    totals = sp.running_totals(
        sp.style_by_arrival(read_text_stream(spark, landing, max_files_per_trigger=1)),
        str(tmp_path / "t"), str(tmp_path / "ck"), ["window_start", "window_end"],
    )
    rows = sp.style_shares(totals).collect()
    # Every made-up file carries the same landing stamp, so one daily window holds all texts.
    assert len(rows) == 1
    row = rows[0]
    # Seven cleaned texts (the copy file counts again); "كتابان قلمين" twice and "ثان" end in a dual suffix.
    assert row["texts"] == 7 and row["dual_share"] == pytest.approx(3 / 7) and row["mean_sentences"] == pytest.approx(4 / 7)



def test_plain_label_text_files(spark, tmp_path, model_path):
    from pyspark.sql import types as T

    # A made-up file in the two-column layout: no row number, no landing stamp.
    landing = tmp_path / "plain"
    landing.mkdir()
    (landing / "batch_1.csv").write_text('label,text\nai,"نص آلي"\n,"كتابان قلمين"\n', encoding="utf-8")
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("text", T.StringType())])
    stream = read_text_stream(spark, str(landing), schema=schema)
    assert stream.columns == ["file_name", "arrived_at", "label", "text"]
    scored = sp.drain(sp.score_stream(mdl.load_model(model_path), stream), str(tmp_path / "o"), str(tmp_path / "c"))
    assert scored.columns == ["file_name", "label", "prediction", "predicted_label", "score"]
    assert sorted(r["label"] or "" for r in scored.collect()) == ["", "ai"]


def test_old_late_and_reused(spark, tmp_path):
    # A copy that kept the time of its original, years ago, next to a fresh file.
    landing = str(tmp_path / "in")
    _land(landing, [FILES[0]])
    counts = lambda out, checkpoint: sp.running_totals(
        sp.label_counts(read_text_stream(spark, landing)), str(tmp_path / out), str(tmp_path / checkpoint), ["label"]
    )
    assert sum(r["rows"] for r in counts("t", "c").collect()) == 2
    _land(landing, [("old.csv", 1_000_000_000, FILES[2][2])])
    assert sum(r["rows"] for r in counts("t", "c").collect()) == 3
    with pytest.raises(ValueError, match="another checkpoint"):
        counts("t", "new-checkpoint")
    sp.drain(read_text_stream(spark, landing), str(tmp_path / "rows"), str(tmp_path / "c2"))
    with pytest.raises(ValueError, match="another checkpoint"):
        sp.drain(read_text_stream(spark, landing), str(tmp_path / "rows"), str(tmp_path / "c3"))


def test_style_windows_keep_late_texts(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    for number, day in enumerate((20, 25, 1)):  # the last text comes weeks late
        path = landing / f"{number}.csv"
        path.write_text(f"row_in_file,arrived_at,label,text\n1,2027-01-{day:02}T08:00:00.000000Z,ai,x\n", encoding="utf-8")
        os.utime(path, (1_800_000_000 + number, 1_800_000_000 + number))
    stream = read_text_stream(spark, str(landing), max_files_per_trigger=1)
    totals = sp.running_totals(sp.style_by_arrival(stream), str(tmp_path / "t"), str(tmp_path / "c"), ["window_start", "window_end"])
    assert sum(r["texts"] for r in totals.collect()) == 3


def test_alarms_follow_the_running_sums(spark):
    """Hours in any order, with gaps; the share rises in week three and falls in week five."""
    random, start = Random(7), datetime(2024, 1, 1)
    hours = []
    for i in sorted(random.sample(range(24 * 42), 700)):
        texts = random.randrange(1, 30)
        share = {2: 0.6, 4: 0.1}.get(i // (24 * 7), 0.3)
        hours.append((start + timedelta(hours=i), texts, sum(random.random() < share for _ in range(texts))))
    early = [row for row in hours if row[0] < hours[0][0] + timedelta(days=7)]
    level = sum(row[2] for row in early) / sum(row[1] for row in early)
    expected, rise, fall = [], 0.0, 0.0
    for hour, texts, machine in hours[len(early) :]:
        rise, fall = max(0, rise + machine - (level + 0.05) * texts), max(0, fall + (level - 0.05) * texts - machine)
        alarm = "rise" if rise > 10 else "fall" if fall > 10 else None
        expected.append((hour, texts, machine, alarm, round(rise, 6), round(fall, 6)))
        if alarm:
            rise = fall = 0.0
    random.shuffle(hours)
    table = spark.createDataFrame(hours, "hour timestamp, texts long, predicted_ai long").repartition(4)
    found = [(r.hour, r.texts, r.predicted_ai, r.alarm, round(r.rise, 6), round(r.fall, 6)) for r in sp.share_alarms(table).orderBy("hour").collect()]
    assert found == expected and {row[3] for row in found} == {"rise", "fall", None}
    assert sp.share_alarms(table.limit(0)).isEmpty()
    assert sp.share_alarms(spark.createDataFrame(hours[:1], table.schema)).isEmpty()


def test_state_lies_in_the_partitions_asked_for(spark, tmp_path):
    landing, usual = str(tmp_path / "in"), spark.conf.get("spark.sql.shuffle.partitions")
    _land(landing, FILES)
    for partitions in (1, 3):
        out, checkpoint = str(tmp_path / f"out{partitions}"), str(tmp_path / f"ck{partitions}")
        totals = sp.running_totals(sp.label_counts(read_text_stream(spark, landing, max_files_per_trigger=2)), out, checkpoint, ["label"], partitions)
        assert {row.label: row.rows for row in totals.collect()} == {"ai": 3, "human": 3, "AI": 2, None: 1}
        assert len([name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]) == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_listing_takes_a_task_per_core_unless_set(spark, tmp_path):
    limit = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    _land(str(tmp_path), FILES)
    for given, kept in (("10000", str(spark.sparkContext.defaultParallelism)), ("77", "77")):
        spark.conf.set(limit, given)
        read_text_stream(spark, str(tmp_path))
        assert spark.conf.get(limit) == kept
    spark.conf.unset(limit)
