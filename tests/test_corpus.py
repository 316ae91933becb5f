"""Cleaning, quarantine, the hash split, raw-record labelling and CSV round trips."""

import hashlib


from raqim.operators import corpus as ops
from raqim.sources.csv import LABELED_SCHEMA, read_csv, write_csv
from tests.conftest import corpus_frame

# Made-up rows covering each cleaning rule.
DIRTY = [
    (1, " ai ", " x "),
    (2, "human", '" x "'),
    (3, "AI", "x"),
    (4, "other", "x"),
    (5, None, "x"),
    (6, "ai", None),
    (7, "ai", "  "),
    (8, "ai", '""'),
    (9, "human\t", ' "   "\n'),
    (10, "", "x"),
    (11, "ai", 'say "x", ok'),
]


def test_clean_corpus_rules(spark):
    got = {r["doc_id"]: (r["label"], r["text"]) for r in ops.clean_corpus(corpus_frame(spark, DIRTY)).collect()}
    assert got == {
        1: ("ai", "x"),
        2: ("human", " x "),
        9: ("human", "   "),
        11: ("ai", 'say "x", ok'),
    }


def test_rejects_cover_what_cleaning_drops(spark):
    df = corpus_frame(spark, DIRTY)
    rejects = {r["doc_id"]: r["reason"] for r in ops.corpus_rejects(df).collect()}
    assert rejects == {
        3: "unknown_label",
        4: "unknown_label",
        5: "null_label",
        6: "null_text",
        7: "empty_text",
        8: "empty_text",
        10: "unknown_label",
    }
    kept = {r["doc_id"] for r in ops.clean_corpus(df).collect()}
    assert kept.isdisjoint(rejects) and kept | set(rejects) == {r[0] for r in DIRTY}


def test_drop_invalid_keeps_untrimmed(spark):
    got = sorted(r["doc_id"] for r in ops.drop_invalid(corpus_frame(spark, DIRTY)).collect())
    assert got == [2, 7, 8, 11]


def test_split_rule_and_laws(spark, sf001_dir):
    df = ops.drop_invalid(spark.read.parquet(f"{sf001_dir}/labeled_texts.parquet"))
    split = ops.split_corpus(df)
    rows = split.select("doc_id", "text", "split").collect()
    assert len(rows) == df.count()
    for r in rows:
        bucket = int(hashlib.md5(("42:" + r["text"]).encode()).hexdigest()[:8], 16) % 100
        expected = "train" if bucket < 70 else "validation" if bucket < 85 else "test"
        assert r["split"] == expected
    again = {r["doc_id"]: r["split"] for r in ops.split_corpus(df.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["split"] for r in rows}
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r["text"], r["split"]) == r["split"]


def test_split_sizes_grid(spark):
    df = ops.split_corpus(corpus_frame(spark, [(1, "ai", "a"), (2, "ai", "b")]))
    got = ops.split_sizes(df).collect()
    assert len(got) == 6 and sum(r["records"] for r in got) == 2


def test_label_raw_records(spark):
    raw = spark.createDataFrame(
        [
            (1, "s", ' "orig" ', "gen a", None, "", "  d  "),
            (1, "s", ' "orig" ', "gen a", None, "", "  d  "),
            (2, None, None, '""', "b", "c", "d"),
        ],
        "record_id bigint, subject string, original_abstract string, generated_a string, "
        "generated_b string, generated_c string, generated_d string",
    )
    got = sorted(tuple(r) for r in ops.label_raw_records(raw).collect())
    assert got == [
        (1, "generated_a", "ai", "gen a"),
        (1, "generated_d", "ai", "d"),
        (1, "original_abstract", "human", "orig"),
        (2, "generated_b", "ai", "b"),
        (2, "generated_c", "ai", "c"),
        (2, "generated_d", "ai", "d"),
    ]


def test_csv_round_trip_exact(spark, tmp_path):
    # Made-up texts with the characters CSV handling most often breaks.
    rows = [
        (1, "ai", 'say "x", ok'),
        (2, "human", "l1\nl2"),
        (3, "ai", " pad "),
        (4, "ai", ""),
        (5, None, None),
        (6, "ai", "a\r\nb\r\n"),
        (7, "ai", " q\t"),
        (8, "ai", '"'),
        (9, "ai", "\\\"back\\"),
    ]
    df = corpus_frame(spark, rows)
    path = str(tmp_path / "csv")
    write_csv(df.repartition(3), path)
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, LABELED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.count() == len(rows)


def test_preview(spark):
    df = corpus_frame(spark, [(i, "ai", "x" * 60) for i in range(30, 0, -1)])
    got = ops.preview(df, n=3, width=5).collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3] and all(r["text_preview"] == "xxxxx" for r in got)


def test_label_counts_lists_both(spark):
    got = {r["label"]: r["records"] for r in ops.label_counts(corpus_frame(spark, [(1, "ai", "x")])).collect()}
    assert got == {"ai": 1, "human": 0}


def test_label_conflicts(spark):
    rows = [(1, "ai", "same"), (2, "human", "same"), (3, "ai", "same"), (4, "ai", "solo"), (5, "ai", "pair"), (6, "ai", "pair")]
    got = [tuple(r) for r in ops.label_conflicts(corpus_frame(spark, rows)).collect()]
    assert got == [("same", 2, 1, 1)]


def test_random_split_keeps_every_row(spark):
    df = corpus_frame(spark, [(i, "ai", f"t{i}") for i in range(200)])
    got = ops.split_corpus(df, method="random").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(200))
    assert {r["split"] for r in got} == {"train", "validation", "test"}


def test_with_doc_ids(spark, tmp_path):
    keyless = spark.createDataFrame([("ai", "a"), ("human", "b")], "label string, text string")
    out = ops.with_doc_ids(keyless, str(tmp_path / "ids"))
    ids = [r["doc_id"] for r in out.collect()]
    assert len(set(ids)) == 2 and out.columns == ["doc_id", "label", "text"]
    assert sorted(ids) == sorted(r["doc_id"] for r in out.collect())
