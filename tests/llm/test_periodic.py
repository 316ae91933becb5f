"""Periodic runs of words, held against a search through all periods."""

import hashlib
import random

import pytest

from raqim.llm import periodic


def runs_by_hand(words, least=2):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randrange(40))]
        words += words[: draw.randrange(1, 8)] * draw.randrange(5) + words[:5]
        assert periodic.periodic_runs(words) == runs_by_hand(words)


def texts():
    draw = random.Random(2)
    some = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    out = [None, "", " \t\n", "a " * 11, "a b " * 12, "é\x0b" * 13]
    for i in range(60):
        stretch = some(1 + i % 9)
        out.append("  ".join(some(i) + stretch * (1 + i % 5) + stretch[: i % 3] + some(i % 4)))
    return out


@pytest.mark.parametrize("least", [1, 5, 12])
def test_collapsed_texts(spark, least):
    given = [*enumerate(texts()), (3, texts()[3]), (None, "b " * 20)]
    frame = spark.createDataFrame([(*row, [1]) for row in given], "doc_id long, text string, runs array<int>")
    got = sorted(((row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in periodic.collapse_runs(frame, least).collect()), key=repr)
    expected = []
    for doc_id, text in given:
        words = (text or "").encode().split()
        runs = runs_by_hand(words, least)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, b" ".join(word for i, word in enumerate(words) if i not in gone).decode()))
    assert got == sorted(expected, key=repr)


def test_very_long_texts(spark):
    words = [f"w{i}" for i in range(50_000)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:5000] * 12))], "doc_id long, text string")
    plain, repeated = periodic.collapse_runs(rows).orderBy("doc_id").collect()
    assert plain.runs == [] and plain.collapsed == " ".join(words)
    assert [tuple(run) for run in repeated.runs] == [(0, 60_000, 5000)] and repeated.collapsed == " ".join(words[:5000])


def test_summary(spark):
    text = "x " + "a b c " * 5 + "d " * 15 + "e"
    rows = periodic.summarize_runs(spark.createDataFrame([(1, text), (2, "one"), (3, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert tuple(rows[0]) == (1, 2, 1, 15, 3, 5000, digest("1,15,3\n16,15,1\n"), digest("x a b c d e"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, digest(""), digest("one"))
    assert rows[2].collapsed_sha256 == digest("")
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
