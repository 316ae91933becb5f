"""The text patterns against hand-written cases and a pure-Python matcher."""

import time

import pytest
import regex
from pyspark.sql import functions as F

from raqim.functions import patterns
from raqim.functions.text import (
    bigrams,
    clean_text,
    dual_matches,
    elongation_matches,
    ratio_half_up,
    sentence_matches,
    strip_space,
    tokens,
)


def _apply(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["m"] for r in df.select("i", fn(F.col("t")).alias("m")).orderBy("i").collect()]


ELONGATION_CASES = [
    ("جمـــيل جدا", ["جمـــيل"]),
    ("جمــيل", []),
    ("جمـــيلٌ", ["جمـــيل"]),
    ("سنة ٢٠٠٠", ["٢٠٠٠"]),
    ("نص،طويـــل", ["نص،طويـــل"]),
    ("abcجمـــيل", []),
    ("sooo", []),
]

DUAL_CASES = [
    ("كتابان قلمين", ["كتابان", "قلمين"]),
    ("كتابانِ", ["كتابان"]),
    ("بيانُه", ["بيان"]),
    ("ان", []),
    ("إنسان", ["إنسان"]),
    ("كتابان،قلمين", ["كتابان،قلمين"]),
]

SENTENCE_CASES = [
    ("a. b! c؟ d", ["a.", " b!", " c؟"]),
    ("a? b.", ["a? b."]),
    ("3.14 x.", ["3.", "14 x."]),
    ("a... b", ["a..."]),
    ("a. . b.", ["a.", " .", " b."]),
    ("...", []),
]


@pytest.mark.parametrize("fn,cases", [
    (elongation_matches, ELONGATION_CASES),
    (dual_matches, DUAL_CASES),
    (sentence_matches, SENTENCE_CASES),
])
def test_pattern_cases(spark, fn, cases):
    got = _apply(spark, fn, [t for t, _ in cases])
    assert got == [m for _, m in cases]


def test_tokens_and_edge_space(spark):
    assert _apply(spark, tokens, [" A  b\nc. ", "x y z\u001cw"]) == [["A", "b", "c."], ["x", "y", "z", "w"]]
    assert _apply(spark, strip_space, ["\t a b \n", "　x "]) == ["a b", "x"]
    assert _apply(spark, clean_text, ['\t " x " \n', '""', ' " " ']) == [" x ", "", " "]


def test_bigrams(spark):
    got = _apply(spark, lambda c: bigrams(tokens(c)), ["a b c", "a", ""])
    assert got == [["a b", "b c"], [], []]


def test_long_unterminated_text_is_fast(spark):
    text = ("كلمة " * 4200) + "بلا نهاية"
    assert len(text) > 21000
    start = time.time()
    assert _apply(spark, sentence_matches, [text]) == [[]]
    assert time.time() - start < 10


def test_ratio_half_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 1), (0, 0), (1, 8), (5, 7)], "u long, t long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("u"), F.col("t"))).collect()]
    assert got == [0.6667, 1.0, 0.0, 0.125, 0.7143]


# A pure-Python rendering of the same rules, used as a brute-force check.
_W = r"[\p{L}\p{N}_]"
_B = rf"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
_A = r"[؀-ۿ]"
PY_ELONGATED = regex.compile(rf"{_B}{_A}*?({_A})\1{{2,}}{_A}*{_B}")
PY_DUAL = regex.compile(rf"{_B}{_A}+[اي]ن{_B}")


def _py_all(pattern, text):
    return [m.group(0) for m in pattern.finditer(text)]


def test_patterns_match_python_on_corpus(spark, sf001_dir):
    df = spark.read.parquet(f"{sf001_dir}/labeled_texts.parquet").filter(F.col("text").isNotNull())
    rows = df.select(
        "text", elongation_matches("text").alias("el"), dual_matches("text").alias("du")
    ).collect()
    assert rows
    for row in rows:
        assert row["el"] == _py_all(PY_ELONGATED, row["text"])
        assert row["du"] == _py_all(PY_DUAL, row["text"])


def test_white_space_set_is_python_isspace():
    assert set(patterns.WHITE_SPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
