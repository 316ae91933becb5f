"""The tables the queries read, and the shared cleaned forms of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raqim.functions.patterns import WHITE_SPACE_CHARS
from raqim.operators import corpus as corpus_ops
from raqim.operators.common import spread
from raqim.sources.tables import read_table

LABELED_TEXTS = "labeled_texts"
ABSTRACT_RECORDS = "abstract_records"
STREAM_TEXTS = "stream_texts"
MORPH_LEXICON = "morph_lexicon"


def labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus, spread over every core when its files give few splits."""
    return spread(read_table(spark, data_dir, LABELED_TEXTS).select("doc_id", "label", "text"), "doc_id")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus: trimmed, unquoted, known labels, non-empty texts."""
    return corpus_ops.clean_corpus(labeled_texts(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a known label and a text, untrimmed: the model jobs' input."""
    return corpus_ops.drop_invalid(labeled_texts(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MORPH_LEXICON).select("token", "pos")


def lexicon_with_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MORPH_LEXICON).select("token", "pos", "lemma")


# SQL fragments shared by the expected-result SQL of several queries.
SQL_SPACE = WHITE_SPACE_CHARS
SQL_TOKEN = r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+"
SQL_CLEAN = (
    "SELECT doc_id, label, text FROM (SELECT doc_id, trim(label, '{ws}') AS label, "
    "trim(trim(text, '{ws}'), '\"') AS text FROM labeled_texts) "
    "WHERE label IN ('ai', 'human') AND text IS NOT NULL AND text <> ''"
).format(ws=SQL_SPACE)
SQL_VALID = (
    "SELECT doc_id, label, text FROM labeled_texts "
    "WHERE label IS NOT NULL AND text IS NOT NULL AND label IN ('ai', 'human')"
)
SQL_TOKENS = (
    "SELECT doc_id, label, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS position "
    f"FROM (SELECT doc_id, label, regexp_extract_all(text, '{SQL_TOKEN}') AS toks FROM ({SQL_CLEAN}))"
)
