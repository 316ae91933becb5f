"""Corpus queries: cleaning, quarantine, the hash split, previews and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raqim.operators import corpus as ops
from raqim.plans.inputs import SQL_CLEAN, SQL_SPACE, SQL_VALID, clean, labeled_texts, valid
from raqim.session import work_dir
from raqim.sources.csv import LABELED_SCHEMA, read_csv, write_csv


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, unquoted rows with a known label and a non-empty text."""
    return clean(spark, data_dir)


CLEAN_CORPUS_SQL = SQL_CLEAN


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning drops, with their first reason, written to a quarantine
    table that is returned read back."""
    path = work_dir(spark, "quarantine")
    ops.corpus_rejects(labeled_texts(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


CORPUS_REJECTS_SQL = (
    "SELECT doc_id, label, text, reason FROM (SELECT doc_id, label, text, CASE "
    "WHEN label IS NULL THEN 'null_label' "
    "WHEN trim(label, '{ws}') NOT IN ('ai', 'human') THEN 'unknown_label' "
    "WHEN text IS NULL THEN 'null_text' "
    "WHEN trim(trim(text, '{ws}'), '\"') = '' THEN 'empty_text' END AS reason FROM labeled_texts) "
    "WHERE reason IS NOT NULL"
).format(ws=SQL_SPACE)


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a known label and a text, nothing trimmed."""
    return valid(spark, data_dir)


DROP_INVALID_SQL = SQL_VALID


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean corpus as CSV twice to one folder (the second write
    replaces the first) and read it back under the fixed schema."""
    path = work_dir(spark, "clean-csv")
    corpus = clean(spark, data_dir)
    write_csv(corpus, path)
    write_csv(corpus, path)
    return read_csv(spark, path, LABELED_SCHEMA)


CSV_ROUND_TRIP_SQL = SQL_CLEAN


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, label, split`` by the seeded text hash, 70/15/15."""
    return ops.split_corpus(valid(spark, data_dir)).select("doc_id", "label", "split")


SPLIT_BUCKET_SQL = "(('0x' || substr(md5('42:' || text), 1, 8))::UBIGINT % 100)"
SPLIT_CORPUS_SQL = (
    "SELECT doc_id, label, CASE WHEN b < 70 THEN 'train' WHEN b < 85 THEN 'validation' ELSE 'test' END AS split "
    f"FROM (SELECT doc_id, label, {SPLIT_BUCKET_SQL} AS b FROM ({SQL_VALID}))"
)


def preview_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lowest-id clean rows with text cut to 50 characters."""
    return ops.preview(clean(spark, data_dir), n=20, width=50)


PREVIEW_CORPUS_SQL = (
    f"SELECT doc_id, label, substring(text, 1, 50) AS text_preview FROM ({SQL_CLEAN}) ORDER BY doc_id LIMIT 20"
)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per label, both labels listed."""
    return ops.label_counts(clean(spark, data_dir))


RECORD_COUNTS_SQL = (
    "SELECT l.label, CAST(count(c.doc_id) AS BIGINT) AS records FROM (VALUES ('ai'), ('human')) l(label) "
    f"LEFT JOIN ({SQL_CLEAN}) c ON c.label = l.label GROUP BY l.label"
)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and label, all six combinations listed."""
    return ops.split_sizes(ops.split_corpus(valid(spark, data_dir)))


SPLIT_SIZES_SQL = (
    "SELECT g.split, g.label, CAST(count(s.doc_id) AS BIGINT) AS records FROM "
    "(SELECT * FROM (VALUES ('train'), ('validation'), ('test')) a(split), (VALUES ('ai'), ('human')) b(label)) g "
    f"LEFT JOIN ({SPLIT_CORPUS_SQL}) s ON s.split = g.split AND s.label = g.label GROUP BY g.split, g.label"
)



def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean texts seen under both labels, to find label noise before training."""
    return ops.label_conflicts(clean(spark, data_dir))


LABEL_CONFLICTS_SQL = (
    "SELECT text, CAST(count(*) FILTER (WHERE label = 'ai') AS BIGINT) AS ai_rows, "
    "CAST(count(*) FILTER (WHERE label = 'human') AS BIGINT) AS human_rows, min(doc_id) AS first_doc_id "
    f"FROM ({SQL_CLEAN}) GROUP BY text HAVING count(DISTINCT label) > 1"
)
