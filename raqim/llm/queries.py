"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raqim.llm import decontamination, lines, packing, quality, secrets, simhash, substrings, tokens, urls, vectors
from raqim.session import work_dir
from raqim.sources.tables import read_table

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _joined_hash(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the multi-line passages that others had before."""
    return lines.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur twice."""
    left = substrings.remove_repeated_strings(read_table(spark, data_dir, "documents"), length=400)
    removed = F.col("n_bytes") - F.length("kept")
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of each document and whether it is kept."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_exclamations"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the token files, as read back from them."""
    path = work_dir(spark, "token-ids")
    tokens.write_token_ids(read_table(spark, data_dir, "documents"), path)
    return tokens.read_token_digests(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document.  A document's source stands for the
    owner, and its source and language together for the repository."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == list(secrets.KINDS).index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.BASE],
        F.sha2(secrets.describe(F.col("base")), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"),
        F.array_join(F.col("repositories").cast("array<string>"), ",").alias("repositories"),
        "n_live",
        "n_examples",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, judged by its URL."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.size("hit").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _joined_hash(F.col("items")).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of near-duplicates of each embedding, and their group."""
    return vectors.link_vectors(read_table(spark, data_dir, "embeddings"), similarity=0.9)
