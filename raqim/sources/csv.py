"""CSV input and output that round-trips any text exactly.

Texts hold commas, quotes, newlines, CR LF and edge white space, so every CSV
here uses the same conventions: a header per file, double quotes escaped by
doubling, multi-line fields, no trimming, an empty unquoted field for null and
``""`` for the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from raqim.sources.outputs import remember, write_mode

# The labelled corpus as stored in CSV: an identifier, the label and the text.
LABELED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Reading treats only an empty *unquoted* field as null: the null marker is a
# character that never appears on its own in a written field, so a quoted empty
# field stays the empty string.
_NULL_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder (or file) of CSV under a fixed schema; no inference."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def header_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the first line of the CSV at ``path`` names, in its
    order: known ones with their types and all others as strings."""
    types = {"doc_id": T.LongType(), "record_id": T.LongType(), "row_in_file": T.IntegerType(), "arrived_at": T.TimestampType()}
    names = [name.strip() for name in spark.read.option("header", "true").csv(path).columns]
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])


def read_labeled_csv(spark: SparkSession, path: str, schema: T.StructType = LABELED_SCHEMA) -> DataFrame:
    """Read a labelled corpus written as CSV (``doc_id, label, text`` by default)."""
    return read_csv(spark, path, schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV at ``path``.

    A second write in the same run replaces the first; a folder this run did
    not write is never removed, so an existing one makes the write fail.
    Files are written in parallel; ``single_file`` funnels everything through
    one task and is meant only for small outputs a person will open.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(write_mode(path)).options(**WRITE_OPTIONS).csv(path)
    remember(path)


def write_report(detail: DataFrame, summary: DataFrame, path: str) -> None:
    """Write a feature report: its detail rows and per-label summary."""
    write_csv(detail, f"{path.rstrip('/')}/detail")
    write_csv(summary, f"{path.rstrip('/')}/summary")
