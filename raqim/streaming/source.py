"""The watched-folder source.

Producers drop small CSV files into a folder, each written whole (for example
to a side folder and renamed in), with a header and the columns of
``LANDED_SCHEMA``: the row's number within its file, the landing time stamped
by the producer, the label (empty when unknown) and the text.  Files are picked
up in modification-time order, each exactly once; a re-sent file under a new
name is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raqim.sources.csv import READ_OPTIONS

# How many tasks may list files at once, and Spark's own limit.
_LISTING, _LISTING_DEFAULT = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("row_in_file", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_text_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = LANDED_SCHEMA,
    max_files_per_trigger: int | None = 100,
    max_file_age: str = "36500d",
) -> DataFrame:
    """A streaming frame of ``file_name`` plus the ``schema`` columns.

    ``max_files_per_trigger`` bounds each micro-batch; the schema is fixed, one
    header is skipped per file and multi-line quoted fields are read whole.
    When ``schema`` has no ``arrived_at``, the file's modification time is used.
    A ``file_name`` in ``schema`` is the partition column of folders named
    ``file_name=...``; otherwise it is the file's own name.  Files are read
    however old they are: a copy may keep the time of its original.

    Every micro-batch lists its files again, by default with a task for each.  Unless the
    session sets that limit itself, it is lowered to one task per core.
    """
    if spark.conf.get(_LISTING) == _LISTING_DEFAULT:
        spark.conf.set(_LISTING, str(spark.sparkContext.defaultParallelism))
    reader = spark.readStream.schema(schema).options(**READ_OPTIONS).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(path)
    cols = [] if "file_name" in schema.fieldNames() else [F.col("_metadata.file_name").alias("file_name")]
    if "arrived_at" not in schema.fieldNames():
        cols.append(F.col("_metadata.file_modification_time").alias("arrived_at"))
    return stream.select(*cols, *schema.fieldNames())
