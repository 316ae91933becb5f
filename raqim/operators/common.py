"""Small shared plan pieces: fixed label lists and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The two classes a detector separates: machine-generated and human-written text.
LABELS = ("ai", "human")

# Lookup tables at or under this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def label_frame(spark: SparkSession, labels: Sequence[str] = LABELS) -> DataFrame:
    """A one-column frame (``label``) listing ``labels``, for reports that must
    show every label even when it has no rows."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))


def with_all_labels(
    spark: SparkSession,
    per_label: DataFrame,
    zero_columns: Sequence[str],
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Right-align a per-label aggregate to the full label list; the columns in
    ``zero_columns`` become 0 for labels without rows, the rest stay null."""
    joined = label_frame(spark, labels).join(F.broadcast(per_label), "label", "left")
    out = []
    for name in per_label.columns:
        if name == "label":
            out.append(F.col("label"))
        elif name in zero_columns:
            out.append(F.coalesce(F.col(name), F.lit(0).cast(per_label.schema[name].dataType)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``row_limit`` rows; a larger table is left to a shuffled join, where
    adaptive execution splits skewed keys."""
    return F.broadcast(df) if df.count() <= row_limit else df


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as a long."""
    return F.count(F.when(condition, F.lit(1)))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-partition ``df`` across all cores when it arrives in fewer
    partitions than the cluster has (a small file read as one or two splits).

    Regular-expression work is CPU-bound, so an under-split input would run
    on a few cores.  Large inputs already have many splits and pass through
    unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def in_small_tasks(df: DataFrame, rows: int) -> DataFrame:
    """Deal ``df`` over tasks of at most about ``rows`` rows, for steps that hold many times
    their input.  With that few for every core it passes through unchanged."""
    tasks = -(-df.count() // rows)
    return df.repartition(tasks) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
