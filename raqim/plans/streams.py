"""Queries over what a scoring stream leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raqim.plans.inputs import STREAM_TEXTS
from raqim.sources.tables import read_table
from raqim.streaming.progress import batch_latency


def stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, the seconds from landing to committed scores."""
    return batch_latency(read_table(spark, data_dir, "stream_progress"), read_table(spark, data_dir, STREAM_TEXTS))


STREAM_LATENCY_SQL = (
    "SELECT batch_id, count(*) AS files, avg(late) / 1e6 AS mean_seconds, max(late) / 1e6 AS max_seconds FROM ("
    "SELECT batch_id, min(epoch_us(triggered_at) + duration_ms * 1000) - any_value(landed) AS late "
    "FROM (SELECT batch_id, triggered_at, duration_ms, unnest(files) AS file_name FROM stream_progress) "
    "JOIN (SELECT file_name, min(epoch_us(arrived_at)) AS landed FROM stream_texts GROUP BY file_name) USING (file_name) "
    "GROUP BY batch_id, file_name) GROUP BY batch_id"
)
