"""Progress reports of a running stream, and the latency they show."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REPORT_SCHEMA = "batch_id long, triggered_at timestamp, duration_ms long, input_rows long, files array<string>"


def name_files(stream: DataFrame) -> DataFrame:
    """``stream`` with the names of the files of each micro-batch in its progress
    reports; there are as many as one trigger may read."""
    return stream.observe("landed", F.collect_set("file_name").alias("files"))


def record_progress(spark: SparkSession, query: StreamingQuery, path: str, seconds: float = 5.0, timeout: float | None = None) -> None:
    """Append the reports of ``query`` to the Parquet table at ``path``, until it
    ends or ``timeout`` seconds have passed: ``batch_id, triggered_at,
    duration_ms, input_rows, files``.

    Spark keeps the latest hundred reports, so ``seconds`` must be shorter than
    a hundred triggers take.  ``files`` is null without ``name_files``."""
    written, waited, ended = set(), 0.0, False
    while not ended and (timeout is None or waited < timeout):
        ended = query.awaitTermination(seconds)
        waited += seconds
        reports = {(report.batchId, report.timestamp): report for report in query.recentProgress}
        rows = [
            (
                batch_id,
                datetime.fromisoformat(triggered_at),
                report.durationMs.get("triggerExecution", report.batchDuration),
                report.numInputRows,
                list(report.observedMetrics["landed"]["files"]) if "landed" in report.observedMetrics else None,
            )
            for (batch_id, triggered_at), report in reports.items()
            if (batch_id, triggered_at) not in written
        ]
        if rows:
            spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        written = set(reports)


def batch_latency(reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Seconds from a file's landing to its scores being committed: ``batch_id,
    files, mean_seconds, max_seconds``.

    ``reports`` is what ``record_progress`` writes, ``landed`` holds ``file_name``
    and ``arrived_at``.  A batch that was reported again after a restart, or
    twice, counts with its earliest commit of each file."""
    committed = F.unix_micros("triggered_at") + F.col("duration_ms") * 1000
    listed = reports.select("batch_id", committed.alias("committed"), F.explode("files").alias("file_name"))
    first = listed.groupBy("batch_id", "file_name").agg(F.min("committed").alias("committed"))
    files = landed.groupBy("file_name").agg(F.min(F.unix_micros("arrived_at")).alias("landed"))
    micros = F.col("committed") - F.col("landed")
    return (
        first.join(files, "file_name")
        .groupBy("batch_id")
        .agg(F.count("*").alias("files"), (F.avg(micros) / 1e6).alias("mean_seconds"), (F.max(micros) / 1e6).alias("max_seconds"))
    )
