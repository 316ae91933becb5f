"""Streaming transformations and sinks.

Stateless work (scoring, per-text style counts) is appended to a file sink
whose commit log makes every micro-batch land exactly once across restarts.
Running totals are stateful aggregations in update mode: each micro-batch
appends only the keys it changed, tagged with its batch id (a replayed batch
appends identical rows), and readers take each key's latest row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raqim.functions.text import clean_text, dual_matches, elongation_matches, sentence_matches, strip_space, tokens
from raqim.operators.common import LABELS, count_where
from raqim.operators.models import predict
from raqim.sources.outputs import has_files

ROW_KEY = ("file_name", "row_in_file")


def _present(stream: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``names`` the stream has (files without a row number
    are keyed by file name alone)."""
    return [n for n in names if n in stream.columns]


def score_stream(model: PipelineModel, stream: DataFrame, keep: Sequence[str] = (*ROW_KEY, "label")) -> DataFrame:
    """Score each arriving text with a fitted detector; rows without text are
    dropped, the label passes through unchanged and may be null."""
    return predict(model, stream.filter(F.col("text").isNotNull()), keep=_present(stream, keep))


def clean_stream_texts(stream: DataFrame) -> DataFrame:
    """Texts trimmed and unquoted as in corpus cleaning; null or empty dropped."""
    text = clean_text("text")
    return stream.withColumn("text", text).filter(F.col("text").isNotNull() & (F.col("text") != ""))


def clean_stream_corpus(stream: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Rows kept by corpus cleaning: trimmed known label and non-empty text."""
    return clean_stream_texts(stream.withColumn("label", strip_space("label"))).filter(F.col("label").isin(*labels))


def style_counts(stream: DataFrame) -> DataFrame:
    """Per cleaned text: ``file_name, row_in_file, label, tokens, sentences,
    elongations, duals``; stateless."""
    texts = clean_stream_texts(stream)
    return texts.select(
        *_present(stream, ROW_KEY),
        "label",
        F.size(tokens("text")).alias("tokens"),
        F.size(sentence_matches("text")).alias("sentences"),
        F.size(elongation_matches("text")).alias("elongations"),
        F.size(dual_matches("text")).alias("duals"),
    )


def sentence_totals(stream: DataFrame) -> DataFrame:
    """Running per-label sentence totals (true and squared-count figures)."""
    n = F.size(sentence_matches("text")).cast("long")
    return clean_stream_corpus(stream).groupBy("label").agg(
        F.sum(n).alias("total_periods"), F.sum(n * n).alias("weighted_total")
    )


def style_by_arrival(stream: DataFrame, window: str = "1 day", watermark: str | None = None) -> DataFrame:
    """Running per-window style counts of arriving texts, windows by landing
    time: ``window_start, window_end, texts, elongated, dual, sentences``
    (texts with at least one elongation or dual word, and their sentence
    total).  State is one row per window.  A ``watermark`` lets Spark drop old
    windows, but then texts that arrive later than it are left out."""
    texts = clean_stream_texts(stream)
    if watermark:
        texts = texts.withWatermark("arrived_at", watermark)
    per_text = texts.select(
        "arrived_at",
        (F.size(elongation_matches("text")) > 0).alias("has_elongation"),
        (F.size(dual_matches("text")) > 0).alias("has_dual"),
        F.size(sentence_matches("text")).cast("long").alias("n_sentences"),
    )
    return per_text.groupBy(F.window("arrived_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("texts"),
        count_where(F.col("has_elongation")).alias("elongated"),
        count_where(F.col("has_dual")).alias("dual"),
        F.sum("n_sentences").alias("sentences"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "texts", "elongated", "dual", "sentences"
    )


def style_shares(totals: DataFrame) -> DataFrame:
    """Shares and means from ``style_by_arrival`` totals."""
    return totals.select(
        "window_start",
        "window_end",
        "texts",
        (F.col("elongated") / F.col("texts")).alias("elongated_share"),
        (F.col("dual") / F.col("texts")).alias("dual_share"),
        (F.col("sentences") / F.col("texts")).alias("mean_sentences"),
    )


def word_frequencies(stream: DataFrame) -> DataFrame:
    """Running token frequencies over cleaned texts, labels ignored."""
    words = clean_stream_texts(stream).select(F.explode(tokens("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def label_counts(stream: DataFrame) -> DataFrame:
    """Running row counts per trimmed label, null labels counted as their own key."""
    return stream.groupBy(strip_space("label").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def scored_tallies(scored: DataFrame, positive: str = "human", labels: Sequence[str] = LABELS) -> DataFrame:
    """Running tallies of a scored stream's rows with a known label: rows,
    correct predictions and the confusion cells for ``positive``."""
    label = strip_space("label")
    known = scored.withColumn("label", label).filter(F.col("label").isin(*labels))
    actual_pos = F.col("label") == positive
    pred_pos = F.col("predicted_label") == positive
    return known.agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        count_where(F.col("label") == F.col("predicted_label")).alias("correct"),
        count_where(actual_pos & pred_pos).alias("tp"),
        count_where(~actual_pos & pred_pos).alias("fp"),
        count_where(actual_pos & ~pred_pos).alias("fn"),
        count_where(~actual_pos & ~pred_pos).alias("tn"),
    )


def score_deliveries(model: PipelineModel, stream: DataFrame) -> DataFrame:
    """Score every arriving row, whether it has a text or not: ``file_name,
    row_in_file, arrived_at, has_text, predicted_label``."""
    texts = stream.withColumn("has_text", F.col("text").isNotNull()).na.fill("", ["text"])
    return predict(model, texts, keep=(*ROW_KEY, "arrived_at", "has_text")).drop("prediction", "score")


def machine_share_by_hour(scored: DataFrame, machine: str = "ai", resent: str = "_copy.csv") -> DataFrame:
    """How much of the text that arrived in each UTC hour is judged machine-written:
    ``hour, texts, predicted_ai, ai_share``, from ``score_deliveries``.

    A file whose name ends in ``resent`` sends another one again.  Of the rows
    with one number in both, the one that arrived first counts, and the
    original's on a tie."""
    is_copy = F.endswith("file_name", F.lit(resent))
    original = F.when(is_copy, F.expr(f"concat(left(file_name, length(file_name) - {len(resent)}), '.csv')")).otherwise(F.col("file_name"))
    first = F.min(F.struct("arrived_at", is_copy.alias("is_copy"), "has_text", "predicted_label"))
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("first.arrived_at") / hour_us) * hour_us)
    per_hour = (
        scored.groupBy(original.alias("file"), "row_in_file")
        .agg(first.alias("first"))
        .filter("first.has_text")
        .groupBy(hour.alias("hour"))
        .agg(F.count("*").alias("texts"), count_where(F.col("first.predicted_label") == machine).alias("predicted_ai"))
    )
    return per_hour.withColumn("ai_share", F.col("predicted_ai") / F.col("texts"))


def share_alarms(hours: DataFrame, settle: str = "7 days", slack: float = 0.05, limit: float = 10.0) -> DataFrame:
    """When the machine-written share of the arriving texts left its early level:
    ``hour, texts, predicted_ai, level, rise, fall, alarm``, from
    ``machine_share_by_hour``.

    ``level`` is the share of the hours that start within ``settle`` of the first;
    each later hour has a row.  ``rise`` and ``fall`` add up how many texts too
    many or too few were judged machine-written, beyond ``slack`` of all texts, and
    never go below 0.  One that passes ``limit`` gives the alarm ``rise`` or ``fall``,
    and both start again at 0.

    The sums run over the hours and not over micro-batches, so a late file or a
    restart gives what one run over all files would.  They need the hours in one
    task, of which a year has 8,760 however many texts arrive.  Pass a written table, as
    it is read several times."""
    settled = hours.agg((F.min("hour") + F.expr(f"interval {settle}")).alias("at")).scalar()
    early = F.col("hour") < F.col("settled")
    hours = hours.withColumn("settled", settled)
    level = hours.where(early).agg(F.sum("predicted_ai") / F.sum("texts")).scalar()

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rise = fall = 0.0
        for batch in batches:
            sums = []
            for texts, machine, usual in zip(batch["texts"], batch["predicted_ai"], batch["level"]):
                rise = max(0.0, rise + machine - (usual + slack) * texts)
                fall = max(0.0, fall + (usual - slack) * texts - machine)
                alarm = "rise" if rise > limit else "fall" if fall > limit else None
                sums.append((rise, fall, alarm))
                if alarm:
                    rise = fall = 0.0
            yield batch.join(pd.DataFrame(sums, index=batch.index, columns=["rise", "fall", "alarm"]))

    later = hours.where(~early).select("hour", "texts", "predicted_ai", level.alias("level"))
    return later.repartition(1).sortWithinPartitions("hour").mapInPandas(
        add_up, "hour timestamp, texts long, predicted_ai long, level double, rise double, fall double, alarm string"
    )


# ---------------------------------------------------------------------- sinks


def _require_matching(spark: SparkSession, path: str, checkpoint: str) -> None:
    """A new checkpoint starts again at batch 0, which an output of earlier
    batches would take for one it already has."""
    if has_files(spark, path) and not has_files(spark, checkpoint):
        raise ValueError(f"{path} holds the output of another checkpoint than {checkpoint}; give both anew or neither")


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append ``stream`` to a file sink with its own checkpoint.  With
    ``available_now`` the query processes what is there and stops."""
    _require_matching(stream.sparkSession, path, checkpoint)
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(path)


def start_console(stream: DataFrame, checkpoint: str, trigger_seconds: int = 5) -> StreamingQuery:
    """Print each micro-batch untruncated, for watching a stream by eye."""
    return (
        stream.writeStream.format("console")
        .outputMode("append")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def drain(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Process every file available now into a table, stop, and return the
    table.  Rerunning with the same checkpoint and no new input adds nothing."""
    start_append(stream, path, checkpoint, fmt, available_now=True).awaitTermination()
    return stream.sparkSession.read.format(fmt).load(path)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch appends the same rows again under the same
        # batch id; readers keep one row per key from the latest batch, so a
        # replay changes nothing and no earlier output is ever removed.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Queries started inside keep their state in so many partitions, and go on
    with them after a restart."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def start_running_totals(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode; every micro-batch appends
    the keys it changed to ``path`` with a ``batch_id`` column.

    Every micro-batch saves each of the ``state_partitions`` and reports on it, changed or
    not.  One is enough for a few keys such as labels or days; the default is one per core."""
    _require_matching(aggregated.sparkSession, path, checkpoint)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    spark = aggregated.sparkSession
    with _state_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        return writer.start()


def read_running_totals(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's latest totals from the folders ``start_running_totals`` writes."""
    rows = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    if keys:
        out = rows.groupBy(*keys).agg(latest)
    else:
        out = rows.agg(latest)
    return out.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def running_totals(
    aggregated: DataFrame, path: str, checkpoint: str, keys: Sequence[str], state_partitions: int | None = None
) -> DataFrame:
    """Drain a streaming aggregation and return each key's final totals.  See
    ``start_running_totals`` for ``state_partitions``."""
    start_running_totals(aggregated, path, checkpoint, state_partitions=state_partitions).awaitTermination()
    values = [c for c in aggregated.columns if c not in keys]
    return read_running_totals(aggregated.sparkSession, path, keys, values)
