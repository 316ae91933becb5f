"""The real-time detector job.

    python -m raqim.streaming.jobs --model PATH --input FOLDER --output FOLDER \
        --checkpoint FOLDER [--trigger-seconds N [--timeout SECONDS]]

Loads a detector saved by ``raqim.operators.models.save_model`` (never refits),
watches ``--input`` for CSV files and appends one scored row per text to a
Parquet folder.  Without ``--trigger-seconds`` it processes the files present
and stops; a restart with the same checkpoint skips files already scored.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from raqim.operators.models import load_model
from raqim.plans import jobs as batch
from raqim.session import build_session, work_dir
from raqim.sources.outputs import require_writable
from raqim.streaming.pipelines import ROW_KEY, drain, machine_share_by_hour, score_deliveries, score_stream, share_alarms, start_append
from raqim.streaming.progress import name_files, record_progress
from raqim.streaming.source import LANDED_SCHEMA, read_text_stream


def stream_prediction(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    trigger_seconds: int | None = None,
    timeout: float | None = None,
    schema: T.StructType = LANDED_SCHEMA,
    keep: Sequence[str] = (*ROW_KEY, "label"),
    progress_path: str | None = None,
) -> DataFrame:
    """Score every new text in ``input_path`` with the saved detector and
    return the output table as it stands when the query stops.  ``schema``
    gives the columns of the files in their order and ``keep`` those that the
    scores carry.  Progress reports are appended to ``progress_path``."""
    model = load_model(model_path)
    stream = read_text_stream(spark, input_path, schema, max_files_per_trigger)
    scored = score_stream(model, name_files(stream) if progress_path else stream, keep)
    query = start_append(
        scored, output_path, checkpoint, available_now=trigger_seconds is None, trigger_seconds=trigger_seconds
    )
    if progress_path:
        record_progress(spark, query, progress_path, timeout=None if trigger_seconds is None else timeout)
        query.stop()
    elif trigger_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout)
        query.stop()
    return spark.read.parquet(output_path)


def hourly_machine_share(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    schema: T.StructType = LANDED_SCHEMA,
) -> DataFrame:
    """Score the new files in ``input_path`` and return, per hour of arrival, how
    much text is judged machine-written.

    Verdicts are appended to ``output_path`` and counted from there, so the hours
    stay right after a restart, and however late a file or its copy lands."""
    stream = read_text_stream(spark, input_path, schema, max_files_per_trigger)
    return machine_share_by_hour(drain(score_deliveries(load_model(model_path), stream), output_path, checkpoint))


def machine_share_alarms(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    schema: T.StructType = LANDED_SCHEMA,
) -> DataFrame:
    """Score the new files in ``input_path`` as ``hourly_machine_share`` does, and
    return the hours after the first week with an alarm wherever the share of
    machine-written text has shifted."""
    hours, staged = hourly_machine_share(spark, model_path, input_path, output_path, checkpoint, max_files_per_trigger, schema), work_dir(spark, "hours")
    hours.write.parquet(staged)
    return share_alarms(spark.read.parquet(staged))


def label_text_detector(
    spark: SparkSession, corpus_path: str, input_path: str, output_path: str, schema: T.StructType, max_files_per_trigger: int = 100
) -> DataFrame:
    """From files that hold only a label and a text to a scored stream.

    Splits the labelled CSV at ``corpus_path``, reports the test metrics of three
    detectors, saves the linear SVM and scores the files in ``input_path`` with it.
    ``output_path`` gets the folders ``splits``, ``metrics``, ``model``, ``scores``
    and ``checkpoint``; run ``stream_prediction`` on the last three to go on."""
    base = output_path.rstrip("/")
    require_writable(spark, base)
    batch.split_corpus_files(spark, corpus_path, f"{base}/splits", columns=("label", "text"))
    batch.evaluate_and_save(spark, f"{base}/splits", f"{base}/metrics", f"{base}/model")
    return stream_prediction(
        spark, f"{base}/model", input_path, f"{base}/scores", f"{base}/checkpoint", max_files_per_trigger,
        schema=schema, keep=("file_name", "label", "text"),
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m raqim.streaming.jobs", description="Score texts arriving as CSV files.")
    parser.add_argument("--model")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--max-files-per-trigger", type=int, default=100)
    parser.add_argument("--trigger-seconds", type=int)
    parser.add_argument("--timeout", type=float, help="seconds to run a continuous query before stopping it")
    parser.add_argument(
        "--columns",
        default=",".join(LANDED_SCHEMA.fieldNames()),
        help="columns of the files in their order, such as label,text (default: %(default)s)",
    )
    parser.add_argument("--progress", help="Parquet folder that progress reports are appended to")
    parser.add_argument("--by-hour", action="store_true", help="report the machine-written share per hour instead of scores")
    parser.add_argument("--alarms", action="store_true", help="report the hours in which the machine-written share left its early level")
    parser.add_argument("--corpus", help="labelled CSV to train on first; --model and --checkpoint are then made under --output")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if not args.corpus and not (args.model and args.checkpoint):
        parser.error("give --model and --checkpoint, or --corpus")
    spark = build_session("raqim-stream-prediction", args.master)
    known = {field.name: field for field in LANDED_SCHEMA}
    schema = T.StructType([known.get(name, T.StructField(name, T.StringType())) for name in args.columns.split(",")])
    if args.corpus:
        out = label_text_detector(spark, args.corpus, args.input, args.output, schema, args.max_files_per_trigger)
    elif args.by_hour or args.alarms:
        report = machine_share_alarms if args.alarms else hourly_machine_share
        out = report(spark, args.model, args.input, args.output, args.checkpoint, args.max_files_per_trigger, schema)
        out = out.where("alarm is not null") if args.alarms else out
        out.orderBy("hour").show(24, truncate=False)
    else:
        out = stream_prediction(
            spark, args.model, args.input, args.output, args.checkpoint,
            args.max_files_per_trigger, args.trigger_seconds, args.timeout, schema, progress_path=args.progress,
        )
    print(f"{out.count()} rows from {args.output}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
