"""Vector best-fit packing of documents into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raqim.llm.common import slices, stored
from raqim.llm.tokens import share_tokenizer, text_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of documents, and attention
    cost (the sum of squared piece lengths).  The defaults let the token limit
    alone decide how full a sequence gets."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


def plan_sequences(
    counts: dict[int, int],
    limits: Limits = Limits(),
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
    rule: str = "norm",
) -> pd.DataFrame:
    """Where pieces of each length go: rows ``length, rank, number, sequence_id,
    offset`` say that the pieces ranked from ``rank`` on among those of that
    length go to ``number`` consecutive sequences, each at ``offset``.

    Longest pieces first, each into the open sequence that has room in all
    three dimensions and fits best.  ``rule`` "norm" takes the smallest
    weighted norm of the room left over, "dot" the largest weighted dot product
    of piece and room.  Equal sequences are handled together, so the work
    follows the number of different lengths and not the number of pieces.
    """
    room = np.array([limits.tokens, limits.documents, limits.attention], float)
    scale = np.array(weights)
    free = np.empty((0, 3))  # room left, for each set of equal sequences
    first, size = np.empty(0, np.int64), np.empty(0, np.int64)
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        rank, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                share, rest = need / room, free[fits] / room
                score = ((rest - share) ** 2 * scale).sum(axis=1) if rule == "norm" else -(rest * share * scale).sum(axis=1)
                best = fits[np.argmin(score)]
                number = min(left, int(size[best]))
                runs.append((length, rank, number, int(first[best]), int(limits.tokens - free[best, 0])))
                if number < size[best]:
                    free = np.vstack([free, free[best]])
                    first = np.append(first, first[best] + number)
                    size = np.append(size, size[best] - number)
                    size[best] = number
                free[best] -= need
                rank, left = rank + number, left - number
            else:
                each = int(min(room // need))
                number, held = (left // each, each) if left >= each else (1, left)
                for i in range(held):
                    runs.append((length, rank, number, opened, i * length))
                    rank, left = rank + number, left - number
                free = np.vstack([free, room - held * need])
                first, size = np.append(first, opened), np.append(size, number)
                opened += number
        open_ = free[:, 0] > 0
        free, first, size = free[open_], first[open_], size[open_]
    return pd.DataFrame(runs, columns=["length", "rank", "number", "sequence_id", "offset"])


def token_pieces(documents: DataFrame, length: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """The ids of every text, with ``end_id`` after each, cut into pieces of at
    most ``length``: ``doc_id, piece, start, length, ids_crc32``.  A null text
    counts as empty, so every row has at least one piece."""
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), text_encoder(shared.value)(batch.column(1).to_pylist()), strict=True):
                ids += end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(pieces: DataFrame, limits: Limits = Limits(), shard_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece,
    start, length, ids_crc32``).

    Pieces of one length are interchangeable.  So the driver needs only their
    number for each length, at most ``limits.tokens`` rows however large the
    corpus is, and each piece then finds its place by its rank among those of
    its length.  Ranks are counted in shards of about ``shard_rows`` pieces, as
    one length may be very common.  Repeated rows are packed one by one; no
    rows give no sequences.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = {length: group for length, group in plan_sequences(counts, limits).groupby("length")}
    shards = max(1, sum(counts.values()) // shard_rows)
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    in_shard = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("length", "shard").count().select(
        "length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    ranked = (
        sharded.withColumn("in_shard", F.row_number().over(in_shard) - 1)
        .join(offsets, ["length", "shard"])
        .select(*pieces.columns, (F.col("before") + F.col("in_shard")).alias("rank"))
    )

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, group in frame.groupby("length"):
                run = runs[length]
                at = np.searchsorted(run["rank"].to_numpy(), group["rank"].to_numpy(), side="right") - 1
                yield group.drop(columns="rank").assign(
                    sequence_id=run["sequence_id"].to_numpy()[at] + group["rank"].to_numpy() - run["rank"].to_numpy()[at],
                    offset=run["offset"].to_numpy()[at],
                )

    names = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInPandas(place, f"{names}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into as few sequences as
    best-fit finds: one row per piece with ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  Only documents longer than a sequence
    are cut.  Texts are tokenized once, into a stored table of pieces.

    A null text counts as empty, a null ``doc_id`` stays null, repeated rows are
    packed one by one, and other columns are ignored.
    """
    return pack_pieces(stored(token_pieces(documents, limits.tokens, tokenizer), "pieces"), limits)
