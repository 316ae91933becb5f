"""Benchmark passages in training documents, found by winnowed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import slices, stored

# Digits, a-z and all bytes beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(
    b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WordHashes(dict):
    """64-bit hashes of words, of which the latest are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def winnow(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` word hashes the smallest hash of the
    shingles of half that length in it: every shared window has a shared
    fingerprint."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    wide = (length + 1) // 2
    count = len(words) - wide + 1
    hashes = np.full(count, length, np.uint64)
    for i in range(wide):
        hashes = (hashes ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return np.lib.stride_tricks.sliding_window_view(hashes, length - wide + 1).min(axis=1).view(np.int64)


def _passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Every passage of every item: ``print, length, passage, item``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def passages() -> Iterator[tuple[int, int, bytes, str | None]]:
            for batch in slices(batches):
                for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                    words = words_of(text.as_py())
                    length = min(window, len(words))
                    for at, mark in enumerate(winnow(hashes.of(words), length).tolist() if words else ()):
                        yield mark, length, b" ".join(words[at : at + length]), item

        types = [pa.int64(), pa.int32(), pa.binary(), pa.string()]
        for rows in batched(passages(), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["print", "length", "passage", "item"])

    return benchmark.select(F.col("item_id").cast("string"), F.col("text").alias("text")).mapInArrow(
        cut, "print long, length int, passage binary, item string"
    )


def _fingerprints(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id, text_hash, n_words`` and the distinct fingerprints ``prints``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            words = [hashes.of(words_of(text)) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            prints = [np.unique(np.concatenate([np.zeros(0, np.int64), *[winnow(each, length) for length in lengths]])) for each in words]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, words), pa.int64()), pa.array(prints, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_words", "prints"],
            )

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("text")).mapInArrow(
        scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, prints array<long>"
    )


def _suspects(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows of ``documents`` (``of_id, of_hash, text, prints``) whose
    fingerprint is in ``prints``: ``of_id, of_hash, at, found``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, 50):
            rows, places, found = [], [], []
            for row, (text, prints) in enumerate(zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3))):
                words = words_of(text)
                hashed, known = hashes.of(words), prints.values.to_numpy()
                for length in lengths:
                    for at in np.flatnonzero(np.isin(winnow(hashed, length), known)).tolist():
                        rows.append(row)
                        places.append(at)
                        found.append(b" ".join(words[at : at + length]))
            keys = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(places, pa.int32()), pa.array(found, pa.binary())], ["of_id", "of_hash", "at", "found"])

    return documents.select("of_id", "of_hash", "text", "prints").mapInArrow(
        cut, f"of_id {documents.schema['of_id'].dataType.simpleString()}, of_hash long, at int, found binary"
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``) the places of all words
    that lie in a passage of ``benchmark`` (``item_id``, ``text``): ``doc_id,
    text_hash, n_words, hit`` (word numbers from 0) and ``items``.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one.  Documents and items are winnowed: the smallest shingle hash
    of each window is its fingerprint.  The fingerprints of both are joined, and
    the windows behind a shared one are then joined by their words with the
    distinct passages, each of which lists its items once.  No passage is missed
    and none is reported wrongly.

    Both sides are tables throughout, so the benchmark may be as large as the
    documents; Spark sends a small one to every task.  Null texts have no words,
    an item with a null ``item_id`` marks words but is not named, repeated
    items count once, and repeated documents come back as often as they occur.
    """
    passages = stored(_passages(benchmark, window), "benchmark-passages")
    lengths = sorted(row.length for row in passages.select("length").distinct().collect())
    known = stored(passages.select("print").distinct(), "benchmark-fingerprints")
    # Stored before the join, so that Spark can split a passage that most documents have.
    named = stored(passages.groupBy("passage", "length").agg(F.collect_set("item").alias("named")), "benchmark-items")
    marked = stored(_fingerprints(documents, lengths), "document-fingerprints")
    shared = stored(
        marked.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), F.explode("prints").alias("mark"))
        .join(known, F.col("mark") == F.col("print"))
        .groupBy("of_id", "of_hash")
        .agg(F.collect_set("print").alias("prints")),
        "shared-fingerprints",
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))
    same = (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    places = F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))
    items = F.flatten(F.collect_set("named"))
    found = (
        _suspects(texts.join(shared, same), lengths)
        .join(named, F.col("found") == F.col("passage"))
        .groupBy("of_id", "of_hash")
        .agg(F.array_sort(F.array_distinct(places)).alias("hit"), F.array_sort(F.array_distinct(items)).alias("items"))
    )
    return marked.join(found, same, "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` without any benchmark passage, all columns kept."""
    hit = find_benchmark_passages(documents, benchmark, window).where(F.size("hit") > 0)
    hit = hit.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    same = documents["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(documents["text"]) == hit["hit_hash"])
    return documents.join(hit, same, "left_anti")
