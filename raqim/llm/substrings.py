"""Removal of long byte strings that occur more than once in a corpus.

The corpus is cut so that equal strings meet in one group and in one column.
In every window of ``length`` bytes the shingle with the smallest hash is its
anchor.  Consecutive windows with the same anchor form a segment, and a window
can only be equal to windows of segments whose anchor has the same bytes, at the
same distance from it.  The segments of a group, aligned at their anchors, are
then the documents of a column-wise suffix sort (``repeated_windows``).
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import slices, stored

ANCHOR = 64  # bytes of an anchor; a power of two
PLACE = np.uint64((1 << 36) - 1)  # the bits of a sort key that hold a place
BEYOND = 255  # a byte that UTF-8 never has: the segment doesn't reach this column
TOGETHER = 5_000  # segments of small groups that are sorted at once


@dataclass
class Segments:
    """Parallel arrays, one entry per segment: number of the text, first window,
    number of windows, place of the anchor, and hashes of anchor and segment."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def _smallest(keys: np.ndarray, wide: int) -> np.ndarray:
    """The minimum of each ``wide`` consecutive keys."""
    n = len(keys) - wide + 1
    blocks = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, wide)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[wide - 1 : wide - 1 + n])


def cut_segments(texts: list[bytes], length: int) -> Segments:
    """Cut ``texts`` into segments; those shorter than ``length`` have none."""
    from xxhash import xxh3_64_intdigest

    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    empty = np.empty(0, np.int64)
    if not len(texts) or sizes.max() < length:
        return Segments(*[empty] * 6)
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    half = 1
    while half < ANCHOR:  # the hash of twice as many bytes, from those of both halves
        hashes = (hashes[:-half] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[half:] + np.uint64(half))
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        half *= 2
    keys = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_smallest(keys, length - ANCHOR + 1) & PLACE).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)  # windows that don't cross into the next text
    long_enough = sizes >= length
    inside[starts[long_enough]] += 1
    inside[(starts + sizes)[long_enough] - length + 1] -= 1
    inside = np.cumsum(inside[: len(anchors)], dtype=np.int8) > 0
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    new[starts[long_enough]] = True
    first = np.flatnonzero(new & inside)
    stops = np.flatnonzero(np.append((new | ~inside)[1:], True) & inside) + 1
    text = np.searchsorted(starts, first, side="right") - 1
    whole = [xxh3_64_intdigest(data[a : b + length - 1]) for a, b in zip(first.tolist(), stops.tolist(), strict=True)]
    return Segments(
        text, first - starts[text], stops - first, anchors[first] - starts[text], hashes[anchors[first]].view(np.int64), np.array(whole, np.uint64).view(np.int64)
    )


def repeated_windows(segments: list[bytes], anchors: np.ndarray, groups: np.ndarray, length: int) -> list[list[int]]:
    """For each of ``segments`` the windows that another segment of its group
    has too, as a flat list of first and past-the-end numbers.

    The segments are sorted by suffix, column by column from the right.  Each
    round puts the next symbol of every segment before its suffix.  The new
    order is the old one sorted stably by that symbol, which is one column of the
    Burrows-Wheeler transform, and the common prefix of neighbours is the
    smallest one between them before.  Columns are laid out in a file and read
    one after the other; memory holds only order and prefixes.

    ``groups`` must be ascending; ``anchors`` are the places to align.
    """
    n, sizes = len(segments), np.array([len(segment) for segment in segments])
    shift = anchors.max() - anchors  # column of each segment's first byte
    wide = int((shift + sizes).max())
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, np.uint8, "w+", shape=(wide, n))
        for at in range(0, n, 4096):
            rows = np.full((min(4096, n - at), wide), BEYOND, np.uint8)
            for row, segment, left in zip(rows, segments[at : at + 4096], shift[at : at + 4096].tolist(), strict=True):
                row[left : left + len(segment)] = np.frombuffer(segment, np.uint8)
            columns[:, at : at + 4096] = rows.T

        order = np.arange(n)
        joined = np.append(False, groups[1:] == groups[:-1])  # has a neighbour before it
        number = np.cumsum(~joined)
        common = np.full(n, wide)  # first column in which a suffix differs from the one before
        shared, turns = np.zeros(n, bool), []
        for column in range(wide - 1, -1, -1):
            symbols = columns[column][order]
            wrong = np.flatnonzero(joined[1:] & (symbols[1:] < symbols[:-1])) + 1
            if len(wrong):
                unsorted = np.zeros(number[-1] + 1, bool)
                unsorted[number[wrong]] = True
                places = np.flatnonzero(unsorted[number])
                by = np.argsort(number[places] * 256 + symbols[places], kind="stable")
                before = np.append(common[places], wide)
                jump = np.flatnonzero(by[1:] > by[:-1] + 1)
                now = before[by]
                if len(jump):
                    ranges = np.stack([by[jump] + 1, by[jump + 1] + 1], axis=1).ravel()
                    now[jump + 1] = np.minimum.reduceat(before, ranges)[::2]
                order[places], common[places], symbols[places] = order[places[by]], now, symbols[places[by]]
            differs = ~joined | (symbols == BEYOND)
            differs[1:] |= symbols[1:] != symbols[:-1]
            common[differs] = column
            if column <= wide - length:
                equal = common - column >= length
                equal[:-1] |= equal[1:]
                now = np.zeros(n, bool)
                now[order[equal]] = True
                turned = np.flatnonzero(now != shared)
                turns.append((turned, np.full(len(turned), column + 1)))
                shared = now
        left = np.flatnonzero(shared)
        turns.append((left, np.zeros(len(left), int)))
        del columns
    found: list[list[int]] = [[] for _ in segments]
    which, where = map(np.concatenate, zip(*turns[::-1], strict=True))
    for segment, place in zip(which.tolist(), (where - shift[which]).tolist(), strict=True):
        found[segment].append(place)
    return found


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _rows(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])


def _wanted(batch: pa.RecordBatch, length: int) -> Iterator[tuple[bytes, int, int, int, int, int, int]]:
    """Each segment listed in the column ``wanted``, once, with its anchor,
    number of windows, hashes and copies."""
    texts, wanted = _texts(batch), [{(x["core"], x["whole"]): x["copies"] for x in row} for row in batch.column("wanted").to_pylist()]
    found = cut_segments(texts, length)
    for text, first, windows, anchor, core, whole in zip(*(column.tolist() for column in vars(found).values()), strict=True):
        copies = wanted[text].pop((core, whole), None)
        if copies:
            yield texts[text][first : first + windows + length - 1], anchor - first, windows, core, whole, copies


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = TOGETHER) -> Iterator[pa.Table]:
    """Tables of at most about ``2 * rows`` rows from ``batches`` sorted by ``core``,
    each with all rows of its groups.  Only a larger group gives a larger table."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, rows):
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            table = pa.Table.from_batches(held)
            core = table.column("core").to_numpy()
            complete = int(np.searchsorted(core, core[-1]))  # the last group may go on
            if complete:
                yield table.slice(0, complete)
            held = table.slice(complete).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_segments(asked: DataFrame, length: int) -> DataFrame:
    """``core, whole, shared`` for the segments in ``asked``, by suffix sorting."""
    schema = "core long, whole long, copies long, windows int, anchor int, bytes binary"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            if rows := list(_wanted(batch, length)):
                data, anchor, windows, core, whole, copies = zip(*rows, strict=True)
                yield _rows(schema, [*map(pa.array, (core, whole, copies)), pa.array(windows, pa.int32()), pa.array(anchor, pa.int32()), pa.array(data, pa.binary())])

    def sort(table: pa.Table) -> pa.RecordBatch:
        core, whole, copies, windows, anchor, data = table.columns
        shared = repeated_windows(data.to_pylist(), anchor.to_numpy(), core.to_numpy(), length)
        for i in np.flatnonzero(copies.to_numpy() > 1).tolist():
            shared[i] = [0, windows[i].as_py()]
        return pa.RecordBatch.from_arrays(
            [core.combine_chunks(), whole.combine_chunks(), pa.array(shared, pa.list_(pa.int32()))], ["core", "whole", "shared"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(sort, whole_groups(batches))

    return (
        asked.mapInArrow(extract, schema)
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(compare, "core long, whole long, shared array<int>")
    )


def _counted_windows(asked: DataFrame, length: int) -> DataFrame:
    """The same as ``_sorted_segments`` for groups too large to sort in one
    task: every window is counted by its 128-bit hash."""
    schema = "core long, whole long, copies long, at int, window binary"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in slices(batches, 20):
            rows = [
                (core, whole, copies, at, xxh3_128_digest(data[at : at + length]))
                for data, _, windows, core, whole, copies in _wanted(batch, length)
                for at in range(windows)
            ]
            if rows:
                core, whole, copies, at, window = zip(*rows, strict=True)
                yield _rows(schema, [*map(pa.array, (core, whole, copies)), pa.array(at, pa.int32()), pa.array(window, pa.binary())])

    windows = stored(asked.mapInArrow(extract, schema), "windows")
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    places = F.transform(F.sort_array(F.collect_set("at")), lambda at: F.array(at, at + 1))
    return windows.join(repeated, "window").groupBy("core", "whole").agg(F.flatten(places).alias("shared"))


def remove_repeated_strings(documents: DataFrame, length: int = 400, most_variants: int = 100_000) -> DataFrame:
    """Remove from each ``text``, taken as UTF-8 bytes, every byte covered by a
    string of ``length`` bytes that also starts anywhere else in ``documents``:
    ``doc_id, n_bytes, removed`` (maximal runs as structs ``start, end``) and
    ``kept``, the remaining bytes as binary, which may cut a character in two.

    All occurrences go, the first included, and strings are judged on the input.
    Matches never cross documents, but may lie within one.  Equal segments are
    compared once for all their copies.  A group with more than
    ``most_variants`` different segments is settled by window hashes instead of
    one task's suffix sort.

    Null texts are empty.  Repeated rows are documents of their own, so their
    long texts go altogether.  Other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} at least")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found = cut_segments(_texts(batch), length)
            rows = pa.array(found.text, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found.core), pa.array(found.whole)],
                ["doc_id", "text_hash", "core", "whole"],
            )

    segments = stored(texts.mapInArrow(list_segments, f"doc_id {id_type}, text_hash long, core long, whole long"), "segments")
    variants = segments.groupBy("core", "whole").agg(
        F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash")
    )
    groups = segments.groupBy("core").agg(F.count("*").alias("members")).where("members > 1")
    sizes = variants.groupBy("core").agg(F.count("*").alias("variants"))
    candidates = stored(variants.join(groups, "core").join(sizes, "core"), "segment-variants")

    def ask(chosen: DataFrame) -> DataFrame:
        per_text = chosen.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(
            F.collect_list(F.struct("core", "whole", "copies")).alias("wanted")
        )
        distinct = texts.join(per_text, (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id")))
        return distinct.select("text", "wanted")

    shared = _sorted_segments(ask(candidates.where(F.col("variants") <= most_variants)), length)
    large = candidates.where(F.col("variants") > most_variants)
    if not large.isEmpty():
        shared = shared.union(_counted_windows(ask(large), length))
    shared = stored(shared.where(F.size("shared") > 0).groupBy("core", "whole").agg(F.first("shared").alias("shared")), "shared-windows")
    decisions = (
        segments.join(shared, ["core", "whole"])
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.collect_set(F.struct("core", "whole", "shared")).alias("decisions"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            data = _texts(batch)
            shared = [{(x["core"], x["whole"]): x["shared"] for x in row or ()} for row in batch.column("decisions").to_pylist()]
            busy = [i for i, row in enumerate(shared) if row]
            cover = {i: np.zeros(len(data[i]) + 1, np.int32) for i in busy}
            found = cut_segments([data[i] for i in busy], length)
            for text, first, core, whole in zip(found.text.tolist(), found.first.tolist(), found.core.tolist(), found.whole.tolist(), strict=True):
                runs = shared[busy[text]].get((core, whole), ())
                for a, b in zip(runs[::2], runs[1::2], strict=True):
                    cover[busy[text]][first + a] += 1
                    cover[busy[text]][first + b + length - 1] -= 1
            removed, kept = [[] for _ in data], list(data)
            for i in busy:
                gone = np.cumsum(cover[i][:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
                removed[i] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept[i] = np.frombuffer(data[i], np.uint8)[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, data), pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    same = (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    return (
        texts.join(decisions, same, "left")
        .select("doc_id", "text", "decisions")
        .mapInArrow(remove, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    )
