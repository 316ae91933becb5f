"""SimHash near-duplicates, found by one-wildcard variants of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import slices, stored
from raqim.llm.components import connected_components

BITS = 64


def text_fingerprint(text: str | None, words: int) -> int:
    """The SimHash of ``text``: bit i is set if it is set in more than half of
    the hashes of its ``words``-word shingles, repeats included.  A-Z are
    lower-cased and words end at ASCII white space.  A shorter text is one
    shingle; one without words, or null, has fingerprint 0."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(words, len(found))
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[: len(found) - wide + 1].tolist(), ends[wide - 1 :].tolist(), strict=True)],
        "<u8",
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (a long with the 64 bits) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([text_fingerprint(text, words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], batch.column(2), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of at most ``distance`` bits that join ``prints`` (distinct, unsigned) into
    the same components as all such links, one fewer than each has members."""
    links, rest = [], prints
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            found, rest = rest[near], rest[~near]
            links += [(one, other) for other in found]
            waiting += list(found)
    return links


def _segments(distance: int) -> list[int]:
    """The masks of so few segments that two fingerprints which differ in at most
    ``distance`` bits differ in at most one bit of some segment."""
    count = distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def _blanked(segment: int, bits: int) -> list[int]:
    """``segment`` without each choice of ``bits`` of its bits, as signed longs."""
    single = [1 << i for i in range(BITS) if segment >> i & 1]
    masks = [segment - sum(chosen) for chosen in combinations(single, bits)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _file_under(masks: list[int], *within: str) -> Column:
    """One entry for each mask: the hash of the mask and what it leaves of the
    fingerprint.  Should two hashes be equal, a file has more to compare."""
    longs = F.array(*map(F.lit, masks)).cast("array<bigint>")
    return F.transform(longs, lambda mask: F.xxhash64(*within, mask, F.col("fingerprint").bitwiseAND(mask)))


def _filed(prints: DataFrame, distance: int, most_in_file: int) -> DataFrame:
    """``file, fingerprint`` for every file of each distinct fingerprint."""
    segments = _segments(distance)
    # A fingerprint is small and has many files: few partitions would become large ones.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = prints.select("fingerprint").distinct().repartition(tasks, F.xxhash64("fingerprint"))
    number = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _file_under(_blanked(x, 1)).alias("files")) for i, x in enumerate(segments)]))
    filed = each.select("fingerprint", number.alias("of")).select("of.segment", F.explode("of.files").alias("file"), "fingerprint")
    if len(segments) == 1:
        return filed.select("file", "fingerprint")
    large = stored(filed.groupBy("file").count().where(F.col("count") > most_in_file).select("file"), "large-files")
    if large.isEmpty():
        return filed.select("file", "fingerprint")
    finer = F.lit(None).cast("array<bigint>")
    for i in range(len(segments)):
        others = [mask for j, other in enumerate(segments) if j != i for mask in _blanked(other, distance // (len(segments) - 1))]
        finer = F.when(F.col("segment") == i, _file_under(others, "file")).otherwise(finer)
    split = filed.join(large, "file", "left_semi").select(F.explode(finer).alias("file"), "fingerprint")
    return filed.join(large, "file", "left_anti").select("file", "fingerprint").union(split)


def fingerprint_links(prints: DataFrame, distance: int = 4, most_in_file: int = 1_000_000) -> DataFrame:
    """Links ``a, b`` between the distinct ``fingerprint`` values of ``prints``,
    enough to join all that differ in at most ``distance`` bits.

    The bits are cut into so few segments that two linked fingerprints differ
    in at most one bit of some segment.  They then agree on that segment once
    its differing bit is blanked out.  So each fingerprint is filed under every
    segment with every one of its bits blanked, 64 entries whatever the
    distance, and only fingerprints in one file are compared, in full.  A file
    of many near copies yields a spanning tree and not all of its pairs.

    A file with more than ``most_in_file`` fingerprints is split by the other
    segments, one of which again has few differing bits to blank.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edge = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(keys)]])
            pair = starts[ends - starts == 2]
            pair = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= distance]
            links = list(zip(values[pair], values[pair + 1], strict=True))
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
                links += spanning_links(values[a:b], distance)
            both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # a file may go on in the next batch
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or held and held[-1][0][-1] != keys[0]:
                held.append((keys[:last], values[:last]))
                yield linked(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield linked(*map(np.concatenate, zip(*held, strict=True)))

    return (
        _filed(prints, distance, most_in_file)
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose SimHash fingerprints are
    joined by links of at most ``distance`` differing bits: ``doc_id,
    fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that can be reached.

    Texts without words, nulls included, have fingerprint zero and are linked
    like any other.  A row with a null ``doc_id`` is grouped too but never names
    a component, unless all ids in it are null.  Repeated rows come back as
    often as they occur; other columns are ignored.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    roots = stored(connected_components(fingerprint_links(prints, distance)), "fingerprint-roots")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    # Stored, so that the join can split a group of many different fingerprints.
    smallest = stored(classes.groupBy("root").agg(F.min("first").alias("component_id")), "component-names")
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``documents`` that stay when one document of each group of
    near-duplicates does: the one with the smallest ``doc_id``, or any one if no
    document in the group has an id.  All columns are kept.  Documents of
    different groups all stay, even if they share an id or have none.  Rows
    equal in ``doc_id`` and ``text`` count as one document, of which one stays."""
    prints = stored(fingerprints(documents, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")).alias("first")
    roots = stored(connected_components(fingerprint_links(prints, distance)), "fingerprint-roots").toDF("fingerprint", "root")
    classes = prints.groupBy("fingerprint").agg(first).join(roots, "fingerprint", "left")
    kept = classes.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_hash"])
    staying = documents.join(kept, same, "left_semi")
    return staying.dropDuplicates(["doc_id", "text"])
