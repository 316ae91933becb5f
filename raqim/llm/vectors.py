"""Near-duplicate vectors, found by cross-polytope hashing with several probes.

Vectors are turned by fast Hadamard rotations; each rotation's hash is the axis,
with its sign, that the turned vector is closest to.  Near copies mostly share a
hash, so they are first gathered into *cells*: balls so small that all their
vectors are linked.  A cell is then treated like one vector.  This keeps a group
that holds a third of all vectors from being compared, or written, pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import slices, stored
from raqim.llm.components import connected_components

SEED = 42
# Angles are compared with this margin, far above the rounding errors of doubles.
MARGIN = 1e-6
# How many of the closest axes of each rotation take part in the probes.
NEAR_AXES = 4


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Turn each row of ``vectors`` (a power of two long) by as many rounds of
    random sign flips and a Hadamard transform as ``signs`` has rows."""
    n, size = vectors.shape
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < size:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def buckets(units: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` buckets of hash table ``table`` that each row of ``units``
    most likely shares with its neighbours; its own bucket comes first."""
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    padded = np.pad(units, ((0, 0), (0, size - units.shape[1])))
    signs = np.random.default_rng([SEED, table, units.shape[1]]).choice([-1.0, 1.0], (hashes, 3, size))
    choices = np.array(list(product(range(min(NEAR_AXES, size)), repeat=hashes)))
    cost = np.zeros((len(units), len(choices)))
    code = np.full((len(units), len(choices)), table * 1_000_003 + units.shape[1], np.uint64)
    for turn, rank in zip(signs, choices.T, strict=True):
        turned = rotate(padded, turn)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :NEAR_AXES]
        along = np.take_along_axis(turned, axes, 1)
        gap = (np.abs(along[:, :1]) - np.abs(along)) ** 2
        cost += gap[:, rank]
        code = code * np.uint64(0x9E3779B97F4A7C15) + (2 * axes + (along > 0)).astype(np.uint64)[:, rank]
    best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(code, best, 1).view(np.int64)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The lists of ``column`` as matrices, one for each length, with their places."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _angles(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cosines and angles between the unit vectors in two columns of lists."""
    cosines = np.zeros(len(a))
    for places, left in _by_length(a):
        right = b.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(left.shape)
        cosines[places] = np.einsum("ij,ij->i", left, right)
    return cosines, np.arccos(np.clip(cosines, -1, 1))


def _mapped(df: DataFrame, make: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``make`` applied to small Arrow batches of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(make(batch))

    return df.mapInArrow(run, schema)


def _unit_vectors(vectors: DataFrame, hashes: int) -> DataFrame:
    """``row, vec_id, unit, near``: usable vectors at length one, and a hash that
    near copies mostly share.  Others have a null ``unit``."""

    def make(batch: pa.RecordBatch) -> dict:
        units, near = [None] * batch.num_rows, [None] * batch.num_rows
        usable = np.flatnonzero(batch.column("embedding").is_valid().to_numpy(zero_copy_only=False))
        for places, matrix in _by_length(batch.column("embedding").take(pa.array(usable))):
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            own = buckets(matrix, 0, 2 * hashes, 1)[:, 0]
            for place, unit, key in zip(usable[places], matrix, own, strict=True):
                units[place], near[place] = unit, key
        return {
            "row": batch.column("row"),
            "vec_id": batch.column("vec_id"),
            "unit": pa.array(units, pa.list_(pa.float64())),
            "near": pa.array(near, pa.int64()),
        }

    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists(values, lambda x: x != 0)
    numbered = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, values).alias("embedding")
    )
    return _mapped(numbered, make, "row long, vec_id long, unit array<double>, near long")


def _centres(units: DataFrame) -> DataFrame:
    """``near, first, centre``: for each set of vectors with the same ``near``
    hash its first row and its mean direction."""
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("unit"))))
    sums = units.groupBy("near").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), total.alias("total"))
    length = F.sqrt(F.aggregate("total", F.lit(0.0), lambda done, x: done + x * x))
    centre = F.transform("total", lambda x: x / F.col("length"))
    return sums.where("n > 1").withColumn("length", length).where("length > 0").select("near", "first", centre.alias("centre"))


def _with_cells(units: DataFrame, centres: DataFrame, widest: float) -> DataFrame:
    """``row, vec_id, unit, cell, away``: vectors within the angle ``widest`` of
    their centre share its cell, which has an odd number; others have their own."""

    def make(batch: pa.RecordBatch) -> dict:
        row = batch.column("row").to_numpy()
        cell, away = 2 * row, np.zeros(len(row))
        gathered = np.flatnonzero(batch.column("first").is_valid().to_numpy(zero_copy_only=False))
        if len(gathered):
            chosen = batch.take(pa.array(gathered))
            angle = _angles(chosen.column("unit"), chosen.column("centre"))[1]
            inside = angle <= widest
            cell[gathered[inside]] = 2 * chosen.column("first").to_numpy()[inside] + 1
            away[gathered[inside]] = angle[inside]
        return {"row": row, "vec_id": batch.column("vec_id"), "unit": batch.column("unit"), "cell": cell, "away": away}

    return _mapped(units.join(centres, "near", "left"), make, "row long, vec_id long, unit array<double>, cell long, away double")


def _meeting_cells(rows: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """Pairs of cells ``a < b`` of which one has a vector whose own bucket a
    vector of the other probes."""

    def make(batch: pa.RecordBatch) -> dict:
        entries = []
        cells = batch.column("cell").to_numpy()
        for places, units in _by_length(batch.column("unit")):
            for table in range(1, tables + 1):
                found = buckets(units, table, hashes, probes)
                own = np.zeros(found.shape, np.int64)
                own[:, 0] = 1
                entries.append(np.stack([found.ravel(), np.repeat(cells[places], found.shape[1]), own.ravel()]))
        bucket, cell, own = np.unique(np.concatenate(entries, axis=1), axis=1)
        return {"bucket": bucket, "cell": cell, "own": own}

    filed = _mapped(rows.select("unit", "cell"), make, "bucket long, cell long, own long")
    filed = stored(filed.groupBy("bucket", "cell").agg(F.max("own").alias("own")), "buckets")
    owners = filed.where("own = 1").select("bucket", F.col("cell").alias("owner"))
    met = filed.join(owners, "bucket").where("cell <> owner")
    return met.select(F.least("cell", "owner").alias("a"), F.greatest("cell", "owner").alias("b")).distinct()


def _compared(pairs: DataFrame, similarity: float) -> DataFrame:
    """``a, b, n_a, n_b, linked`` for pairs of cells: whether all of their vectors are
    linked (true), none are (false), or single vectors have to be compared (null)."""
    limit = float(np.arccos(similarity))

    def make(batch: pa.RecordBatch) -> dict:
        cosine, angle = _angles(batch.column("unit_a"), batch.column("unit_b"))
        reach = batch.column("reach_a").to_numpy() + batch.column("reach_b").to_numpy()
        single = reach == 0
        linked = np.where(single, cosine >= similarity, angle + reach <= limit - MARGIN)
        known = single | linked | (angle - reach > limit + MARGIN)
        return {name: batch.column(name) for name in ("a", "b", "n_a", "n_b")} | {"linked": pa.array(linked, mask=~known)}

    return _mapped(pairs.where("size(unit_a) = size(unit_b)"), make, "a long, b long, n_a long, n_b long, linked boolean")


def _linked_rows(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of single vectors whose cosine is at least ``similarity``."""

    def make(batch: pa.RecordBatch) -> dict:
        near = pa.array(_angles(batch.column("unit_a"), batch.column("unit_b"))[0] >= similarity)
        return {name: batch.column(name).filter(near) for name in ("a", "b", "row_a", "row_b")}

    return _mapped(pairs, make, "a long, b long, row_a long, row_b long")


def _named(df: DataFrame, side: str, key: str = "cell") -> DataFrame:
    """``df`` as one side of a pair: ``key`` becomes ``side``, other columns end with it."""
    return df.select(*[F.col(name).alias(side if name == key else f"{name}_{side}") for name in df.columns])


def link_vectors(
    vectors: DataFrame, similarity: float = 0.9, tables: int = 6, hashes: int = 3, probes: int = 16
) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least
    ``similarity``: one row for each with ``vec_id, n_links`` (others linked
    directly), ``component_id`` (the smallest ``vec_id`` that links reach) and
    ``kept`` (whether that is its own).

    A pair is found if one vector lies in a bucket that the other probes in any
    of ``tables`` hash tables.  With 64 numbers and a cosine of 0.9 that misses
    about one pair in 200, and far fewer above.  Each found pair is checked in
    double precision, so no link is below ``similarity``.  A table has
    ``(2 * length) ** hashes`` buckets: billions of vectors need more hashes,
    and more tables for the same recall.

    Vectors that are null, empty or zero, or hold a null or an infinite or
    undefined number, link with nothing, and neither do vectors of different
    lengths.  Repeated rows count as vectors of their own.  A null ``vec_id``
    never names a component unless all in it are null.  Other columns are
    ignored.
    """
    given = stored(_unit_vectors(vectors, hashes), "unit-vectors")
    units = given.where("unit is not null")
    centres = stored(_centres(units), "centres")
    rows = stored(_with_cells(units, centres, float(np.arccos(similarity)) / 2 - MARGIN), "vectors-in-cells")

    alone = rows.where("cell % 2 = 0").select("cell", F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("reach"), "unit", "vec_id")
    shared = rows.where("cell % 2 = 1").groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("reach"), F.min("vec_id").alias("vec_id"))
    shared = shared.join(centres.select((2 * F.col("first") + 1).alias("cell"), F.col("centre").alias("unit")), "cell")
    cells = stored(alone.unionByName(shared), "cells")

    sides = cells.select("cell", "n", "reach", "unit")
    met = _meeting_cells(rows, tables, hashes, probes).join(_named(sides, "a"), "a").join(_named(sides, "b"), "b")
    compared = stored(_compared(met, similarity), "compared-cells")
    whole = compared.where("linked")
    members = rows.select("cell", "row", "unit")
    closer = compared.where("linked is null").select("a", "b").join(_named(members, "a"), "a").join(_named(members, "b"), "b")
    single = stored(_linked_rows(closer, similarity), "linked-vectors")

    edges = whole.select("a", "b").union(single.select("a", "b"))
    roots = stored(connected_components(edges).toDF("cell", "root"), "cell-roots")
    classes = cells.select("cell", "n", "vec_id").join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    names = stored(classes.groupBy("root").agg(F.min("vec_id").alias("component_id")), "component-names")
    by_cell = whole.select(F.col("a").alias("cell"), F.col("n_b").alias("n")).union(whole.select("b", "n_a"))
    by_cell = by_cell.groupBy("cell").agg(F.sum("n").alias("others"))
    summary = stored(
        classes.join(names, "root").join(by_cell, "cell", "left").select("cell", "component_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links")),
        "linked-cells",
    )
    by_row = single.select(F.col("row_a").alias("row")).union(single.select("row_b")).groupBy("row").agg(F.count(F.lit(1)).alias("more"))
    linked = rows.select("row", "vec_id", "cell").join(summary, "cell").join(by_row, "row", "left")
    linked = linked.select("vec_id", (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id")
    unlinked = given.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(unlinked).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
