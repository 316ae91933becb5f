"""Passages that one text took from another, found by local alignment of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from raqim.functions.text import tokens

SAME, DIFFERENT, UNPAIRED = 2, -1, -1
# A cell holds its score and, in the lower bits, where its passages begin.
PLACE_BITS = 20
POINT = 1 << 2 * PLACE_BITS
# Cells of a row of scores that are filled at once, over all pairs.
CELLS = 1 << 14


def closest_passages(first: Sequence[str], second: Sequence[str]) -> tuple[int, int | None, int | None, int | None, int | None]:
    """The highest score of any alignment of a passage of ``first`` with one of
    ``second``, and the first and last word of both passages."""
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64) for words in (first, second))
    found = align_pairs(np.concatenate([a, b]), np.array([len(a)]), np.array([len(b)]))
    score, *places = (int(column[0]) for column in found)
    return (score, *places) if score else (0, None, None, None, None)


def align_pairs(words: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """``closest_passages`` of many pairs of texts: their scores and the four places,
    which mean nothing where the score is 0.

    ``words`` holds the numbered words of all first texts, then those of all second ones;
    ``first`` and ``second`` are their lengths.  Pairs of similar length are aligned
    together, as many as ``CELLS`` allows."""
    if max(first.max(initial=0), second.max(initial=0)) >= 1 << PLACE_BITS:
        raise ValueError(f"texts of {1 << PLACE_BITS} words or more can't be aligned")
    starts = np.cumsum(np.concatenate([[0], first, second]))
    found = [np.zeros(len(first), np.int64) for _ in range(5)]
    order = np.argsort(second, kind="stable")
    order = order[(first[order] > 0) & (second[order] > 0)]
    while len(order):
        fits = np.arange(1, len(order) + 1) * second[order] <= CELLS
        group, order = np.split(order, [max(1, int(fits.sum()))])
        # Longest first: the pairs that still have words are then always the first ones.
        group = group[np.argsort(-first[group], kind="stable")]
        a, b = (
            _table(words, starts[group + shift], lengths[group], padding)
            for shift, lengths, padding in ((0, first, -1), (len(first), second, -2))
        )
        for column, values in zip(found, _align_table(a, b, first[group]), strict=True):
            column[group] = values
    return found


def _table(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, padding: int) -> np.ndarray:
    """One row per text, filled up with ``padding``."""
    places = np.arange(lengths.max())
    inside = places < lengths[:, None]
    return np.where(inside, words[np.where(inside, starts[:, None] + places, 0)], padding)


def _align_table(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align each row of ``a`` with that of ``b``; ``lengths`` of ``a`` fall.

    The tables of scores are filled row by row.  Unpaired words of ``b`` within a row
    cost the same each, so their best start is a running maximum.  Padding equals no
    word and lies behind the text, so no score rises there.
    """
    places = np.arange(b.shape[1], dtype=np.int64)
    cost = UNPAIRED * POINT * places
    scores = np.zeros(b.shape, np.int64)
    best, end_a, end_b = (np.zeros(len(b), np.int64) for _ in range(3))
    open_pairs = np.searchsorted(-lengths, -np.arange(a.shape[1]), "left")
    for i, n in enumerate(open_pairs):
        row = scores[:n]
        paired = np.empty_like(row)
        paired[:, 0] = i << PLACE_BITS
        before = row[:, :-1]
        np.copyto(paired[:, 1:], before)
        np.copyto(paired[:, 1:], (i << PLACE_BITS) + places[1:], where=before < POINT)
        paired += np.where(b[:n] == a[:n, i, None], SAME * POINT, DIFFERENT * POINT)
        row += UNPAIRED * POINT
        np.maximum(paired, row, out=row)
        row -= cost
        np.maximum.accumulate(row, axis=1, out=row)
        row += cost
        row[row < POINT] = 0
        at = row.argmax(axis=1)
        top = row[np.arange(n), at]
        better = np.flatnonzero(top // POINT > best[:n] // POINT)
        best[better], end_a[better], end_b[better] = top[better], i, at[better]
    start = best % POINT
    return best // POINT, start >> PLACE_BITS, end_a, start % (1 << PLACE_BITS), end_b


def borrowed_passages(pairs: DataFrame, keys: Sequence[str] = ("record_id", "origin")) -> DataFrame:
    """The passage of each ``text`` that is closest to one of its ``original``:
    the ``keys`` columns with ``score, generated_from, generated_to,
    original_from, original_to`` (word numbers, counted from 0).

    Words are paired in order.  A pair of equal words counts 2; a pair of
    different ones and each unpaired word inside the passages cost 1.  Without
    any word in common, or with a null text, the score is 0 and the places are null.
    """
    names = ["score", "generated_from", "generated_to", "original_from", "original_to"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch.column("words"), batch.column("original_words")]
            lengths = [pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64) for column in texts]
            words = pa.chunked_array([column.flatten() for column in texts]).combine_chunks().dictionary_encode()
            found = align_pairs(words.indices.to_numpy().astype(np.int64), *lengths)
            columns = [pa.array(column, pa.int32(), mask=(found[0] == 0) & (i > 0)) for i, column in enumerate(found)]
            yield pa.RecordBatch.from_arrays([*[batch.column(key) for key in keys], *columns], [*keys, *names])

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in pairs.select(*keys).schema)
    words = pairs.select(*keys, tokens("text").alias("words"), tokens("original").alias("original_words"))
    return words.mapInArrow(align, ", ".join([kept, *[f"{name} int" for name in names]]))
