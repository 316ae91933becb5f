"""Periodic runs of words, found with a suffix automaton and link-cut access."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import slices

RUNS = "array<struct<start:long,length:long,period:long>>"
RUNS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's longest length and suffix
    link, and the state of every beginning of ``words``."""
    longest, link, steps, ends = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        steps.append({})
        state, last = last, new
        ends.append(new)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][word]
        if longest[target] > longest[state] + 1:
            copy = len(longest)
            longest.append(longest[state] + 1)
            link.append(link[target])
            steps.append(dict(steps[target]))
            link[target] = copy
            while state >= 0 and steps[state].get(word) == target:
                steps[state][word] = copy
                state = link[state]
            target = copy
        link[new] = target
    return longest, link, ends


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every stretch of at least two periods that
    keeps its smallest period and cannot be extended, by start and period.

    The states on the way from a beginning's state to the root stand for all
    its endings.  Appending a word gives them all a new last occurrence.  They
    fall into segments with one previous occurrence each, whose distance from
    the new one is a period: if the segment's longest string is at least as
    long, the text ends in a square.  A run's first square is as long as twice
    its period exactly, so each run is taken once and followed to its end.

    The segments are the preferred paths of a link-cut tree, each held in a
    splay tree by depth.  So all words together change O(n log n) segments.
    """
    longest, above, ends = suffix_automaton(words)
    # ``above`` is the parent in the splay tree; a tree's root has the state above its path there.
    left, right, seen = [-1] * len(above), [-1] * len(above), [-1] * len(above)

    def lift(node: int) -> None:
        parent = above[node]
        beyond = above[parent]
        if left[parent] == node:
            moved = left[parent] = right[node]
            right[node] = parent
        else:
            moved = right[parent] = left[node]
            left[node] = parent
        if moved >= 0:
            above[moved] = parent
        above[parent], above[node] = node, beyond
        if beyond >= 0:
            if left[beyond] == parent:
                left[beyond] = node
            elif right[beyond] == parent:
                right[beyond] = node
        seen[node] = seen[parent]

    def splay(node: int) -> None:
        while (parent := above[node]) >= 0 and node in (left[parent], right[parent]):
            beyond = above[parent]
            if beyond >= 0 and parent in (left[beyond], right[beyond]):
                lift(parent if (left[beyond] == parent) == (left[parent] == node) else node)
            lift(node)

    runs = []
    for at, state in enumerate(ends):
        below = -1
        while state >= 0:
            splay(state)
            period = at - seen[state]
            if seen[state] >= 0 and period == longest[state]:
                end = at + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                start = at + 1 - 2 * period
                runs.append((start, end - start, period))
            if right[state] >= 0:
                seen[right[state]] = seen[state]
            right[state] = below
            below, state = state, above[state]
        seen[below] = at
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``documents`` (``doc_id``, ``text``).

    ``runs`` holds the ``start``, ``length`` and ``period``, in words, of every
    stretch of at least ``least_words`` words that repeats its first ``period``
    words at least once in full and cannot be extended.  ``collapsed`` is the
    text without what any run repeats, its words joined by single spaces.

    Words end at ASCII white space and are numbered from 0.  A null or blank
    text has no runs and collapses to an empty one.  Repeated rows come back as
    often as they occur; other columns are ignored.  Each text is one task's
    work and takes memory in proportion to its words.
    """
    # All but the last period of a run comes again, and that is at least half of it.
    window = max(1, least_words // 2)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, collapsed = [], []
            for text in batch.column("text").to_pylist():
                words, found = (text or b"").split(), []
                windows = max(0, len(words) - window + 1)
                if len(set(zip(*(words[i:] for i in range(window)), strict=False))) < windows:
                    found = [run for run in periodic_runs(words) if run[1] >= least_words]
                kept = list(words)
                for start, length, period in found:
                    kept[start + period : start + length] = [None] * (length - period)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                collapsed.append(b" ".join(word for word in kept if word is not None).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "runs": pa.array(runs, RUNS_ARROW), "collapsed": collapsed})

    binary = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one (of equal
    ones the first) with the number of its periods in thousandths, and hashes
    of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("less"), run["start"], run["period"])))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return collapse_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
