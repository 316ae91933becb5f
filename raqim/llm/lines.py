"""Removal of multi-line passages that the corpus repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import stored


def line_chunks(documents: DataFrame, one_in: int) -> DataFrame:
    """The non-blank lines of each ``text`` in content-defined chunks: ``id,
    text_hash``, the numbers ``start`` and ``end`` of a chunk's first and last
    line, its ``digest`` and its ``lines`` (structs ``at, line``).

    A chunk ends at a line if the rolling hash of that line's hash and the one
    before is a multiple of ``one_in``.  Boundaries thus depend on nearby lines
    only, and a passage is cut alike wherever it stands, but for its ends.  The
    next chunk begins with the same line, so any two successive lines lie in
    one chunk.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda each: each["line"].rlike(r"\S"))
    # As lambdas' arguments the lines, their hashes and the boundaries are computed once for each text.
    hashed = F.transform(F.array(filled), lambda lines: F.struct(lines.alias("lines"), F.transform(lines, lambda x: F.xxhash64(x["line"])).alias("hashes")))
    last = lambda of: F.size(of["lines"]) - 1
    ends = lambda of, i: (i == 0) | (i == last(of)) | (F.pmod(F.xxhash64(F.get(of["hashes"], i - 1), F.get(of["hashes"], i)), F.lit(one_in)) == 0)
    bounded = F.transform(hashed, lambda of: F.struct(of["lines"].alias("lines"), F.filter(F.sequence(F.lit(0), last(of)), lambda i: ends(of, i)).alias("ends")))
    cut = F.transform(
        F.filter(bounded, lambda of: F.size(of["lines"]) > 1),
        lambda of: F.transform(
            F.sequence(F.lit(1), F.size(of["ends"]) - 1),
            lambda k: F.slice(of["lines"], F.get(of["ends"], k - 1) + 1, F.get(of["ends"], k) - F.get(of["ends"], k - 1) + 1),
        ),
    )
    rows = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.explode(F.flatten(cut)).alias("lines"))
    joined = F.array_join("lines.line", "\n")
    return rows.select("id", "text_hash", F.col("lines")[0]["at"].alias("start"), F.element_at("lines", -1)["at"].alias("end"), F.unhex(F.sha2(joined, 256)).alias("digest"), "lines")


def line_pairs(lines: str) -> Column:
    """Every two successive lines of a chunk: their numbers ``start`` and ``end``, and their ``digest``."""
    count = F.size(lines) - 1
    return F.zip_with(
        F.slice(lines, F.lit(1), count),
        F.slice(lines, F.lit(2), count),
        lambda before, line: F.struct(
            before["at"].alias("start"), line["at"].alias("end"), F.unhex(F.sha2(F.concat(before["line"], F.lit("\n"), line["line"]), 256)).alias("digest")
        ),
    )


def _later_copies(pieces: DataFrame, repeated: DataFrame) -> Column:
    """Whether a piece comes after the first copy of it and doesn't overlap that."""
    later = F.struct("id", "text_hash", "start") > F.struct("first.id", "first.text_hash", F.col("first.end").alias("start"))
    return (pieces["digest"] == repeated["of_digest"]) & later


def _without(text: Column, ranges: Column) -> Column:
    """``text`` without the lines in ``ranges`` (structs ``start, end``)."""
    gone = F.flatten(F.transform(ranges, lambda each: F.sequence(each["start"], each["end"])))
    # As a lambda's argument the lines are split once, not for every line that stays.
    return F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda at: F.get(lines, at)), "\n"
        ),
    )[0]


def remove_repeated_passages(documents: DataFrame, one_in: int = 4) -> DataFrame:
    """Remove from ``text`` every passage of two or more non-blank lines that
    already occurred, in a document with a smaller ``doc_id`` or earlier in the
    same one.  All columns are kept, and ``n_chunks`` and ``n_removed`` added
    (replacing columns of that name).

    Texts are cut into chunks of lines between content-defined boundaries, one
    in ``one_in`` lines on average (see ``line_chunks``).  Later copies of a
    chunk go, after a comparison of all their bytes.  The chunks that are left,
    such as those at the ends of a repeated passage, are compared in smaller
    pieces, by SHA-256 digests of each two successive lines.  So a passage goes
    from its first line to its last, wherever it stands, with the blank lines
    inside it.

    ``n_chunks`` counts a text's pairs of successive non-blank lines and
    ``n_removed`` those that were repeated.  The first occurrence does not
    count as a repetition of itself where the two overlap, and single repeated
    lines stay.

    A null text stays null, and a text that consists of repeated passages becomes
    empty.  Rows with a null ``doc_id`` come first in the order, and different
    texts with one ``doc_id`` are ordered by their hash.  Rows equal in ``doc_id``
    and ``text`` count as one document and are treated alike.
    """
    first = F.min(F.struct("id", "text_hash", "start", "end")).alias("first")
    cut = line_chunks(documents, one_in)
    text = F.array_join("lines.line", "\n")
    same = cut.groupBy(F.col("digest").alias("of_digest")).agg(first, F.count("*").alias("copies"), F.min(text).alias("least"), F.max(text).alias("most"))
    # Tables are stored, so that the joins can split pieces with many copies.
    chunks = stored(cut.select("id", "text_hash", "start", "digest", line_pairs("lines").alias("pairs")), "line-chunks")
    known = stored(same.where("copies > 1 and least = most").select("of_digest", "first"), "repeated-chunks")
    copies = chunks.join(known, _later_copies(chunks, known)).select("id", "text_hash", F.inline("pairs"))
    pairs = stored(chunks.join(known, _later_copies(chunks, known), "left_anti").select("id", "text_hash", F.inline("pairs")), "line-pairs")
    repeated = stored(pairs.groupBy(F.col("digest").alias("of_digest")).agg(first, F.count("*").alias("copies")).where("copies > 1"), "repeated-pairs")
    decisions = (
        pairs.join(repeated, _later_copies(pairs, repeated))
        .select("id", "text_hash", "start", "end")
        .union(copies.select("id", "text_hash", "start", "end"))
        .groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    rows = documents.select(F.struct("*").alias("row")).select("row", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("text_hash"))
    text = F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("ranges")))
    filled = F.size(F.filter(F.split("row.text", "\n"), lambda line: line.rlike(r"\S")))
    others = [name for name in documents.columns if name not in ("n_chunks", "n_removed")]
    return rows.join(decisions, (F.col("text_hash") == F.col("of_hash")) & F.col("id").eqNullSafe(F.col("of_id")), "left").select(
        *[text.alias("text") if name == "text" else F.col(f"row.`{name}`").alias(name) for name in others],
        F.greatest(F.coalesce(filled, F.lit(0)) - 1, F.lit(0)).alias("n_chunks"),
        F.coalesce(F.size("ranges"), F.lit(0)).alias("n_removed"),
    )
