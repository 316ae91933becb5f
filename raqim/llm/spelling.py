"""Spelling variants grouped under their most common form, found by PartEnum signatures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import stored

# Letters a word may consist of: A-Z, a-z and U+00C0 to U+00FF.
WORD = r"[A-Za-z\x{C0}-\x{FF}]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the words of all ``text``, with A-Z lower-cased, that are
    long and frequent enough."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", CAPITALS, CAPITALS.lower())
    counts = words.where(F.length("word") >= least_length).groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _filed(words: DataFrame, parts: int, ends: int) -> DataFrame:
    """``file, word``: each word under the hashes of its letters without each
    two of ``parts`` groups of letters, once with its first and once with its
    last ``ends`` letters.

    The letters are a vector with one place for each letter's first, second and
    further occurrence.  One more, one fewer or one other letter changes two
    places at most, so two such words agree on all groups but some two.  They
    also begin alike or end alike, which anagrams rarely do.
    """
    letters = words.select("word", F.array_sort(F.split("word", "")).alias("letters"))
    groups = [F.expr(f"array_join(filter(letters, x -> ascii(x) % {parts} = {i}), '')").alias(f"part_{i}") for i in range(parts)]
    held = letters.select("word", F.left("word", F.lit(ends)).alias("begin"), F.right("word", F.lit(ends)).alias("end"), *groups)
    left = [[f"part_{i}" for i in range(parts) if i not in gone] for gone in combinations(range(parts), 2)]
    files = [F.xxhash64(F.lit(at), F.lit(side), side, *rest) for at, rest in enumerate(left) for side in ("begin", "end")]
    return held.select(F.explode(F.array(*files)).alias("file"), "word")


def near_words(words: DataFrame, parts: int = 6, ends: int = 2) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``word`` values that differ in exactly
    one inserted, deleted or replaced character.  Words need at least
    ``2 * ends`` characters.

    Words that share a file are compared in full.  More ``parts`` make more
    files with fewer words each.
    """
    filed = _filed(words, parts, ends)
    others = filed.select("file", F.col("word").alias("other"))
    together = filed.join(others, "file").where("word < other and abs(length(word) - length(other)) <= 1")
    return together.where(F.levenshtein("word", "other", 1) == 1).select(F.col("word").alias("a"), F.col("other").alias("b")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms`` (``word``, ``form``, without
    cycles): the last word that its form, the form's form and so on lead to."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if longer.where("moved").isEmpty():
            return roots
        roots = longer.select("word", "root")


def group_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of ``documents`` (``text``) with the word each is a variant of:
    ``word, form, root, n, n_near, form_n``.

    A word's ``form`` is the most frequent of its ``n_near`` near words (of
    equally frequent ones the first in code-point order), if that occurs at
    least ``times`` as often as the word itself, and else null.  ``root`` is
    where its form, the form's form and so on end; without a form it is the
    word.  ``n`` and ``form_n`` count occurrences.

    Words are runs of Latin letters with A-Z lower-cased, of ``least_length``
    characters and ``least_count`` occurrences or more.  Texts that are null or
    empty have none; repeated rows count each time; other columns are ignored.
    The corpus is read once to count words, and all else works on the vocabulary.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant, or forms could lead in circles")
    words = stored(word_counts(documents, least_length, least_count), "words")
    pairs = stored(near_words(words, ends=min(2, least_length // 2)), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    common = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("common")
    near = both.join(words.toDF("other", "other_n"), "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), common)
    has_form = -F.col("common.less") >= times * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("common.form")).alias("form"), F.when(has_form, -F.col("common.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
