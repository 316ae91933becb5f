"""Spelling variants, held against a comparison of all words."""

import random
from collections import Counter

import pytest

from raqim.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(words, least_length, least_count, times):
    counts = {word: n for word, n in Counter(words).items() if len(word) >= least_length and n >= least_count}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(rows)


@pytest.mark.parametrize("least_length, least_count, times", [(5, 3, 2), (1, 1, 3)])
def test_variants_equal_all_pairs(spark, least_length, least_count, times):
    draw = random.Random(least_length)
    words = []
    for _ in range(60):
        word = "".join(draw.choice("abcdéÿ") for _ in range(draw.randrange(least_length, 9)))
        for _ in range(6):  # a chain of slips, each rarer than the word it comes from
            words += [word] * draw.choice([1, 2, 4, 9, 20])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "e", word[at] * 2]) + word[at + 1 :] or "a"
    draw.shuffle(words)
    texts = [" 7".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "x" * 100_000]
    frame = spark.createDataFrame([(text, "mine") for text in texts], "text string, word string")
    got = sorted(map(tuple, spelling.group_variants(frame, least_length, least_count, times).collect()))
    assert got == variants_by_hand([*words, "x" * 100_000], least_length, least_count, times)


def test_case_and_empty_tables(spark):
    frame = spark.createDataFrame([("Ärger ärger ÄRGER Ärger word-WORDS worDs words",)], "text string")
    rows = {row.word: row.n for row in spelling.group_variants(frame, 5, 1).collect()}
    assert rows == {"Ärger": 3, "ärger": 1, "words": 3}
    assert spelling.group_variants(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(frame, times=1)
