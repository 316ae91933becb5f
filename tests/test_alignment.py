"""Borrowed passages, held against a plain table of alignment scores."""

import random

import numpy as np

from raqim.operators.alignment import align_pairs, borrowed_passages, closest_passages


def score_by_hand(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table))


def whole_score(a, b):
    """The best score of an alignment of all of ``a`` with all of ``b``."""
    row = [-j for j in range(len(b) + 1)]
    for i, x in enumerate(a):
        last, row = row, [-i - 1]
        for j, y in enumerate(b):
            row.append(max(last[j] + (2 if x == y else -1), last[j + 1] - 1, row[j] - 1))
    return row[-1]


def test_scores_and_places():
    draw = random.Random(4)
    for _ in range(600):
        a, b = ([draw.choice("abcdefgh"[: draw.choice([2, 5, 8])]) for _ in range(draw.randrange(25))] for _ in range(2))
        score, a_from, a_to, b_from, b_to = closest_passages(a, b)
        assert score == score_by_hand(a, b) == closest_passages(b, a)[0]
        if score:
            assert whole_score(a[a_from : a_to + 1], b[b_from : b_to + 1]) == score
        else:
            assert a_from is a_to is b_from is b_to is None
        assert closest_passages(a, a)[0] == 2 * len(a)


def test_pairs_of_all_lengths_are_aligned_together():
    draw = random.Random(7)
    texts = [[[draw.randrange(6) for _ in range(draw.choice([0, 1, 9, 70]))] for _ in range(300)] for _ in range(2)]
    words = np.array([word for side in texts for text in side for word in text])
    scores, *places = align_pairs(words, *(np.array([len(text) for text in side]) for side in texts))
    for i, (a, b) in enumerate(zip(*texts)):
        assert scores[i] == score_by_hand(a, b)
        if scores[i]:
            assert (scores[i], *(place[i] for place in places)) == closest_passages(a, b)


def test_passages_of_rows(spark):
    rows = [(1, "x a b c d e", "a b q c d y"), (2, "a", None), (None, "", "b"), (4, "p q", "r s")]
    pairs = spark.createDataFrame(rows, "record_id long, text string, original string")
    found = {row.record_id: tuple(row)[1:] for row in borrowed_passages(pairs, ["record_id"]).collect()}
    nothing = (0, None, None, None, None)
    assert found == {1: (7, 1, 4, 0, 4), 2: nothing, None: nothing, 4: nothing}
