"""Style attribution against plain-Python computations over small corpora."""

import math
from collections import Counter
from statistics import fmean, pstdev

import pytest

from raqim.operators.attribution import delta_attribution, language_model_verdicts
from tests.conftest import corpus_frame

DOCS = [
    (1, "ai", "the cat and the dog"),
    (2, "ai", "the dog saw the cat and the bird"),
    (3, "human", "a cat a dog a bird"),
    (4, "human", "a dog"),
    (5, "human", "a dog"),
    (6, "ai", "the bird and the dog and the dog"),
    (7, "ai", "  "),
]


def brute_delta(docs, markers):
    split = [(i, label, text.split()) for i, label, text in docs if text.split()]
    counts = Counter(word for *_, words in split for word in words)
    top = sorted(counts, key=lambda word: (-counts[word], word))[:markers]
    shares = {i: [words.count(word) / len(words) for word in top] for i, _, words in split}
    means, deviations = zip(*[(fmean(column), pstdev(column)) for column in zip(*shares.values())])
    z = {i: [(x - m) / d if d else 0.0 for x, m, d in zip(row, means, deviations)] for i, row in shares.items()}
    found = {}
    for i, label, _ in split:
        deltas = []
        for side in ("ai", "human"):
            of_side = [z[j] for j, other, _ in split if other == side]
            profile = [fmean(column) for column in zip(*of_side)]
            deltas.append(fmean(abs(a - b) for a, b in zip(z[i], profile)) if of_side else None)
        found[i] = (label, *deltas)
    return found


@pytest.mark.parametrize("docs", [DOCS, [d for d in DOCS if d[1] == "ai"], [d for d in DOCS if d[1] == "human"], DOCS[3:5]])
@pytest.mark.parametrize("markers", [3, 100])
def test_delta_equals_brute_force(spark, docs, markers):
    rows = {r["doc_id"]: r for r in delta_attribution(corpus_frame(spark, docs), markers).collect()}
    expected = brute_delta(docs, markers)
    assert rows.keys() == expected.keys()
    for i, (label, ai, human) in expected.items():
        assert rows[i]["label"] == label
        assert (rows[i]["delta_ai"], rows[i]["delta_human"]) == (
            None if ai is None else pytest.approx(ai), None if human is None else pytest.approx(human)
        )
        if ai is None or human is None:
            assert rows[i]["nearest"] == ("human" if ai is None else "ai")
        elif abs(ai - human) > 1e-9:
            assert rows[i]["nearest"] == ("ai" if ai < human else "human")


def test_delta_of_an_empty_corpus_is_empty(spark):
    assert delta_attribution(corpus_frame(spark, [])).count() == 0
    assert delta_attribution(corpus_frame(spark, [(1, "ai", " ")])).count() == 0


def brute_perplexity(train, label, text):
    docs = [t.split() for _, l, t in train if l == label]
    vocabulary = 1 + len({word for *_, t in train for word in t.split()})
    single = Counter(word for words in docs for word in words)
    pairs = Counter(pair for words in docs for pair in zip(words, words[1:]))
    follows = Counter(a for words in docs for a in words[:-1])
    own = lambda word: (single[word] + 1) / (sum(single.values()) + vocabulary)
    words = text.split()
    chances = [own(words[0])]
    for a, b in zip(words, words[1:]):
        chances.append(pairs[a, b] / (2 * follows[a]) + own(b) / 2 if follows[a] else own(b))
    return math.exp(-fmean(map(math.log, chances)))


@pytest.mark.parametrize("train", [DOCS, DOCS[:2], []])
def test_perplexities_equal_brute_force(spark, train):
    test = [(11, "ai", "the cat saw a dog"), (12, "human", "a dog a dog a dog"), (13, "ai", "  "), (14, "ai", "a dog a dog a dog"), (15, "ai", "new")]
    rows = {r["doc_id"]: r for r in language_model_verdicts(corpus_frame(spark, train), corpus_frame(spark, test)).collect()}
    assert len(rows) == len(test)
    assert tuple(rows[13])[2:] == (None, None, None)
    assert tuple(rows[12])[2:] == tuple(rows[14])[2:]
    for i, label, text in test:
        assert rows[i]["label"] == label
        if text.split():
            ai, human = brute_perplexity(train, "ai", text), brute_perplexity(train, "human", text)
            assert (rows[i]["perplexity_ai"], rows[i]["perplexity_human"]) == (pytest.approx(ai), pytest.approx(human))
            if abs(ai - human) > 1e-9:
                assert rows[i]["predicted_label"] == ("ai" if ai < human else "human")
