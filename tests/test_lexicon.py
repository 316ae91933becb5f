"""Lexicon-based features on a hand-made lexicon."""

from raqim.operators import lexicon as lex
from tests.conftest import corpus_frame

# A made-up lexicon and texts: Latin tokens keep the cases readable.
LEXICON = [
    ("ran", "verb"),
    ("ran", "VERB"),
    ("ran", "noun"),
    ("Mark", "verb"),
    ("Mark", "noun_prop"),
    ("Cairo", "noun_prop"),
    ("Cairo", "noun_prop"),
    ("odd", None),
    ("Verbish", "Verb"),
]
TEXTS = [
    (1, "ai", "Mark ran Cairo ran Cairo"),
    (2, "ai", "ran Cairo Cairo."),
    (3, "human", "nothing here"),
]


def _frames(spark):
    return corpus_frame(spark, TEXTS), spark.createDataFrame(LEXICON, "token string, pos string")


def test_verbs_and_totals(spark):
    corpus, lexicon = _frames(spark)
    rows = sorted(tuple(r) for r in lex.verbs(corpus, lexicon).collect())
    assert rows == [
        (1, "ai", 0, 3, "Mark"),
        (1, "ai", 1, 3, "ran"),
        (1, "ai", 3, 3, "ran"),
        (2, "ai", 0, 1, "ran"),
    ]
    totals = {r["label"]: (r["total_verbs"], r["weighted_total"]) for r in lex.verb_totals(corpus, lexicon).collect()}
    assert totals == {"ai": (4, 10), "human": (0, 0)}


def test_entity_diversity_and_totals(spark):
    corpus, lexicon = _frames(spark)
    per_doc = {r["doc_id"]: tuple(r)[2:] for r in lex.entity_diversity(corpus, lexicon).collect()}
    assert per_doc == {1: (3, 2, 0.6667), 2: (1, 1, 1.0), 3: (0, 0, 0.0)}
    totals = {r["label"]: tuple(r)[1:] for r in lex.entity_totals(corpus, lexicon).collect()}
    assert totals == {"ai": (4, 3, 0.75, 7, 5, 0.7143), "human": (0, 0, 0.0, 0, 0, 0.0)}


def test_entities_first_position(spark):
    corpus, lexicon = _frames(spark)
    rows = sorted(tuple(r) for r in lex.entities(corpus, lexicon).collect())
    assert rows == [
        (1, "ai", 0, "Mark", 3, 2, 0.6667),
        (1, "ai", 2, "Cairo", 3, 2, 0.6667),
        (2, "ai", 1, "Cairo", 1, 1, 1.0),
    ]
    vocab = sorted(tuple(r) for r in lex.entity_vocabulary(corpus, lexicon).collect())
    assert vocab == [("ai", "Cairo", 3, 2, 0.6667), ("ai", "Mark", 3, 2, 0.6667)]


def test_tokens_with_pos_example(spark):
    _, lexicon = _frames(spark)
    corpus = corpus_frame(spark, [(1, "ai", "Mark ran Cairo.")])
    assert [tuple(r) for r in lex.tokens_with_pos(corpus, lexicon, "noun_prop").collect()] == [(1, "ai", 0, "Mark")]


def test_untagged_and_coverage(spark):
    corpus, lexicon = _frames(spark)
    untagged = sorted(tuple(r) for r in lex.untagged_vocabulary(corpus, lexicon).collect())
    assert untagged == [("Cairo.", 1, 1), ("here", 1, 1), ("nothing", 1, 1)]
    cov = {r["label"]: tuple(r)[1:] for r in lex.lexicon_coverage(corpus, lexicon).collect()}
    assert cov == {"ai": (8, 7, 4, 4, 7 / 8), "human": (2, 0, 0, 0, 0.0)}


def test_verb_vocabulary_first_document(spark):
    corpus, lexicon = _frames(spark)
    got = sorted(tuple(r) for r in lex.verb_vocabulary(corpus, lexicon).collect())
    assert got == [("ai", 3, "Mark"), ("ai", 3, "ran")]


def test_word_analysis(spark):
    corpus = corpus_frame(spark, [(1, "ai", "Mark ran far")])
    lexicon = spark.createDataFrame(
        [("Mark", "verb", "mark"), ("Mark", "noun_prop", None), ("ran", "VERB", "run"), ("ran", "noun", "ran")],
        "token string, pos string, lemma string",
    )
    got = [tuple(r) for r in lex.word_analysis(corpus, lexicon).orderBy("position").collect()]
    assert got == [
        (1, "ai", 0, "Mark", True, 2, True, True, ["mark"]),
        (1, "ai", 1, "ran", True, 2, True, False, ["ran", "run"]),
        (1, "ai", 2, "far", False, 0, False, False, []),
    ]
