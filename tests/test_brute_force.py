"""Queries without expected-result SQL against plain-Python versions of the same rules,
on the sf0.01 tables and on the table copy with nulls, repeats and odd keys."""

import collections
import math
import os
import re
import struct

import pytest
import regex

from raqim.functions.patterns import WHITE_SPACE_CHARS
from raqim.operators import lexicon as lex
from raqim.operators import stylometry as sty
from raqim.operators import vectorize as vec
from raqim.operators.corpus import clean_corpus, drop_invalid
from raqim.plans.style import profile, summary_by_label

_W = r"[\p{L}\p{N}_]"
_B = rf"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
_A = r"[؀-ۿ]"
ELONGATED = regex.compile(rf"{_B}{_A}*?({_A})\1{{2,}}{_A}*{_B}")
DUAL = regex.compile(rf"{_B}{_A}+[اي]ن{_B}")
SENTENCE = regex.compile(r"(?<![^.!؟])[^.!؟]++[.!؟]+")


def py_tokens(text):
    return [t for t in re.split("[" + re.escape(WHITE_SPACE_CHARS) + "]+", text) if t]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, returned as a signed 32-bit integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: 4 * n]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n :], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, n: int = 10_000) -> int:
    return murmur3_32(term.encode("utf-8")) % n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    raw = spark.read.parquet(f"{path}/labeled_texts.parquet")
    lexicon = spark.read.parquet(f"{path}/morph_lexicon.parquet")
    corpus = clean_corpus(raw)
    docs = [(r["doc_id"], r["label"], r["text"]) for r in corpus.collect()]
    tags = collections.defaultdict(set)
    for r in lexicon.collect():
        if r["pos"] is not None:
            tags[r["token"]].add(r["pos"])
    return raw, corpus, lexicon, docs, tags


def test_murmur_known_values():
    assert [bucket(t) for t in "abc"] == [6467, 4165, 3768]


def test_dual_and_elongation_reports(tables):
    _, corpus, _, docs, _ = tables
    first_dual, dual_tot, elong = {}, collections.Counter(), set()
    dual_sq = collections.Counter()
    for doc_id, label, text in sorted(docs):
        duals = [m.group(0) for m in DUAL.finditer(text)]
        dual_tot[label] += len(duals)
        dual_sq[label] += len(duals) ** 2
        for w in duals:
            first_dual.setdefault((label, w), len(duals))
        elong.update((label, m.group(0)) for m in ELONGATED.finditer(text))
    got = {(r["label"], r["dual_word"]): r["dual_count"] for r in sty.dual_vocabulary(corpus).collect()}
    assert got == first_dual
    totals = {r["label"]: (r["total_dual_words"], r["weighted_total"]) for r in sty.dual_totals(corpus).collect()}
    assert totals == {lab: (dual_tot[lab], dual_sq[lab]) for lab in ("ai", "human")}
    assert {tuple(r) for r in sty.elongation_vocabulary(corpus).collect()} == elong


def test_style_profile_and_summary(tables):
    _, corpus, lexicon, docs, tags = tables
    expected = {}
    for doc_id, label, text in docs:
        toks = py_tokens(text)
        verbs = sum(1 for t in toks if tags.get(t, set()) & {"verb", "VERB"})
        ents = [t for t in toks if tags.get(t, set()) & {"noun_prop", "NOUN_PROP"}]
        t, u = len(ents), len(set(ents))
        ratio = 0.0 if t == 0 else math.floor((20000 * u + t) / (2 * t)) / 10000
        expected[doc_id] = (
            label, len(toks), len(SENTENCE.findall(text)), len(ELONGATED.findall(text)),
            len(DUAL.findall(text)), verbs, t, u, ratio,
        )
    prof = profile(corpus, lexicon.select("token", "pos"))
    got = {r["doc_id"]: tuple(r)[1:] for r in prof.collect()}
    assert got == expected
    summary = {r["label"]: r for r in summary_by_label(prof).collect()}
    for label in ("ai", "human"):
        rows = [v for v in expected.values() if v[0] == label]
        assert summary[label]["documents"] == len(rows)
        assert summary[label]["mean_tokens"] == pytest.approx(sum(v[1] for v in rows) / len(rows))
        assert summary[label]["mean_diversity"] == pytest.approx(sum(v[8] for v in rows) / len(rows))


def test_tokenize_and_term_frequencies(tables):
    raw = tables[0]
    valid = drop_invalid(raw)
    expected_words = {}
    for r in valid.collect():
        text = r["text"].lower()
        parts = re.split(r"[ \t\n\x0b\f\r]", text)
        while parts and parts[-1] == "":
            parts.pop()
        expected_words[r["doc_id"]] = parts if text else [""]
    got = {r["doc_id"]: r["words"] for r in vec.tokenize(valid).collect()}
    assert got == expected_words
    tf = collections.Counter()
    for doc_id, words in expected_words.items():
        for w in words:
            tf[(doc_id, bucket(w))] += 1
    got_tf = {(r["doc_id"], r["bucket"]): r["tf"] for r in vec.term_frequencies(valid).collect()}
    assert got_tf == {k: float(v) for k, v in tf.items()}
    n_docs = len(expected_words)
    df = collections.Counter(b for (_, b) in tf)
    idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in vec.idf_weights(vec.term_frequencies(valid), valid).collect()}
    assert idf.keys() == df.keys()
    for b, (freq, weight) in idf.items():
        assert freq == df[b] and weight == pytest.approx(math.log((n_docs + 1) / (freq + 1)), rel=1e-12)


def test_sentences_and_elongation_positions(tables):
    _, corpus, _, docs, _ = tables
    expected = {}
    for doc_id, label, text in docs:
        for i, m in enumerate(ELONGATED.finditer(text)):
            expected[(doc_id, i)] = m.group(0)
    got = {(r["doc_id"], r["position"]): r["elongated_word"] for r in sty.elongations(corpus).collect()}
    assert got == expected


def test_entities_law(tables):
    _, corpus, lexicon, _, _ = tables
    per_doc = collections.Counter(r["doc_id"] for r in lex.entities(corpus, lexicon.select("token", "pos")).collect())
    diversity = {r["doc_id"]: r["unique_entities"] for r in lex.entity_diversity(corpus, lexicon.select("token", "pos")).collect()}
    assert all(per_doc.get(d, 0) == u for d, u in diversity.items())


def test_text_features_match_profile(tables):
    _, corpus, lexicon, _, _ = tables
    feats = {r["doc_id"]: tuple(r)[1:] for r in sty.text_features(corpus).collect()}
    prof = {r["doc_id"]: (r["label"], r["tokens"], r["sentences"], r["elongations"], r["duals"])
            for r in profile(corpus, lexicon.select("token", "pos")).collect()}
    assert feats == prof


def test_tfidf_summary_lowest_buckets(tables):
    raw = tables[0]
    valid = drop_invalid(raw)
    words = {}
    for r in valid.collect():
        text = r["text"].lower()
        parts = re.split(r"[ \t\n\x0b\f\r]", text)
        while parts and parts[-1] == "":
            parts.pop()
        words[r["doc_id"]] = parts if text else [""]
    df = collections.Counter()
    for ws in words.values():
        df.update({bucket(w) for w in ws})
    n = len(words)
    got = {r["doc_id"]: (r["word_count"], r["tfidf_sample"]) for r in vec.tfidf_summary(valid, vec.fit_tfidf(valid)).collect()}
    assert got.keys() == words.keys()
    for doc_id, ws in words.items():
        tf = collections.Counter(bucket(w) for w in ws)
        lowest = sorted(tf)[:5]
        count, sample = got[doc_id]
        assert count == len(ws) and sorted(sample) == lowest
        for b in lowest:
            assert sample[b] == pytest.approx(tf[b] * math.log((n + 1) / (df[b] + 1)), abs=5e-5 + 1e-12)
