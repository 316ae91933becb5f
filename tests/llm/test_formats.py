"""Token files, packing, URL verdicts and preference pairs."""

import os
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from raqim.llm import packing, preferences, tokens, urls
from raqim.session import work_dir

TEXTS = [(7, "Some words, some more."), (3, None), (None, "first"), (5, ""), (5, "été à\tcôté " * 300), (7, "Some words, some more.")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "mine") for i, text in TEXTS], "doc_id long, text string, block string")


def ids_by_hand(text, end):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["", "  a\tb c ", "<|endoftext|> x", "J̌ é Å Σας İx don't it's", "\x1c\x85 ..,, a,, B.", "ªº µ ÿ Ÿ ﬁ 한글 x" * 3]
    with open(path, encoding="utf-8") as file:
        found = tokens.text_encoder(file.read())(texts)
    tokenizer = Tokenizer.from_file(path)
    assert found == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]


def test_token_files_round_trip(spark, documents):
    path = work_dir(spark, "tokens")
    tokens.write_token_ids(documents, path)
    stored = spark.read.parquet(path).orderBy("block", "block_start").collect()
    expected = sorted(TEXTS, key=lambda row: (row[0] is not None, row[0], len(row[1] or "")))
    assert sorted(list(row.token_ids) for row in stored) == sorted(ids_by_hand(text, 1) for _, text in expected)
    assert [row.doc_id for row in stored] == [i for i, _ in expected]
    rows, start = tokens.read_token_digests(spark, path).orderBy("start").collect(), 0
    for row, kept in zip(rows, stored, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (kept.doc_id, start, len(kept.token_ids))
        assert row.ids_crc32 == zlib.crc32(array("I", kept.token_ids).tobytes())
        start += row.n_tokens
    empty = work_dir(spark, "tokens")
    tokens.write_token_ids(documents.limit(0), empty)
    assert tokens.read_token_digests(spark, empty).count() == 0


def check_sequences(pieces, limits):
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(held) <= limits.documents
        assert sum(length * length for _, length in held) <= limits.attention
    return len(sequences)


def test_packed_documents(spark, documents):
    limits = packing.Limits(64, 64, 64 * 64)
    rows = packing.pack_documents(documents, limits).collect()
    check_sequences(rows, limits)
    pieces = sorted((row.doc_id or 0, row.start, row.length, row.ids_crc32, row.piece) for row in rows)
    expected = []
    for doc_id, text in TEXTS:
        ids = ids_by_hand(text, 0)
        for at in range(0, len(ids), 64):
            part = ids[at : at + 64]
            expected.append((doc_id or 0, at, len(part), zlib.crc32(array("I", part).tobytes()), at // 64))
    assert pieces == sorted(expected)
    assert packing.pack_documents(documents.limit(0), limits).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(2048, 5, 2048 * 2048), packing.Limits(2048, 2048, 1_500_000)])
def test_packing_respects_every_limit(rule, limits):
    counts = {length: 1 + length % 7 for length in range(1, 1200, 3)}
    plan = packing.plan_sequences(counts, limits, rule=rule)
    assert plan.groupby("length")["number"].sum().to_dict() == counts
    pieces = [
        type("Piece", (), {"sequence_id": run.sequence_id + i, "offset": run.offset, "length": run.length})
        for run in plan.itertuples()
        for i in range(run.number)
    ]
    used = check_sequences(pieces, limits)
    total = sum(length * n for length, n in counts.items())
    if limits == packing.Limits() and rule == "norm":
        assert used <= 1.01 * total / 2048 + 1


def test_shards_do_not_change_the_packing(spark):
    rows = [(i, 0, 0, 1 + i % 5, i) for i in range(200)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    limits = packing.Limits(10, 10, 100)
    for shard_rows in (7, 1000):
        placed = packing.pack_pieces(pieces, limits, shard_rows).collect()
        assert check_sequences(placed, limits) == 60 and len(placed) == 200


RULES = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "com", "/de/")]


def test_url_verdicts(spark):
    cases = {
        "http://A.Org/xy?q": ("a.org", "/xy", "a.org/x", "block"),
        "http://sub.a.org/casino": ("sub.a.org", "/casino", "org/", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com?casino": ("x.com", "", None, "block"),
        "http://x.com/casinos": ("x.com", "/casinos", None, "allow"),
        "http://free.com/free-free": ("free.com", "/free-free", None, "allow"),
        "http://free.com/pills#http://a": ("free.com", "/pills", None, "block"),
        "no-scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(cases)], "page_id long, url string, host string")
    rows = urls.filter_urls(pages, RULES).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(cases.values())


def test_preference_pairs(spark):
    # The chat turns are made up for the test.
    shared = [(0, "system", "Be kind."), (1, "user", "Hi <|end|>")]
    rows = [(1, side, *turn) for side in ("chosen", "rejected") for turn in shared]
    rows += [(1, "chosen", 2, "assistant", "Hello!"), (1, "rejected", 2, "assistant", "No."), (1, "rejected", 3, "user", "Oh.")]
    rows += [(1, "chosen", 2, "assistant", "Hello!")]  # a repeated row
    rows += [(2, side, 0, None, None) for side in ("chosen", "rejected")]
    rows += [(3, "chosen", None, "user", "alone"), (4, "other", 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found = preferences.format_preferences(turns).orderBy("pair_id", "part", "turn").collect()
    assert [(row.pair_id, row.part, row.turn, row.trained) for row in found] == [
        (1, "chosen", 2, True),
        (1, "prompt", 0, False),
        (1, "prompt", 1, False),
        (1, "rejected", 2, True),
        (1, "rejected", 3, False),
        (2, "prompt", 0, False),
        (3, "chosen", -1, False),
    ]
    assert found[2].text == "<|user|>\nHi < |end|><|end|>\n" and found[5].text == "<|user|>\n<|end|>\n"
