"""Operators on single texts and their corpus, held against brute force."""

import math
import random
import re
from collections import Counter
from decimal import Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raqim.llm import decontamination, lines, quality, secrets, simhash, substrings

DOCUMENT = "doc_id long, text string, lang string, text_hash string"


def frame(spark, texts):
    """Rows with a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, text, "en", "mine") for i, text in texts], DOCUMENT)


def words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def removed_by_hand(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


@pytest.mark.parametrize("most_variants", [1, 100_000])
def test_repeated_strings(spark, most_variants):
    shared = words(1, 90)
    texts = [
        words(2, 60) + shared + words(3, 50),
        words(4, 10) + shared,
        shared[40:400] + "é" + words(5, 80),
        "ab" * 300,  # repeats itself
        words(6, 200),
        words(6, 200),
        words(6, 90) + " changed " + words(7, 90),
        "",
        None,
        "short",
    ]
    rows = substrings.remove_repeated_strings(frame(spark, enumerate(texts)), 128, most_variants).orderBy("doc_id").collect()
    assert [bytes(row.kept) for row in rows] == removed_by_hand(texts, 128)
    assert all(row.n_bytes - len(row.kept) == sum(s.end - s.start for s in row.removed) for row in rows)


def test_repeated_strings_of_repeated_rows_and_empty_tables(spark):
    twice = frame(spark, [(1, words(1, 60)), (1, words(1, 60)), (None, words(2, 60))])
    rows = substrings.remove_repeated_strings(twice, 128).collect()
    assert sorted((row.doc_id or 0, len(row.kept) > 0) for row in rows) == [(0, True), (1, False), (1, False)]
    assert substrings.remove_repeated_strings(frame(spark, []), 128).count() == 0


def test_few_segments_are_sorted_at_once():
    core = [group for group in range(400) for _ in range(3)] + [400] * 50 + [401]
    batches = pa.table({"core": core}).to_batches(max_chunksize=700)
    tables = [table.column("core").to_pylist() for table in substrings.whole_groups(iter(batches), 20)]
    assert sum(tables, []) == core
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))  # no group is split
    assert max(len(table) for table in tables if 400 not in table) <= 40
    assert list(substrings.whole_groups(iter([]))) == []


def test_repeated_passages(spark):
    draw = [words(seed, 8) for seed in range(60)]
    passage = draw[:12]
    texts = {
        1: "\n".join(draw[20:24] + passage + draw[24:28]),
        2: "\n".join(draw[30:35] + passage + draw[35:40]),
        3: "\n".join([*draw[40:43], draw[0], *draw[43:46]]),  # a single repeated line stays
        4: "odd \x01 \x01\x02 \x01\x03 text\n\n\nend\n",
        5: "",
        6: None,
    }
    rows = {row.doc_id: row for row in lines.remove_repeated_passages(frame(spark, texts.items())).collect()}
    assert {i: rows[i].text for i in (1, 3, 4, 5, 6)} == {i: texts[i] for i in (1, 3, 4, 5, 6)}
    left = rows[2].text.split("\n")
    assert rows[2].n_removed > 0 and len(left) < 22
    assert [line for line in texts[2].split("\n") if line in left] == left
    assert set(draw[30:35][:-1]) <= set(left)
    assert rows[1].text_hash == "mine"


def test_repeated_passages_of_odd_rows(spark):
    text = "\n".join(words(seed, 8) for seed in range(12))
    same = lines.remove_repeated_passages(frame(spark, [(5, text), (5, text), (9, text), (None, text)])).collect()
    assert sorted((row.doc_id or 0, row.n_removed > 0) for row in same) == [(0, False), (5, True), (5, True), (9, True)]
    doubled = lines.remove_repeated_passages(frame(spark, [(1, f"{text}\n{text}")])).first()
    assert doubled.n_removed > 0 and set(doubled.text.split("\n")) == set(text.split("\n"))
    assert lines.remove_repeated_passages(frame(spark, [])).count() == 0


def test_short_passages_go_whole(spark):
    draw = [words(seed, 8) for seed in range(200)]
    texts, expected = ["\n".join(draw[:100])], ["\n".join(draw[:100])]
    for i in range(30):  # each has two to four lines of the first text
        own, passage = draw[100 + 3 * i : 103 + 3 * i], draw[3 * i : 3 * i + 2 + i % 3]
        texts.append("\n".join([own[0], *passage[:1], " ", *passage[1:], *own[1:]]))
        expected.append("\n".join(own))
    line = "one line"
    texts += ["\n".join([line] * 5), "\n".join(draw[98:100])]
    expected += ["\n".join([line] * 2), ""]
    rows = lines.remove_repeated_passages(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.text for row in rows] == expected
    assert [(row.n_chunks, row.n_removed) for row in rows[:3]] == [(99, 0), (4, 1), (5, 2)]


def pairs_by_hand(texts):
    """The texts without successive lines that an earlier text, or an earlier part of the same one, has."""
    seen, left = {}, []
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [at for at, line in enumerate(lines) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            first = seen.setdefault((lines[a], lines[b]), (number, b))
            if (number, a) > first:
                gone.update(range(a, b + 1))
        left.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return left


@pytest.mark.parametrize("one_in", [1, 4, 1000])
def test_repeated_passages_equal_all_line_pairs(spark, one_in):
    draw = random.Random(7)
    source = [words(seed, 4) for seed in range(150)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            at = draw.randrange(150)
            parts += draw.choice([source[at : at + draw.randrange(1, 25)], [source[at]] * 4, ["", " "], [words(draw.randrange(10**6), 4)]])
        texts.append("\n".join(parts))
    rows = lines.remove_repeated_passages(frame(spark, enumerate(texts)), one_in).orderBy("doc_id").collect()
    assert [row.text for row in rows] == pairs_by_hand(texts)


def counts_by_hand(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    rows = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    seen = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
    return len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(rows) - len(set(rows)), len(repeated)


def test_quality_counts(spark):
    texts = [None, "", " \t\n", "a b c", "a b c d e a b c d e a", "x " * 40, "𝒳 é\x0b# $$ a|b\nq\n q\nq\n \n ", words(1, 3000, 9)]
    rows = quality.measure(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [counts_by_hand(text) for text in texts]


def test_quality_cutoffs_spare_good_documents(spark):
    good = [(i, words(i, 30)) for i in range(1500)]
    poor = [(i, " ".join(f"{word}{'#!'[i % 2]}" for word in words(i, 30).split())) for i in range(1500, 1900)]
    documents = frame(spark, [*good, *poor, (None, words(1, 30)), (5000, None)])
    labels = spark.createDataFrame([*[(i, 1) for i, _ in good], *[(i, 0) for i, _ in poor], (None, None), (7, None)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in quality.judge(documents, labels).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in poor)
    assert kept[None] and not kept[5000]
    few = quality.judge(documents, labels.where("doc_id < 100 or doc_id > 1800"))
    assert few.where("doc_id < 5000 and not kept").count() == 0  # too few labels to prove anything
    assert quality.keep_good(documents, labels).columns == documents.columns


def test_exact_binomial_tail(spark):
    from math import comb

    rows = spark.createDataFrame([(0, 50), (3, 200), (7, 900), (60, 100)], "k long, n long")
    for row in rows.withColumn("p", quality.at_most(F.col("k"), F.col("n"), 0.02)).collect():
        exact = sum(comb(row.n, i) * 0.02**i * 0.98 ** (row.n - i) for i in range(row.k + 1))
        assert row.p == pytest.approx(exact if row.k <= 0.02 * row.n else 1)


def test_binomial_tail_of_a_billion_trials(spark):
    n, k, rate = 10**9, 6_664_000, Decimal(0.02 / 3)
    with localcontext(prec=40):

        def log_factorial(m):
            m = Decimal(m)
            return (m + Decimal("0.5")) * m.ln() - m + (2 * Decimal(str(math.pi))).ln() / 2 + 1 / (12 * m) - 1 / (360 * m**3)

        term = (log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * rate.ln() + (n - k) * (1 - rate).ln()).exp()
        total = Decimal(0)
        for i in range(k, k - 40_000, -1):
            total += term
            term *= Decimal(i) / (n - i + 1) * (1 - rate) / rate
    found = spark.range(1).select(quality.at_most(F.lit(k), F.lit(n), 0.02 / 3)).first()[0]
    assert found == pytest.approx(float(total), rel=1e-9)


def test_near_duplicates(spark):
    base = words(1, 300)
    texts = [base, base, base.replace("w1 ", "w2 ", 1), words(2, 300), "", None, "two words", "TWO  words", words(3, 300)]
    rows = sorted(simhash.near_duplicates(frame(spark, enumerate(texts))).collect())
    prints = [int(row.fingerprint, 16) for row in rows]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    assert [row.component_id for row in rows] == group
    assert group[1] == 0 and group[5] == 4 and group[7] == 6
    kept = simhash.keep_one_of_each(frame(spark, [*enumerate(texts), (3, texts[3]), (None, texts[8])])).collect()
    assert sorted(row.doc_id for row in kept) == sorted(set(group))
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_documents_that_share_an_id_or_lack_one_all_stay(spark):
    different = [words(seed, 60) for seed in range(6)]
    rows = [(None, different[0]), (None, different[1]), (None, different[2]), (7, different[3]), (7, different[4]), (8, different[4]), (None, different[5]), (9, different[5])]
    kept = simhash.keep_one_of_each(frame(spark, [*rows, rows[0], rows[3]])).collect()
    expected = [*rows[:5], rows[7]]
    assert sorted((row.doc_id or 0, row.text) for row in kept) == sorted((doc_id or 0, text) for doc_id, text in expected)


@pytest.mark.parametrize("most_in_file", [2, 1_000_000])
def test_links_join_all_fingerprints_within_distance(spark, most_in_file):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(300)}
    for value in list(values)[:80]:  # chains of near fingerprints
        for _ in range(4):
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 6)))
            values.add(value)
    values = sorted(values)
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in values]
    root = {value: value for value in values}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                root[find(b)] = find(a)
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4, most_in_file)
    found = {row.node % 2**64: row.root for row in simhash.connected_components(links).collect()}
    classes = Counter((find(value), found.get(value, "alone" + str(value))) for value in values)
    assert len(classes) == len({find(value) for value in values})


def test_benchmark_passages(spark, monkeypatch):
    items = [(1, words(1, 40)), (2, "Tiny-Item here"), (3, None), (None, words(9, 12)), (1, words(1, 40)), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passage = " ".join(words(1, 40).split()[5:20])
    texts = [f"{words(2, 30)} {passage.upper()}, {words(3, 30)}", " ".join(passage.split()[:9]), "a tiny item: HERE!", words(9, 12), None, "", words(4, 50)]
    # The benchmark is no list that one process reads, whether it is sent to all tasks or joined in a shuffle.
    monkeypatch.delattr(type(benchmark), "toLocalIterator")
    for most_sent in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most_sent)
        found = decontamination.find_benchmark_passages(frame(spark, enumerate(texts)), benchmark, 10).orderBy("doc_id").collect()
        assert [len(row.hit) for row in found] == [15, 0, 3, 12, 0, 0, 0]
        assert [list(row["items"]) for row in found] == [["1"], [], ["2"], [], [], [], []]
        assert list(found[0].hit) == list(range(30, 45))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    clean = decontamination.drop_contaminated(frame(spark, enumerate(texts)), benchmark)
    assert sorted(row.doc_id for row in clean.collect()) == [1, 4, 5, 6]
    assert decontamination.find_benchmark_passages(frame(spark, enumerate(texts)), benchmark.limit(0)).where("size(hit) > 0").isEmpty()


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_benchmark_passages_equal_all_windows(spark, broadcast):
    """Against every window of every item, with a prompt that most texts and items share."""
    rng = random.Random(5)
    prompt = "Answer the question below with one of these four letters ONLY"
    some = lambda n: " ".join(rng.choice("abcde") for _ in range(n))
    items = [(i, f"{prompt} {some(rng.randrange(14))}" if i % 3 else some(rng.randrange(12))) for i in range(40)] + [(None, some(11)), (3, None), (4, prompt)]
    texts = [f"{some(rng.randrange(30))} {prompt if i % 4 else ''}, {some(rng.randrange(30))}" for i in range(60)] + ["", None]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    expected = {}
    for i, text in enumerate(texts):
        own, hit, named = words(text), set(), set()
        for length in {len(window) for window in windows}:
            for at in range(len(own) - length + 1):
                if tuple(own[at : at + length]) in windows:
                    hit |= set(range(at, at + length))
                    named |= windows[tuple(own[at : at + length])]
        expected[i] = (len(own), sorted(hit), sorted(str(item) for item in named if item is not None))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = decontamination.find_benchmark_passages(frame(spark, enumerate(texts)), spark.createDataFrame(items, "item_id long, text string"), 10)
        assert {row.doc_id: (row.n_words, row.hit, row["items"]) for row in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_secrets(spark):
    # All credentials here are made up for the test.
    common, own = "Zx9-example-key-0000000", "Qw7-private-key-1111111"
    texts = [
        f"𝒳 password = 'hunter22' and {common}",
        f"API_KEY:\"ab\" token=token:abcdefgh {common} {own}",
        f"AKIA{'B7' * 9} {'0a' * 15}. {common} {'plainlongword' * 3}",
        None,
    ]
    rows = secrets.find_secrets(frame(spark, enumerate(texts)), F.col("doc_id"), F.col("doc_id")).orderBy("doc_id").collect()
    base = [[(list(secrets.KINDS)[s.kind], texts[i][s.start : s.end]) for s in row.base] for i, row in enumerate(rows)]
    assert base == [[("assign", "password = 'hunter22")], [], [("access", "AKIA" + "B7" * 9), ("hex", "0a" * 15)], []]
    assert [[s.value for s in row.spans if s not in row.base] for row in rows] == [[], [own], [], []]
    assert [row.n_examples for row in rows] == [1, 1, 1, 0]


def test_secrets_come_with_their_repositories(spark):
    # All credentials here are made up for the test.
    own = "Qw7-private-key-1111111"
    texts = [f"password = hunter22 {own}", f"{own} token=abcdefgh", f"{own} {own}", "none"]
    rows = secrets.find_secrets(frame(spark, enumerate(texts)), F.col("doc_id"), F.lit("one")).orderBy("doc_id").collect()
    assert [row.repositories for row in rows] == [[1, 3], [3, 1], [3, 3], []]
    assert all(len(row.repositories) == len(row.spans) for row in rows)
    strict = secrets.find_secrets(frame(spark, enumerate(texts)), F.col("doc_id"), F.lit("one"), most_repositories=2)
    assert strict.where("doc_id = 0").first()["n_live"] == 1 and strict.where("doc_id = 2").first()["n_examples"] > 0
