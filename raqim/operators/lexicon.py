"""Features that need part-of-speech tags: verbs, proper nouns (entities) and
lexicon coverage.

Tags come from a lexicon table ``(token, pos)`` with one row per analysis.  A
token has tag T when any of its analyses is T in lower or upper case; context is
ignored.  The lexicon follows the vocabulary, not the corpus, so its tagged
subset is broadcast after a size check and every lookup is a map-side hash
join; per-document statistics then need a single shuffle keyed by ``doc_id``.
Counting jobs aggregate the corpus to its vocabulary first and join that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raqim.functions.text import ratio_half_up, tokens
from raqim.operators.common import bounded_broadcast, count_where, with_all_labels
from raqim.operators.stylometry import count_totals

VERB = "verb"
PROPER_NOUN = "noun_prop"


def has_tag(tag: str):
    """True for a lexicon row whose ``pos`` is ``tag`` in lower or upper case."""
    return F.col("pos").isin(tag.lower(), tag.upper())


def tagged_tokens(lexicon: DataFrame, tag: str) -> DataFrame:
    """Distinct tokens with at least one analysis tagged ``tag``."""
    return lexicon.filter(has_tag(tag)).select("token").distinct()


def lexicon_flags(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon token: ``token, is_verb, is_entity``."""
    return lexicon.groupBy("token").agg(
        F.coalesce(F.max(has_tag(VERB)), F.lit(False)).alias("is_verb"),
        F.coalesce(F.max(has_tag(PROPER_NOUN)), F.lit(False)).alias("is_entity"),
    )


def token_analyses(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon token summarising its analyses: ``token, analyses,
    is_verb, is_entity, lemmas`` (distinct non-null lemmas, sorted)."""
    return lexicon.groupBy("token").agg(
        F.count(F.lit(1)).alias("analyses"),
        F.coalesce(F.max(has_tag(VERB)), F.lit(False)).alias("is_verb"),
        F.coalesce(F.max(has_tag(PROPER_NOUN)), F.lit(False)).alias("is_entity"),
        F.array_sort(F.collect_set("lemma")).alias("lemmas"),
    )


def token_occurrences(corpus: DataFrame) -> DataFrame:
    """Every token occurrence: ``doc_id, label, position, token``."""
    return corpus.select("doc_id", "label", F.posexplode(tokens("text")).alias("position", "token"))


def tokens_with_pos(corpus: DataFrame, lexicon: DataFrame, tag: str = PROPER_NOUN) -> DataFrame:
    """Token occurrences whose token has ``tag``; each occurrence appears once
    however many analyses match (a semi join)."""
    tags = bounded_broadcast(tagged_tokens(lexicon, tag))
    return token_occurrences(corpus).join(tags, "token", "left_semi").select(
        "doc_id", "label", "position", "token"
    )


def verbs(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Verb occurrences with the document's verb count:
    ``doc_id, label, position, verb_count, verb``."""
    occ = tokens_with_pos(corpus, lexicon, VERB)
    per_doc = Window.partitionBy("doc_id")
    return occ.select(
        "doc_id",
        "label",
        "position",
        F.count(F.lit(1)).over(per_doc).cast("int").alias("verb_count"),
        F.col("token").alias("verb"),
    )


def document_tag_stats(corpus: DataFrame, lexicon: DataFrame, carry: dict | None = None) -> DataFrame:
    """Per clean document: ``doc_id, label, tokens, verbs, total_entities,
    unique_entities`` plus any ``carry`` columns (per-document expressions over
    ``text``); documents without tagged tokens get zeros.

    One projection tokenises each text once; a generator emits a marker row
    (null token) followed by the document's tokens; a broadcast lookup flags
    verbs and entities; only markers and tagged tokens go through the single
    exchange, grouped by document.  No second scan and no join back."""
    carry = carry or {}
    base = corpus.select(
        "doc_id", "label", tokens("text").alias("_toks"), *[expr.alias(name) for name, expr in carry.items()]
    )
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("_toks"))
    rows = base.select(
        "doc_id", "label", F.size("_toks").alias("tokens"), *carry, F.explode(marked).alias("token")
    )
    flags = bounded_broadcast(lexicon_flags(lexicon).filter(F.col("is_verb") | F.col("is_entity")))
    tagged = rows.join(flags, "token", "left").filter(
        F.col("token").isNull() | F.coalesce(F.col("is_verb") | F.col("is_entity"), F.lit(False))
    )
    return tagged.groupBy("doc_id", "label").agg(
        F.max("tokens").alias("tokens"),
        *[F.max(name).alias(name) for name in carry],
        count_where(F.col("is_verb")).alias("verbs"),
        count_where(F.col("is_entity")).alias("total_entities"),
        F.size(F.collect_set(F.when(F.col("is_entity"), F.col("token")))).cast("long").alias("unique_entities"),
    )


def entity_diversity(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Entities per document: ``doc_id, label, total_entities, unique_entities,
    diversity_ratio`` (u/t half-up to four places, 0.0 without entities)."""
    stats = document_tag_stats(corpus, lexicon)
    return stats.select(
        "doc_id",
        "label",
        "total_entities",
        "unique_entities",
        ratio_half_up(F.col("unique_entities"), F.col("total_entities")).alias("diversity_ratio"),
    )


def entities(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct entity of each document once, at its first position, with
    the document's entity statistics.  One shuffle by ``doc_id`` serves both the
    per-entity grouping and the per-document window."""
    occ = tokens_with_pos(corpus, lexicon, PROPER_NOUN).repartition("doc_id")
    per_entity = occ.groupBy("doc_id", "label", "token").agg(
        F.min("position").alias("position"), F.count(F.lit(1)).alias("_n")
    )
    per_doc = Window.partitionBy("doc_id")
    total = F.sum("_n").over(per_doc)
    unique = F.count(F.lit(1)).over(per_doc)
    return per_entity.select(
        "doc_id",
        "label",
        F.col("position").cast("int").alias("position"),
        F.col("token").alias("entity"),
        total.cast("long").alias("total_entities"),
        unique.cast("long").alias("unique_entities"),
        ratio_half_up(unique, total).alias("diversity_ratio"),
    )


def verb_vocabulary(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per label and verb, with the verb count of the document of its
    earliest occurrence: ``label, verb_count, verb_sample``."""
    earliest = F.min(F.struct("doc_id", "position", "verb_count")).alias("_first")
    return (
        verbs(corpus, lexicon)
        .groupBy("label", "verb")
        .agg(earliest)
        .select("label", F.col("_first.verb_count").alias("verb_count"), F.col("verb").alias("verb_sample"))
    )


def verb_totals(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``label, total_verbs, weighted_total`` from per-document verb counts."""
    per_doc = tokens_with_pos(corpus, lexicon, VERB).groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return count_totals(per_doc, "n", "total_verbs")


def entity_vocabulary(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per label and entity with the statistics of the lowest-id
    document containing it."""
    earliest = F.min(F.struct("doc_id", "total_entities", "unique_entities", "diversity_ratio")).alias("_f")
    return (
        entities(corpus, lexicon)
        .groupBy("label", "entity")
        .agg(earliest)
        .select(
            "label",
            "entity",
            F.col("_f.total_entities").alias("total_entities"),
            F.col("_f.unique_entities").alias("unique_entities"),
            F.col("_f.diversity_ratio").alias("diversity_ratio"),
        )
    )


def entity_totals(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per label: sums of t and u and their ratio, plus the weighted figures
    Σt·u, Σu² and their ratio (each document's figures weighted by its
    distinct-entity count)."""
    t = F.col("total_entities").cast("long")
    u = F.col("unique_entities").cast("long")
    sums = entity_diversity(corpus, lexicon).groupBy("label").agg(
        F.sum(t).alias("total_entities"),
        F.sum(u).alias("unique_entities"),
        F.sum(t * u).alias("weighted_total"),
        F.sum(u * u).alias("weighted_unique"),
    )
    full = with_all_labels(
        corpus.sparkSession, sums, ["total_entities", "unique_entities", "weighted_total", "weighted_unique"]
    )
    return full.select(
        "label",
        "total_entities",
        "unique_entities",
        ratio_half_up(F.col("unique_entities"), F.col("total_entities")).alias("overall_diversity_ratio"),
        "weighted_total",
        "weighted_unique",
        ratio_half_up(F.col("weighted_unique"), F.col("weighted_total")).alias("weighted_ratio"),
    )


def untagged_vocabulary(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens absent from the lexicon with ``occurrences`` and ``documents``.

    Each document emits its tokens (occurrence rows) and its distinct tokens
    (document rows) in one exploded stream, aggregated map-side to the
    vocabulary before the lexicon anti join."""
    toks = tokens("text")
    entries = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    vocab = (
        corpus.select(F.inline(entries))
        .groupBy("token")
        .agg(F.sum("occ").cast("long").alias("occurrences"), F.sum("doc").cast("long").alias("documents"))
    )
    known = bounded_broadcast(lexicon.select("token").distinct())
    return vocab.join(known, "token", "left_anti")


def lexicon_coverage(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per label: token occurrences, how many the lexicon knows, and how many
    are verbs and entities; ``coverage`` = known/tokens."""
    vocab = (
        corpus.select("label", F.explode(tokens("text")).alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = bounded_broadcast(lexicon_flags(lexicon))
    joined = vocab.join(flags, "token", "left")
    sums = joined.groupBy("label").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.sum(F.when(F.col("is_verb").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("known"),
        F.sum(F.when(F.col("is_verb"), F.col("n")).otherwise(0)).cast("long").alias("verbs"),
        F.sum(F.when(F.col("is_entity"), F.col("n")).otherwise(0)).cast("long").alias("entities"),
    )
    full = with_all_labels(corpus.sparkSession, sums, ["tokens", "known", "verbs", "entities"])
    coverage = F.when(F.col("tokens") == 0, F.lit(0.0)).otherwise(F.col("known") / F.col("tokens"))
    return full.select("label", "tokens", "known", "verbs", "entities", coverage.alias("coverage"))


def word_analysis(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every token occurrence with its analysis: ``doc_id, label, position,
    token, known, analyses, is_verb, is_entity, lemmas``.  Each word is looked
    up on its own, as a per-word analyser does; unknown words get
    ``known = false``, zero analyses and no tags."""
    per_token = bounded_broadcast(token_analyses(lexicon))
    occ = token_occurrences(corpus).join(per_token, "token", "left")
    return occ.select(
        "doc_id",
        "label",
        "position",
        "token",
        F.col("analyses").isNotNull().alias("known"),
        F.coalesce("analyses", F.lit(0)).alias("analyses"),
        F.coalesce("is_verb", F.lit(False)).alias("is_verb"),
        F.coalesce("is_entity", F.lit(False)).alias("is_entity"),
        F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas"),
    )
