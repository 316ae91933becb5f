"""Stylometric queries: elongations, sentences, duals, verbs and entities, their
vocabularies and totals, and the per-document style profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raqim.functions.text import clean_text, dual_matches, elongation_matches, ratio_half_up, sentence_matches
from raqim.operators import alignment, attribution, tagging
from raqim.operators import lexicon as lex
from raqim.operators import stylometry as sty
from raqim.operators.common import with_all_labels
from raqim.operators.corpus import RAW_TEXT_LABELS, label_raw_records
from raqim.plans.inputs import ABSTRACT_RECORDS, SQL_CLEAN, SQL_SPACE, SQL_TOKEN, SQL_TOKENS, clean, lexicon, lexicon_with_lemmas
from raqim.session import work_dir
from raqim.sources.tables import read_table

_LABELS_SQL = "(VALUES ('ai'), ('human')) l(label)"
_SENTENCE_SQL = r"[^.!\x{061F}]+[.!\x{061F}]+"


def _ratio_sql(u: str, t: str) -> str:
    return f"CAST(CASE WHEN {t} = 0 THEN 0.0 ELSE ((20000 * {u} + {t}) // (2 * {t})) / 10000.0 END AS DOUBLE)"


def elongations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.elongations(clean(spark, data_dir))


def elongation_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.elongation_vocabulary(clean(spark, data_dir))


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.sentences(clean(spark, data_dir))


SENTENCES_SQL = (
    "SELECT doc_id, label, CAST(position AS INTEGER) AS position, CAST(period_count AS INTEGER) AS period_count, "
    f"trim(raw, '{SQL_SPACE}') AS sentence FROM ("
    "SELECT doc_id, label, len(s) AS period_count, unnest(s) AS raw, generate_subscripts(s, 1) - 1 AS position "
    f"FROM (SELECT doc_id, label, regexp_extract_all(text, '{_SENTENCE_SQL}') AS s FROM ({SQL_CLEAN})))"
)


def sentence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.sentence_samples(clean(spark, data_dir))


SENTENCE_SAMPLES_SQL = (
    "SELECT label, period_count, sentence AS sentence_sample FROM (SELECT *, row_number() OVER "
    "(PARTITION BY label, substring(sentence, 1, 50) ORDER BY doc_id, position) AS rn "
    f"FROM ({SENTENCES_SQL})) WHERE rn = 1"
)


def sentence_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.sentence_totals(clean(spark, data_dir))


SENTENCE_TOTALS_SQL = (
    "SELECT l.label, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_periods, "
    f"CAST(coalesce(sum(n * n), 0) AS BIGINT) AS weighted_total FROM {_LABELS_SQL} LEFT JOIN "
    f"(SELECT label, len(regexp_extract_all(text, '{_SENTENCE_SQL}')) AS n FROM ({SQL_CLEAN})) d "
    "ON d.label = l.label GROUP BY l.label"
)


def dual_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.dual_words(clean(spark, data_dir))


def dual_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.dual_vocabulary(clean(spark, data_dir))


def dual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sty.dual_totals(clean(spark, data_dir))


def _tagged_sql(tag: str) -> str:
    return (
        f"SELECT doc_id, label, CAST(position AS INTEGER) AS position, token FROM ({SQL_TOKENS}) "
        f"WHERE token IN (SELECT token FROM morph_lexicon WHERE pos IN ('{tag.lower()}', '{tag.upper()}'))"
    )


def tokens_with_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of tokens the lexicon tags as proper nouns."""
    return lex.tokens_with_pos(clean(spark, data_dir), lexicon(spark, data_dir), lex.PROPER_NOUN)


TOKENS_WITH_POS_SQL = _tagged_sql("noun_prop")


def verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.verbs(clean(spark, data_dir), lexicon(spark, data_dir))


VERBS_SQL = (
    "SELECT doc_id, label, position, CAST(count(*) OVER (PARTITION BY doc_id) AS INTEGER) AS verb_count, "
    f"token AS verb FROM ({_tagged_sql('verb')})"
)


def verb_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.verb_vocabulary(clean(spark, data_dir), lexicon(spark, data_dir))


VERB_VOCABULARY_SQL = (
    "SELECT label, verb_count, verb AS verb_sample FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY label, verb ORDER BY doc_id, position) AS rn FROM ({VERBS_SQL})) WHERE rn = 1"
)


def verb_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.verb_totals(clean(spark, data_dir), lexicon(spark, data_dir))


VERB_TOTALS_SQL = (
    "SELECT l.label, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_verbs, "
    f"CAST(coalesce(sum(n * n), 0) AS BIGINT) AS weighted_total FROM {_LABELS_SQL} LEFT JOIN "
    f"(SELECT doc_id, label, count(*) AS n FROM ({_tagged_sql('verb')}) GROUP BY doc_id, label) d "
    "ON d.label = l.label GROUP BY l.label"
)


def entity_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.entity_diversity(clean(spark, data_dir), lexicon(spark, data_dir))


ENTITY_DIVERSITY_SQL = (
    "SELECT c.doc_id, c.label, CAST(coalesce(t, 0) AS BIGINT) AS total_entities, "
    f"CAST(coalesce(u, 0) AS BIGINT) AS unique_entities, {_ratio_sql('coalesce(u, 0)', 'coalesce(t, 0)')} AS diversity_ratio "
    f"FROM ({SQL_CLEAN}) c LEFT JOIN (SELECT doc_id, count(*) AS t, count(DISTINCT token) AS u "
    f"FROM ({_tagged_sql('noun_prop')}) GROUP BY doc_id) s ON s.doc_id = c.doc_id"
)


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.entities(clean(spark, data_dir), lexicon(spark, data_dir))


ENTITIES_SQL = (
    "SELECT doc_id, label, CAST(position AS INTEGER) AS position, token AS entity, "
    "CAST(sum(n) OVER w AS BIGINT) AS total_entities, CAST(count(*) OVER w AS BIGINT) AS unique_entities, "
    f"{_ratio_sql('count(*) OVER w', 'sum(n) OVER w')} AS diversity_ratio FROM ("
    f"SELECT doc_id, label, token, min(position) AS position, count(*) AS n FROM ({_tagged_sql('noun_prop')}) "
    "GROUP BY doc_id, label, token) WINDOW w AS (PARTITION BY doc_id)"
)


def entity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.entity_vocabulary(clean(spark, data_dir), lexicon(spark, data_dir))


ENTITY_VOCABULARY_SQL = (
    "SELECT label, entity, total_entities, unique_entities, diversity_ratio FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY label, entity ORDER BY doc_id) AS rn FROM ({ENTITIES_SQL})) WHERE rn = 1"
)


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.entity_totals(clean(spark, data_dir), lexicon(spark, data_dir))


ENTITY_TOTALS_SQL = (
    "SELECT label, t AS total_entities, u AS unique_entities, "
    f"{_ratio_sql('u', 't')} AS overall_diversity_ratio, tu AS weighted_total, uu AS weighted_unique, "
    f"{_ratio_sql('uu', 'tu')} AS weighted_ratio FROM (SELECT l.label, "
    "CAST(coalesce(sum(total_entities), 0) AS BIGINT) AS t, CAST(coalesce(sum(unique_entities), 0) AS BIGINT) AS u, "
    "CAST(coalesce(sum(total_entities * unique_entities), 0) AS BIGINT) AS tu, "
    "CAST(coalesce(sum(unique_entities * unique_entities), 0) AS BIGINT) AS uu "
    f"FROM {_LABELS_SQL} LEFT JOIN ({ENTITY_DIVERSITY_SQL}) d ON d.label = l.label GROUP BY l.label)"
)


def untagged_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the lexicon lacks, with frequencies, written out for tagging by
    an external analyser and returned read back."""
    path = work_dir(spark, "untagged-vocabulary")
    lex.untagged_vocabulary(clean(spark, data_dir), lexicon(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


UNTAGGED_VOCABULARY_SQL = (
    "SELECT token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT doc_id) AS BIGINT) AS documents "
    f"FROM ({SQL_TOKENS}) t WHERE NOT EXISTS (SELECT 1 FROM morph_lexicon m WHERE m.token = t.token) GROUP BY token"
)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex.lexicon_coverage(clean(spark, data_dir), lexicon(spark, data_dir))


LEXICON_COVERAGE_SQL = (
    "SELECT label, tokens, known, verbs, entities, CAST(CASE WHEN tokens = 0 THEN 0.0 ELSE known / tokens END AS DOUBLE) AS coverage "
    "FROM (SELECT l.label, CAST(count(t.token) AS BIGINT) AS tokens, CAST(count(f.token) AS BIGINT) AS known, "
    "CAST(coalesce(sum(CASE WHEN f.is_verb THEN 1 ELSE 0 END), 0) AS BIGINT) AS verbs, "
    "CAST(coalesce(sum(CASE WHEN f.is_entity THEN 1 ELSE 0 END), 0) AS BIGINT) AS entities "
    f"FROM {_LABELS_SQL} LEFT JOIN ({SQL_TOKENS}) t ON t.label = l.label LEFT JOIN "
    "(SELECT token, bool_or(coalesce(pos IN ('verb', 'VERB'), false)) AS is_verb, "
    "bool_or(coalesce(pos IN ('noun_prop', 'NOUN_PROP'), false)) AS is_entity FROM morph_lexicon GROUP BY token) f "
    "ON f.token = t.token GROUP BY l.label)"
)


def profile(corpus: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """One row per document: token, sentence, elongation, dual and verb counts
    and entity statistics, from one grouped pass (see
    ``lexicon.document_tag_stats``)."""
    carry = {
        "sentences": F.size(sentence_matches("text")),
        "elongations": F.size(elongation_matches("text")),
        "duals": F.size(dual_matches("text")),
    }
    stats = lex.document_tag_stats(corpus, lexicon_df, carry)
    return stats.select(
        "doc_id",
        "label",
        "tokens",
        "sentences",
        "elongations",
        "duals",
        F.col("verbs").cast("int").alias("verbs"),
        "total_entities",
        "unique_entities",
        ratio_half_up(F.col("unique_entities"), F.col("total_entities")).alias("diversity_ratio"),
    )


def style_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-document style profile, written for reuse and returned read back."""
    path = work_dir(spark, "style-profile")
    profile(clean(spark, data_dir), lexicon(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def summary_by_label(profile_df: DataFrame) -> DataFrame:
    """Per label: document count and the mean of each style feature."""
    agg = profile_df.groupBy("label").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("tokens").alias("mean_tokens"),
        F.avg("sentences").alias("mean_sentences"),
        F.avg("elongations").alias("mean_elongations"),
        F.avg("duals").alias("mean_duals"),
        F.avg("verbs").alias("mean_verbs"),
        F.avg("diversity_ratio").alias("mean_diversity"),
    )
    return with_all_labels(profile_df.sparkSession, agg, ["documents"])


def style_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_by_label(profile(clean(spark, data_dir), lexicon(spark, data_dir)))


def morphological_verb_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the clean corpus with its lexicon analysis: whether it is
    known, how many analyses it has, its verb and proper-noun tags and lemmas."""
    return lex.word_analysis(clean(spark, data_dir), lexicon_with_lemmas(spark, data_dir))


MORPHOLOGICAL_VERB_ANALYSIS_SQL = (
    "SELECT t.doc_id, t.label, CAST(t.position AS INTEGER) AS position, t.token, a.token IS NOT NULL AS known, "
    "CAST(coalesce(a.analyses, 0) AS BIGINT) AS analyses, coalesce(a.is_verb, false) AS is_verb, "
    "coalesce(a.is_entity, false) AS is_entity, coalesce(a.lemmas, []) AS lemmas "
    f"FROM ({SQL_TOKENS}) t LEFT JOIN (SELECT token, count(*) AS analyses, "
    "bool_or(coalesce(pos IN ('verb', 'VERB'), false)) AS is_verb, "
    "bool_or(coalesce(pos IN ('noun_prop', 'NOUN_PROP'), false)) AS is_entity, "
    "list_sort(list_distinct(list(lemma) FILTER (WHERE lemma IS NOT NULL))) AS lemmas "
    "FROM morph_lexicon GROUP BY token) a ON a.token = t.token"
)


def text_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary richness and spread of sentence lengths of each document."""
    return sty.text_variety(clean(spark, data_dir))


TEXT_VARIETY_SQL = (
    "SELECT doc_id, label, CAST(len(t) AS INTEGER), CAST(len(list_distinct(t)) AS INTEGER), "
    "CAST(coalesce(len(list_filter(map_values(list_histogram(t)), lambda n: n = 1)), 0) AS INTEGER), "
    "round(list_avg(s), 4), round(list_stddev_pop(s), 4) FROM (SELECT doc_id, label, "
    f"regexp_extract_all(text, '{SQL_TOKEN}') AS t, list_transform(regexp_extract_all(text, '{_SENTENCE_SQL}'), "
    f"lambda x: len(regexp_extract_all(x, '{SQL_TOKEN}'))) AS s FROM ({SQL_CLEAN}))"
)


def delta_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document attributed to machine or human style by Burrows's Delta."""
    return attribution.delta_attribution(clean(spark, data_dir))


def generator_style_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each generator's abstracts differ in style from the human originals."""
    generated = [column for column, label in RAW_TEXT_LABELS.items() if label == "ai"]
    return sty.style_shift(read_table(spark, data_dir, ABSTRACT_RECORDS), "original_abstract", generated)


_RAW_TEXT_SQL = f"nullif(trim(trim({{}}, '{SQL_SPACE}'), '\"'), '')"
# DuckDB's patterns can't state elongations and duals, so these two are left out.
GENERATOR_SHIFT_WITHOUT_PATTERNS_SQL = (
    "WITH pairs AS (SELECT DISTINCT record_id, origin, "
    f"{_RAW_TEXT_SQL.format('original_abstract')} AS old, {_RAW_TEXT_SQL.format('text')} AS new FROM "
    "(UNPIVOT (SELECT record_id, original_abstract, generated_a, generated_b, generated_c, generated_d FROM abstract_records) "
    "ON generated_a, generated_b, generated_c, generated_d INTO NAME origin VALUE text)), "
    "counted AS (SELECT origin, "
    + ", ".join(
        f"len(regexp_extract_all({side}, '{SQL_TOKEN}')) AS {side}_tokens, regexp_extract_all({side}, '{SQL_TOKEN}') AS {side}_words, "
        f"len(regexp_extract_all({side}, '{_SENTENCE_SQL}')) AS {side}_sentences"
        for side in ("old", "new")
    )
    + " FROM pairs WHERE old IS NOT NULL AND new IS NOT NULL) "
    "SELECT origin, count(*) AS pairs, avg(new_tokens - old_tokens) AS tokens_shift, avg(new_sentences - old_sentences) AS sentences_shift, "
    "avg(len(list_intersect(list_distinct(new_words), old_words)) / nullif(len(list_distinct(new_words)), 0)) AS shared_words "
    "FROM counted GROUP BY origin"
)


def tags_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part of speech of every word, chosen by the words around it."""
    return tagging.tags_in_context(clean(spark, data_dir), lexicon(spark, data_dir))


def unlisted_word_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest part of speech of each word that the lexicon lacks."""
    known = lexicon(spark, data_dir)
    return tagging.guess_tags(lex.untagged_vocabulary(clean(spark, data_dir), known), known)


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passage of each generated abstract that is closest to its human original."""
    records = read_table(spark, data_dir, ABSTRACT_RECORDS).withColumn("original", clean_text("original_abstract"))
    texts = label_raw_records(records, keep=("original",))
    return alignment.borrowed_passages(texts.where("origin <> 'original_abstract' and original <> ''"))


_PART_SHARES_SQL = """
    SELECT part, any_value(n) AS n, tag, count(*) AS words FROM (
        SELECT part, tags, count(*) OVER (PARTITION BY part) AS n FROM (
            SELECT tags, unnest(list_transform(range(length(token) + 1), lambda k: {side}(token, k))) AS part FROM listed)),
        unnest(tags) t(tag)
    WHERE n >= 10 OR part = '' GROUP BY part, tag"""
UNLISTED_WORD_TAGS_SQL = f"""
WITH listed AS (SELECT token, list(DISTINCT lower(pos)) AS tags FROM morph_lexicon WHERE pos IS NOT NULL GROUP BY token),
words AS (SELECT DISTINCT token FROM ({SQL_TOKENS}) WHERE token NOT IN (SELECT token FROM morph_lexicon)),
beginnings AS ({_PART_SHARES_SQL.format(side="left")}),
endings AS ({_PART_SHARES_SQL.format(side="right")}),
parts AS (
    SELECT token, (SELECT max_by(part, length(part)) FROM beginnings WHERE starts_with(token, part)) AS beginning,
    (SELECT max_by(part, length(part)) FROM endings WHERE ends_with(token, part)) AS ending FROM words),
votes AS (
    SELECT p.token, beginning, ending, t.tag, coalesce(b.words, 0) AS b, coalesce(e.words, 0) AS e,
    (SELECT any_value(n) FROM beginnings WHERE part = beginning) AS nb, (SELECT any_value(n) FROM endings WHERE part = ending) AS ne
    FROM parts p, (SELECT DISTINCT unnest(tags) AS tag FROM listed) t
    LEFT JOIN beginnings b ON b.part = beginning AND b.tag = t.tag LEFT JOIN endings e ON e.part = ending AND e.tag = t.tag)
SELECT token, beginning, ending, tag, (b * ne + e * nb) / (2.0 * nb * ne) AS support FROM votes
QUALIFY row_number() OVER (PARTITION BY token ORDER BY b * ne + e * nb DESC, tag) = 1"""
