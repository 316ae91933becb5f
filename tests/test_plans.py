"""Shape of the physical plans: no Python on the batch paths (only the
heavy-hitter summaries run pandas, on Arrow batches), narrow scans, broadcast
lexicon lookups and map-side aggregation before shuffles."""

import pytest

from raqim.plans import corpus, features, style, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    corpus.clean_corpus, corpus.split_corpus, corpus.record_counts, corpus.label_conflicts,
    style.sentences, style.sentence_samples, style.sentence_totals, style.elongations, style.dual_words,
    style.dual_vocabulary, style.verbs, style.verb_totals, style.entity_diversity, style.entities,
    style.entity_totals, style.lexicon_coverage, style.style_summary_by_label, style.morphological_verb_analysis,
    words.word_counts_by_label, words.bigram_counts, words.top_words_by_label, words.approx_distinct_words_by_label,
    features.tokenize, features.term_frequencies, features.idf_weights, features.tfidf_summary,
]


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_no_python_in_batch_plans(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(words.word_counts_by_label(spark, small_dir))
    assert "ReadSchema: struct<doc_id:bigint,label:string,text:string>" in plan
    lexicon_plan = _plan(style.verbs(spark, small_dir))
    assert "ReadSchema: struct<token:string,pos:string>" in lexicon_plan


def test_lexicon_lookups_are_broadcast(spark, small_dir):
    for query in (style.tokens_with_pos, style.verbs, style.entity_diversity, style.lexicon_coverage):
        plan = _plan(query(spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_combine_map_side(spark, small_dir):
    for query in (words.word_counts, style.sentence_totals, style.dual_vocabulary):
        plan = _plan(query(spark, small_dir))
        assert "partial_" in plan


def test_top_words_limits_before_shuffle(spark, small_dir):
    plan = _plan(words.top_words_by_label(spark, small_dir))
    assert "WindowGroupLimit" in plan

