"""Each corpus query agrees with its DuckDB restatement on the small and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from quillspark.plans import corpus_queries as Q
from quillspark.plans import model_queries as M
from quillspark.plans import duckdb_sql as S
from tests.frames import assert_same_rows, to_pandas

CASES = {
    "labelled_passages": (Q.labelled_passages, S.LABELLED_PASSAGES),
    "unlabelled_passages": (Q.unlabelled_passages, S.UNLABELLED_PASSAGES),
    "passages_in_label_range": (Q.passages_in_label_range, S.PASSAGES_IN_LABEL_RANGE),
    "passage_split": (Q.passage_split, S.PASSAGE_SPLIT),
    "distinct_labels": (Q.distinct_labels, S.DISTINCT_LABELS),
    "label_counts": (Q.label_counts, S.LABEL_COUNTS),
    "label_balance": (Q.label_balance, S.LABEL_BALANCE),
    "corpus_shape": (Q.corpus_shape, S.CORPUS_SHAPE),
    "term_frequencies": (Q.term_frequencies, S.TERM_FREQUENCIES),
    "top_terms": (Q.top_terms, S.TOP_TERMS),
    "label_term_frequencies": (Q.label_term_frequencies, S.LABEL_TERM_FREQUENCIES),
    "passage_length_stats": (Q.passage_length_stats, S.PASSAGE_LENGTH_STATS),
    "ngram_frequencies": (Q.ngram_frequencies, S.NGRAM_FREQUENCIES),
    "split_label_counts": (Q.split_label_counts, S.SPLIT_LABEL_COUNTS),
    "majority_baseline_accuracy": (Q.majority_baseline_accuracy, S.MAJORITY_BASELINE_ACCURACY),
    "split_text_overlap": (Q.split_text_overlap, S.SPLIT_TEXT_OVERLAP),
    "whitespace_tokens": (Q.whitespace_tokens_query, S.WHITESPACE_TOKENS),
    "content_tokens": (Q.content_tokens_query, S.CONTENT_TOKENS),
    "word_tokens": (Q.word_tokens_query, S.WORD_TOKENS),
    "passage_ngrams": (Q.passage_ngrams, S.PASSAGE_NGRAMS),
    "training_vocabulary": (Q.training_vocabulary, S.TRAINING_VOCABULARY),
    "term_count_vectors": (Q.term_count_vectors, S.TERM_COUNT_VECTORS),
    "unit_length_vectors": (Q.unit_length_vectors, S.UNIT_LENGTH_VECTORS),
    "ngram_vocabulary": (Q.ngram_vocabulary, S.NGRAM_VOCABULARY),
    "ngram_count_vectors": (Q.ngram_count_vectors, S.NGRAM_COUNT_VECTORS),
    "test_vocabulary_coverage": (Q.test_vocabulary_coverage, S.TEST_VOCABULARY_COVERAGE),
    "class_term_weights": (Q.class_term_weights, S.CLASS_TERM_WEIGHTS),
    "extreme_terms": (Q.extreme_terms, S.EXTREME_TERMS),
    "contrast_terms": (Q.contrast_terms, S.CONTRAST_TERMS),
    "frequent_term_coefficients": (Q.frequent_term_coefficients, S.FREQUENT_TERM_COEFFICIENTS),
    "frequent_term_spread": (Q.frequent_term_spread, S.FREQUENT_TERM_SPREAD),
    "most_variable_terms": (Q.most_variable_terms, S.MOST_VARIABLE_TERMS),
    "frequent_vs_variable_terms": (Q.frequent_vs_variable_terms, S.FREQUENT_VS_VARIABLE_TERMS),
    "author_style_distances": (Q.author_style_distances, S.AUTHOR_STYLE_DISTANCES),
    "component_set": (M.component_set, S.COMPONENT_SET),
    "component_points": (M.component_points, S.COMPONENT_POINTS),
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("passages", "components", "corpus_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd", "small"])
def test_query_matches_sql(spark, odd_dir, small_dir, name, which):
    data_dir = odd_dir if which == "odd" else small_dir
    fn, sql = CASES[name]
    got = to_pandas(fn(spark, data_dir))
    want = duck(data_dir).execute(sql).df()
    assert_same_rows(got, want)


def test_sample_matches_sql_at_larger_fraction(spark, sf001_dir):
    got = to_pandas(Q.passage_sample(spark, sf001_dir, fraction=0.3))
    sql = S.PASSAGE_SAMPLE.replace("< 100", "< 300000")
    want = duck(sf001_dir).execute(sql).df()
    assert len(got) > 0
    assert_same_rows(got, want)
