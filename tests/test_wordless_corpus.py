"""Jobs on passages made up for the test whose training rows hold no word, or no label, and on thin component tables."""

from __future__ import annotations

import datetime

import pytest

from quillspark.plans import model_queries, stream_queries
from quillspark.sources.tables import COMPONENTS_SCHEMA, PASSAGES_SCHEMA


def corpus_of(spark, folder: str, author_of) -> str:
    at = datetime.datetime(2026, 1, 5)
    rows = [(i, i // 3, i % 3, author_of(i), (None, "the", " \n", "The a")[i % 4], at, at) for i in range(30)]
    spark.createDataFrame(rows, PASSAGES_SCHEMA).write.parquet(f"{folder}/passages.parquet")
    return folder


@pytest.fixture()
def wordless(spark, scratch):
    """Label 7 is the most common one."""
    return corpus_of(spark, scratch, lambda i: "7" if i % 3 else "2")


def test_the_most_common_label_is_predicted_without_words(spark, wordless):
    assert {r.prediction for r in model_queries.passage_predictions(spark, wordless).collect()} == {7}
    confusion = model_queries.label_confusion_counts(spark, wordless).collect()
    assert sum(r.n_rows for r in confusion) == 30 and {r.prediction for r in confusion} == {7}
    assert {r.prediction for r in stream_queries.stream_passage_scoring(spark, wordless).collect()} == {7}
    right = sum(r.n_rows for r in confusion if r.label == 7)
    assert sum(r.n_correct for r in model_queries.normalized_lr_run(spark, wordless).collect()) == right
    compared = model_queries.model_comparison_run(spark, wordless).collect()
    assert len(compared) == 6
    assert {m: sum(r.n_correct for r in compared if r.model == m) for m in ("lr_counts", "lr_unit", "tree")} == dict.fromkeys(("lr_counts", "lr_unit", "tree"), right)
    assert model_queries.lr_coefficient_table(spark, wordless).count() == 0
    assert [(r.is_leaf, r.prediction) for r in model_queries.tree_nodes(spark, wordless).collect()] == [(True, 7)]


def test_components_are_zero_without_words(spark, wordless):
    rows = model_queries.principal_components(spark, wordless).collect()
    assert len(rows) == 30 and {v for r in rows for v in tuple(r)[2:]} == {0.0}


def test_component_sweep_from_passages_without_words(spark, wordless, monkeypatch):
    monkeypatch.setattr(model_queries, "PCA_SWEEP_CONFIGS", ((1, 2), (2, 3)))
    rows = model_queries.pca_sweep_from_passages(spark, wordless).collect()
    assert len(rows) == 4 and sum(r.n_rows for r in rows) == 60


def test_no_labelled_row(spark, scratch):
    folder = corpus_of(spark, scratch, lambda i: "?")
    assert model_queries.passage_predictions(spark, folder).count() == 0
    assert {r.prediction for r in stream_queries.stream_passage_scoring(spark, folder).collect()} == {None}
    assert [r.n_rows for r in model_queries.count_lr_run(spark, folder).collect()] == [0, 0]


def test_component_sweep_leaves_out_nulls_and_bears_an_empty_split(spark, scratch):
    split = {r.passage_id: r.split for r in model_queries.corpus.passage_split(spark.range(60).withColumnRenamed("id", "passage_id")).collect()}
    rows = [(i, 1, i % 2 + 1, None if i == 3 else float(i % 2), *[0.5] * 19) for i in range(60)]
    rows += [(i, 2, 1, *[0.5] * 20) for i in range(60) if split[i] == "test"]
    spark.createDataFrame(rows, COMPONENTS_SCHEMA).write.parquet(f"{scratch}/components.parquet")
    got = {(r.ngram, r.k, r.split): r for r in model_queries.component_lr_sweep_run(spark, scratch).collect()}
    assert sum(got[1, 2, s].n_rows for s in ("train", "test")) == 59
    assert got[1, 10, "test"].accuracy == 1.0
    assert got[2, 2, "train"].n_rows == 0 and got[2, 2, "test"].n_correct == 0
    assert got[3, 2, "test"].accuracy is None


def test_rows_of_one_label_are_bounded(spark):
    rows = spark.range(4_000).selectExpr("array(cast(id as string)) tokens", "if(id < 3900, 1, 2) label")
    kept = {r.label: r["count"] for r in model_queries.models.bounded_rows(rows, {1: 3_900, 2: 100}, 500).groupBy("label").count().collect()}
    assert kept[2] == 100 and 400 < kept[1] < 600
