"""Explained models, folds, held-out books and component files, on the small tables and on rows made here."""

from __future__ import annotations

from collections import Counter

import pytest
from quillspark.plans import file_queries, model_queries


def test_main_model_explained(spark, small_dir):
    rows = model_queries.lr_extreme_terms(spark, small_dir).collect()
    labels = {r.label for r in model_queries.labelled_rows(spark, small_dir).where("split = 'train'").select("label").distinct().collect()}
    assert Counter((r.label, r.side) for r in rows) == {(label, side): 10 for label in labels for side in ("top", "bottom")}
    contrast = model_queries.lr_contrast_terms(spark, small_dir).orderBy("label", "side", "rank").collect()
    assert len(contrast) == len(rows)
    for a, b in zip(contrast, contrast[1:]):
        if (a.label, a.side) == (b.label, b.side):
            assert a.difference >= b.difference if a.side == "top" else a.difference <= b.difference


def test_split_usage_by_depth_adds_up(spark, small_dir):
    rows = model_queries.tree_node_usage_depth(spark, small_dir).collect()
    totals = Counter()
    for r in rows:
        totals[r.term] += r.n_splits
    assert totals == {r.term: r.n_splits for r in model_queries.tree_split_usage(spark, small_dir).collect()}
    assert [r.n_splits for r in rows if r.depth == 0] == [1]


def test_folds_cover_every_labelled_row(spark, small_dir):
    rows = model_queries.cross_validated_lr_run(spark, small_dir).collect()
    labelled = model_queries.labelled_rows(spark, small_dir)
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert {r.n_train_rows + r.n_rows for r in rows} == {labelled.count()}
    assert sum(r.n_rows for r in rows) == labelled.count()
    assert rows[4].n_rows == labelled.where("split = 'test'").count()


def test_held_out_books(spark, small_dir):
    rows = model_queries.book_attribution_run(spark, small_dir).collect()
    assert rows and all(1 <= r.n_votes <= r.n_passages for r in rows)
    assert len({r.book_id for r in rows}) == len(rows)


def test_csv_records_are_classified(spark, small_dir):
    rows = file_queries.csv_corpus_lr_run(spark, small_dir).collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert sum(r.n_rows for r in rows) == file_queries.corpus_csv_rows(spark, small_dir).where("label is not null").count()
