"""Laws that tie the main job's outputs together, on the odd tables (nulls, repeats, padded labels)."""

from __future__ import annotations

from quillspark.plans import corpus_queries, model_queries


def test_confusion_counts_agree_with_split_counts_and_accuracy(spark, odd_dir):
    confusion = model_queries.label_confusion_counts(spark, odd_dir).collect()
    split_counts = {(r.split, r.label): r.n_rows for r in corpus_queries.split_label_counts(spark, odd_dir).collect()}
    summed = {}
    for r in confusion:
        summed[(r.split, r.label)] = summed.get((r.split, r.label), 0) + r.n_rows
    assert summed == split_counts

    accuracy = {r.split: r for r in model_queries.normalized_lr_run(spark, odd_dir).collect()}
    for split in ("train", "test"):
        diagonal = sum(r.n_rows for r in confusion if r.split == split and r.label == r.prediction)
        assert accuracy[split].n_correct == diagonal
        assert accuracy[split].n_rows == sum(v for (s, _), v in split_counts.items() if s == split)


def test_predictions_cover_each_labelled_passage_once(spark, odd_dir):
    preds = model_queries.passage_predictions(spark, odd_dir).collect()
    labelled = {r.passage_id for r in corpus_queries.labelled_passages(spark, odd_dir).collect()
                if r.label is not None}
    assert sorted(r.passage_id for r in preds) == sorted(labelled)
    model, _ = model_queries.fit_main_model(spark, odd_dir)
    assert {r.prediction for r in preds} <= set(model.labels)
