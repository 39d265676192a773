"""Split leaks, baselines and label handling on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from quillspark.functions.text import split_of
from quillspark.operators import corpus, stats


def rows_with_splits(spark, rows):
    df = spark.createDataFrame(rows, "passage_id long, text string, author string")
    return corpus.with_split(corpus.prepare_corpus(df))


def ids_by_split(spark, n=200):
    got = spark.range(n).select(F.col("id"), split_of(F.col("id")).alias("s")).collect()
    return [r.id for r in got if r.s == "train"], [r.id for r in got if r.s == "test"]


def test_split_text_overlap_counts_exact_training_copies(spark):
    train, test = ids_by_split(spark)
    rows = [
        (train[0], "same words", "1"), (train[1], "same words", "2"), (train[1], "same words", "2"),
        (train[2], "Same words", "3"), (train[3], "   ", "1"), (train[4], "other", "x"),
        (test[0], "same words", "4"), (test[0], "same words", "4"), (test[1], "same words ", "4"),
        (test[2], "   ", "1"), (test[3], "other", "5"), (test[4], None, "5"),
    ]
    got = {r.passage_id: r.n_train_rows for r in stats.split_text_overlap(rows_with_splits(spark, rows)).collect()}
    # 'other' in training has no label, blank texts never match, case and spaces count.
    assert got == {test[0]: 3}


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "passage_id")
    a = corpus.with_split(df).collect()
    b = corpus.with_split(df.repartition(17)).collect()
    assert sorted(a) == sorted(b)
    n_test = sum(1 for r in a if r.split == "test")
    assert 900 < n_test < 1100


def test_sample_keeps_repeats_together(spark):
    df = spark.range(3000).select((F.col("id") % 1000).alias("passage_id"))
    kept = corpus.sample_rows(df, 0.2).groupBy("passage_id").count().collect()
    assert all(r["count"] == 3 for r in kept)
    assert 120 < len(kept) < 280


def test_majority_baseline_ties_go_to_the_smaller_label(spark):
    train, test = ids_by_split(spark)
    rows = [(train[0], "a", "7"), (train[1], "b", "3"), (test[0], "c", "3"), (test[1], "d", "?")]
    got = {r.split: r for r in stats.majority_baseline_accuracy(rows_with_splits(spark, rows)).collect()}
    assert got["train"].majority_label == 3
    assert (got["train"].n_rows, got["train"].n_correct) == (2, 1)
    assert (got["test"].n_rows, got["test"].n_correct, got["test"].accuracy) == (1, 1, 1.0)


def test_large_top_k_with_floor_equals_full_sort(spark):
    # Many ties around the cut: frequency = 60000 // (id + 1), which repeats heavily in the tail.
    freqs = spark.range(60000).select(F.format_string("t%05d", "id").alias("term"),
                                      F.floor(F.lit(60000) / (F.col("id") + 1)).cast("long").alias("frequency"))
    k = 12_345
    got = [(r["rank"], r.term, r.frequency) for r in stats.top_k(freqs, k, floor=True).orderBy("rank").collect()]
    rows = sorted(((r.frequency, r.term) for r in freqs.collect()), key=lambda x: (-x[0], x[1]))[:k]
    assert got == [(i + 1, t, f) for i, (f, t) in enumerate(rows)]
    floor = freqs.select(stats.value_floor(freqs, k)).first()[0]
    assert floor > 1 and freqs.where(F.col("frequency") >= floor).count() >= k
