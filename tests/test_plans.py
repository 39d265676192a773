"""Plan shapes that keep a hot label (a third of all rows) from landing whole in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from quillspark.operators import corpus, stats


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hot_corpus(spark):
    # Made-up rows: label 23 holds a third of them.
    rows = [(i, f"word{i % 7} other{i % 11} shared", "23" if i % 3 == 0 else str(1 + i % 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "passage_id long, text string, author string")
    return stats.with_word_tokens(corpus.prepare_corpus(df))


def test_label_aggregates_combine_before_the_shuffle(spark):
    words = hot_corpus(spark)
    for df in (stats.label_term_frequencies(words), stats.passage_length_stats(words),
               stats.label_counts(words)):
        plan = plan_of(df)
        assert "partial_" in plan and plan.index("partial_") > plan.index("Exchange hashpartitioning")


def test_vocabulary_lookup_is_broadcast(spark):
    from quillspark.operators import features
    words = hot_corpus(spark).select("passage_id", F.col("tokens"))
    vocab = features.fit_vocabulary(words, 1000)
    plan = plan_of(features.count_vectors_long(words, vocab))
    assert "BroadcastHashJoin" in plan
