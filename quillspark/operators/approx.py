"""Bounded-memory estimates over very large corpora: distinct terms, heavy hitters, quantiles.

All three are mergeable summaries: each task builds a small summary of its
rows and only the summaries are shuffled, so memory per task and the data
moved stay bounded however large the corpus or a single label grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators.stats import term_occurrences, top_k

# HyperLogLog register count is 2^HLL_LG_K; 14 gives about 0.8% relative error.
HLL_LG_K = 14
# Terms tracked per task by the frequent-items sketch.
HEAVY_HITTER_COUNTERS = 10_000
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(tokenized: DataFrame) -> DataFrame:
    """(label, n_terms): estimated distinct terms per label, plus a null-label row for the corpus.

    One HyperLogLog sketch is built per label (null label included, for
    unlabelled rows); the corpus estimate is the union of all of them.
    """
    # the outer form keeps labels without any token: the sketch ignores their null term
    sketches = (tokenized.select("label", F.explode_outer("tokens").alias("term"))
                .groupBy("label").agg(F.hll_sketch_agg("term", HLL_LG_K).alias("sketch")))
    per_label = sketches.where(F.col("label").isNotNull()).select(
        "label", F.hll_sketch_estimate("sketch").cast("double").alias("n_terms"))
    whole = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("int").alias("label"),
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_terms"))
    return per_label.unionByName(whole)


def approx_top_terms(tokenized: DataFrame, k: int = 100, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(rank, term, est_frequency) for the k most frequent terms, in one bounded-memory pass.

    Spark's frequent-items sketch keeps at most ``counters`` terms per task,
    and the sketches are merged.
    """
    found = term_occurrences(tokenized).agg(F.expr(f"approx_top_k(term, {int(k)}, {int(counters)})").alias("found"))
    rows = found.select(F.explode("found").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_frequency"))
    return top_k(rows, k, value="est_frequency").select("rank", "term", "est_frequency")


def approx_length_quantiles(tokenized: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """(label, p50, p90, p99): passage length quantiles in tokens per label, rank error <= n / accuracy."""
    lengths = tokenized.where(F.col("label").isNotNull()).select("label", F.size("tokens").alias("n"))
    q = F.percentile_approx("n", list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (lengths.groupBy("label").agg(q.alias("q"))
            .select("label", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]))
