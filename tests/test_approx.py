"""Sketch-based estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillspark.operators import approx
from quillspark.plans import corpus_queries as Q


def test_vocabulary_size_within_five_percent(spark, sf001_dir):
    words = Q._word_tokenized(spark, sf001_dir)
    est = {r.label: r.n_terms for r in approx.approx_vocabulary_size(words).collect()}
    occ = words.select("label", F.explode("tokens").alias("t"))
    exact = {r.label: r.n for r in occ.groupBy("label").agg(F.count_distinct("t").alias("n")).collect()
             if r.label is not None}
    exact[None] = occ.select("t").distinct().count()
    exact |= {r.label: 0 for r in words.select("label").distinct().collect() if r.label not in exact}
    assert set(est) == set(exact)
    for label, n in exact.items():
        assert abs(est[label] - n) <= 0.05 * n


@pytest.mark.parametrize("counters", [5_000, 10_000])
def test_top_terms_within_bounds(spark, sf001_dir, counters):
    words = Q._word_tokenized(spark, sf001_dir)
    exact = {r.term: r.frequency for r in Q.term_frequencies(spark, sf001_dir).collect()}
    n_tokens = sum(exact.values())
    got = approx.approx_top_terms(words, 100, counters).collect()
    ranked = sorted(exact.values(), reverse=True)
    f100 = ranked[99]
    for r in got:
        assert abs(r.est_frequency - exact[r.term]) <= 0.0005 * n_tokens
    listed = {r.term for r in got}
    assert all(exact[t] >= f100 - 0.001 * n_tokens for t in listed)
    assert all(t in listed for t, f in exact.items() if f >= f100 + 0.001 * n_tokens)


def test_length_quantiles_rank_error(spark, sf001_dir):
    words = Q._word_tokenized(spark, sf001_dir).where("label is not null")
    lengths = words.select("label", F.size("tokens").alias("n")).toPandas()
    got = {r.label: r for r in approx.approx_length_quantiles(words).collect()}
    for label, grp in lengths.groupby("label"):
        values = sorted(grp["n"])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[label], col)
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol
