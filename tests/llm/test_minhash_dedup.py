"""MinHash groups against a plain comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from quillspark.llm import minhash_dedup as M


def texts() -> list[str | None]:
    """Families of edited copies, templates that share most words, exact copies, short and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    out: list[str | None] = [None, "", " \t\n", "One two", "one  TWO", "one", "x " * 400, "y" * 5_000, "İ é"]
    for edits in (1, 2, 4, 6, 9):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    template = " ".join(rng.choice(words) for _ in range(20))
    out += [f"{template} number {i % 17} {' '.join(rng.choice(words) for _ in range(i % 6))}" for i in range(60)]
    return out + out[9:14]


def expected(given: list[str | None], n: int, threshold: tuple[int, int]) -> dict[int, tuple]:
    sets = []
    for text in given:
        w = (text or "").encode().lower().split() if text is None or text.isascii() else text.split()
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if sets[a] and threshold[1] * len(sets[a] & sets[b]) >= threshold[0] * len(sets[a] | sets[b])]
    while True:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("n", "threshold", "block"), [(3, (85, 100), M.BLOCK_MEMBERS), (3, (85, 100), 6), (5, (80, 100), 25)])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, n, threshold, block):
    monkeypatch.setattr(M, "BLOCK_MEMBERS", block)
    given = texts()
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(given)], "doc_id long, text string, task string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in M.near_duplicates(table, n, threshold).collect()}
    assert got == expected(given, n, threshold)


def test_no_documents(spark):
    assert M.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_minima_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    grams = np.sort(rng.integers(0, 1 << 63, 1_500, dtype=np.uint64) * np.uint64(2))
    both = np.concatenate([grams[:1_000], grams[200:1_200]])
    low = M.minima(both, np.array([0, 1_000]), 2_000)
    assert abs((low[0] == low[1]).mean() - 800 / 1_200) < 0.05
