"""Spelling variants against a plain comparison of all words, on words made up for the test."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from quillspark.llm import spelling_variants as V


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(words: list[str | None]) -> dict[str, tuple]:
    n = {w: c for w, c in collections.Counter(words).items() if w is not None and len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


def occurrences() -> list[str | None]:
    rng = random.Random(3)
    words = ["aaaaaa", "aaaaaaa", "aaaabaa", "étrange", "ètrange", "y" * 3_000, "y" * 2_999, "short"]
    stems = ["".join(rng.choice("abéz") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    for stem in stems:
        words.append(stem)
        for _ in range(4):
            k = rng.randrange(len(stem))
            words.append(rng.choice([stem[:k] + stem[k + 1:], stem[:k] + "b" + stem[k:], stem[:k] + "z" + stem[k + 1:]]))
    out: list[str | None] = [None, ""]
    for w in words:
        out += [w] * rng.choice([3, 5, 6, 30, 31, 160, 900])
    return out


@pytest.mark.parametrize("block", [V.BLOCK_WORDS, 7])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(V, "BLOCK_WORDS", block)
    words = occurrences()
    table = spark.createDataFrame([(w, "clash") for w in words], "word string, n string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in V.group_variants(table).collect()}
    want = expected(words)
    assert any(v[0] and v[1] != v[0] for v in want.values())
    assert got == want


def test_no_words(spark):
    assert V.group_variants(spark.createDataFrame([], "word string")).count() == 0
    assert V.group_variants(spark.createDataFrame([("single",)] * 5, "word string").coalesce(1)).count() == 1


def test_letter_runs(spark):
    table = spark.createDataFrame([("Ab-CDÉfgh ÀÉabcd1straße_Łabcdefg ab",), (None,), ("",)], "text string")
    assert [r[0] for r in table.select(V.letter_runs(F.col("text"))).collect()] == [["cdÉfgh", "ÀÉabcd", "straße", "abcdefg"], None, []]
