"""The penalised model is at its minimum, over all terms, on passages made up for the test and on the small tables."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from quillspark.plans import model_queries

ROWS = [("The whale saw the whale, the sea and the fog", 1), ("whale and sea", 1), ("A letter to Emma", 2), ("Emma wrote letter", 2),
        ("fog fog fog court", 5), ("the court, in fog", 5), ("the court, in fog", 5), (None, 5), ("no label", None)]


def minimum(rows: list[tuple], c: float) -> dict[tuple[int, str], float]:
    """The coefficients by Newton's method, in the coordinates of the few passages."""
    counts = [(collections.Counter(re.findall(r"\w{2,}", (text or "").lower())), label) for text, label in rows if label is not None]
    terms, labels = sorted({t for x, _ in counts for t in x}), sorted({label for _, label in counts})
    x = np.array([[words[t] for t in terms] for words, _ in counts], dtype=float)
    y = np.array([[label == own for label in labels] for _, own in counts], dtype=float)
    u, lengths, axes = np.linalg.svd(x, full_matrices=False)
    z = np.hstack([u * lengths, np.ones((len(x), 1))])
    penalty = np.array([1.0] * len(lengths) + [0.0])
    w = np.zeros((z.shape[1], len(labels)))

    def loss(w):
        odds = z @ w
        top = odds.max(axis=1, keepdims=True)
        return c * (np.log(np.exp(odds - top).sum(axis=1)) + top[:, 0] - (odds * y).sum(axis=1)).sum() + (penalty @ w ** 2).sum() / 2

    for _ in range(200):
        p = np.exp(z @ w - (z @ w).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        slope = c * z.T @ (p - y) + penalty[:, None] * w
        curve = c * np.einsum("nab,ni,nj->iajb", np.einsum("na,ab->nab", p, np.eye(len(labels))) - p[:, :, None] * p[:, None, :], z, z)
        curve = curve.reshape(w.size, w.size) + np.diag(np.repeat(penalty, len(labels)))
        step, size = np.linalg.lstsq(curve, slope.ravel(), rcond=1e-13)[0].reshape(w.shape), 1.0
        while size > 1e-9 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-10:
            break
    found = axes.T @ w[:-1]
    return {(label, t): found[i, j] for i, t in enumerate(terms) for j, label in enumerate(labels)}


def assert_at_minimum(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    off = [(k, got[k], want[k]) for k in want if abs(got[k] - want[k]) > max(1e-4, 1e-3 * abs(want[k]))]
    assert not off, (len(off), off[:5])


def test_small_tables_are_at_the_minimum(spark, small_dir):
    rows = [(r.text, r.label) for r in model_queries.labelled_rows(spark, small_dir).collect()]
    got = {(r.label, r.term): r.coefficient for r in model_queries.ridge_coefficients(spark, small_dir).collect()}
    assert_at_minimum(got, minimum(rows, 1.0))
