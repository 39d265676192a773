"""The decision tree on sparse vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quillspark.operators import text_tree
from quillspark.operators.text_tree import TextTree


def test_splits_on_presence_and_on_counts_over_many_terms(spark):
    """Label 0 lacks the last of 5 million terms, label 1 holds it once, label 2 three times; some vectors are empty."""
    size = 5_000_000
    rows = spark.createDataFrame([(float(i % 3), Vectors.sparse(size, {size - 1: 2.0 * (i % 3) - 1} if i % 3 else {})) for i in range(30)],
                                 ["label_idx", "features"])
    model = TextTree(max_depth=5, ranges=8).fit(rows)
    assert model.nodes.term.tolist().count(size - 1) == 2 and len(model.nodes.left) == 5
    assert model.transform(rows).where(F.col("prediction") != F.col("label_idx")).count() == 0


def test_best_split_is_found_over_many_blocks_of_terms(spark, monkeypatch):
    """Counts of single terms stay in the tasks that hold them; the first split is the best of all terms and counts."""
    monkeypatch.setattr(text_tree, "CELLS_PER_BLOCK", 50)
    rng = np.random.default_rng(5)
    counts, labels = rng.poisson(0.7, (120, 40)), rng.integers(0, 4, 120)
    counts[:, 33] += (labels == 2) * 2
    rows = spark.createDataFrame([(float(y), Vectors.sparse(40, {j: float(n) for j, n in enumerate(x.tolist()) if n}))
                                  for x, y in zip(counts, labels)], ["label_idx", "features"])

    def purity(term: int, threshold: int) -> float:
        sides = [np.bincount(labels[side]) for side in (counts[:, term] > threshold, counts[:, term] <= threshold)]
        return sum((n ** 2).sum() / n.sum() for n in sides if n.sum())

    nodes = TextTree(max_depth=3, ranges=64).fit(rows).nodes
    best = max(purity(term, threshold) for term in range(40) for threshold in range(counts[:, term].max()))
    assert abs(purity(nodes.term[0], nodes.threshold[0]) - best) < 1e-9
