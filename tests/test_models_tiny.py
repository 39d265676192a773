"""Features, models and tree tables on a six-passage corpus with gaps in its labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from quillspark.operators import corpus, features, models
from quillspark.operators.features import FeatureConfig
from quillspark.plans import model_queries

TINY = [
    (1, "The whale saw the whale", "1"),
    (2, "whale and sea", "1"),
    (3, "A letter â to Emma", "2"),
    (4, "Emma wrote letter", "2"),
    (5, "fog fog fog court", "5"),
    (6, "the court, in fog", "5"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    df = spark.createDataFrame(TINY, "passage_id long, text string, author string")
    return corpus.prepare_corpus(df).withColumn("split", F.lit("train"))


def tokens(df, config=FeatureConfig()):
    return features.with_tokens(df, config)


def test_vocabulary_order(tiny):
    vocab = features.fit_vocabulary(tokens(tiny)).orderBy("term_idx").collect()
    assert [(r.term, r.frequency) for r in vocab] == [
        ("fog", 4), ("whale", 3), ("emma", 2), ("letter", 2), ("court", 1), ("court,", 1),
        ("saw", 1), ("sea", 1), ("wrote", 1)]
    assert [r.term_idx for r in vocab] == list(range(9))


def test_unit_length(tiny):
    toks = tokens(tiny)
    counts = features.count_vectors_long(toks, features.fit_vocabulary(toks))
    unit = {(r.passage_id, r.term_idx): r.weight for r in features.unit_length_long(counts).collect()}
    assert unit[(5, 0)] == pytest.approx(0.948683, abs=1e-6)
    assert unit[(5, 4)] == pytest.approx(0.316228, abs=1e-6)
    norms = {}
    for (pid, _), w in unit.items():
        norms[pid] = norms.get(pid, 0.0) + w * w
    assert all(v == pytest.approx(1.0) for v in norms.values())


@pytest.mark.parametrize("config", [FeatureConfig(normalize=False), FeatureConfig(normalize=True)])
def test_logistic_fits_and_predicts_real_labels(spark, tiny, config):
    toks = tokens(tiny, config)
    model = models.fit_classifier(toks, config, models.logistic(), "lr")
    assert model.labels == [1, 2, 5]
    preds = models.predict(model, toks, keep=("passage_id", "label", "split"))
    acc = {r.split: r for r in models.accuracy(preds).collect()}
    assert acc["train"].accuracy == 1.0 and acc["test"].n_rows == 0 and acc["test"].accuracy is None
    # Same accuracy as Spark's evaluator (on class indices).
    scored = model.pipeline.transform(models.index_labels(toks, model.labels))
    ev = MulticlassClassificationEvaluator(labelCol="label_idx", predictionCol="prediction", metricName="accuracy")
    assert ev.evaluate(scored) == acc["train"].accuracy
    # X3 has one row per real class and term: 3 x 9, not 6 x 9.
    assert models.coefficient_table(model).count() == 27


def test_predict_equals_numpy_argmax(spark, tiny):
    config = FeatureConfig()
    toks = tokens(tiny, config)
    model = models.fit_classifier(toks, config, models.logistic(max_iter=20), "lr")
    lr = model.classifier
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    counts = model.pipeline.stages[0].transform(toks).select("passage_id", "features").collect()
    want = {r.passage_id: model.labels[int(np.argmax(w @ r.features.toArray() + b))] for r in counts}
    got = {r.passage_id: r.prediction for r in models.predict(model, toks).collect()}
    assert got == want


def test_ridge_is_the_penalised_minimiser(spark, tiny):
    c = 1.0
    model = model_queries.fit_ridge(spark, tiny, c=c, max_iter=2000, tol=1e-12)
    lr = model.classifier
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    toks = features.with_tokens(tiny, model.config)
    rows = model.pipeline.stages[0].transform(toks).select("features", "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([model.labels.index(r.label) for r in rows])
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(y)), y] -= 1.0
    grad_w = c * p.T @ x + w
    grad_b = c * p.sum(axis=0)
    assert np.abs(grad_w).max() < 1e-4
    assert np.abs(grad_b).max() < 1e-4
    assert np.abs(w.sum(axis=0)).max() < 1e-4


def test_principal_components_match_numpy(spark, small_dir):
    rows = model_queries.labelled_rows(spark, small_dir)
    k = 3
    got = model_queries.project_components(spark, rows, rows, 1, k, n_terms=40).collect()
    config = FeatureConfig(max_terms=40)
    train = features.with_tokens(rows, config).where(F.col("split") == "train")
    terms = features.vocabulary_terms(features.fit_vocabulary(train, 40))
    vec = features.count_vectorizer(terms, "tokens", "v")
    x_train = np.array([r.v.toArray() for r in vec.transform(train).select("v").collect()])
    mean = x_train.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x_train - mean, rowvar=False))
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(k):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    all_rows = vec.transform(features.with_tokens(rows, config)).select("passage_id", "v").collect()
    want = {r.passage_id: (r.v.toArray() - mean) @ comps for r in all_rows}
    for r in got:
        np.testing.assert_allclose(r.pcs, want[r.passage_id], rtol=1e-6, atol=1e-8)


def test_wide_vectors_are_fitted_in_fewer_partitions(spark):
    """Every partition adds a gradient over all terms."""
    rows = spark.range(1_000, numPartitions=20)
    assert [models.fit_partitioned(rows, 1_000, n).rdd.getNumPartitions() for n in (0, 10_000, 25_000, 150_000)] == [4, 4, 2, 1]
