"""The classifier for many labels and terms: fits over several tasks, saved models, coefficients as a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quillspark.operators import models, text_regression
from quillspark.operators.features import FeatureConfig


def test_tasks_agree_on_one_model(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_regression, "ROWS_PER_TASK", 100)
    texts = spark.range(300).select((F.col("id") % 3 * 7).cast("int").alias("label"), F.lit("train").alias("split"), F.array(
        F.concat(F.lit("author"), F.col("id") % 3), F.concat(F.lit("page"), F.col("id")), F.lit("word")).alias("tokens"))
    model = models.fit_classifier(texts, FeatureConfig(), text_regression.TextRegression(), "lr")
    assert model.labels == [0, 7, 14]
    assert models.predict(model, texts, confidence=True).where("prediction = label and confidence > 0.9").count() == 300

    model.save(scratch)
    loaded = models.FittedModel.load(spark, scratch)
    assert np.array_equal(loaded.classifier.weights, model.classifier.weights)

    # No array of all labels x terms: each term's own row is looked up.
    found = {(r.label, r.term): r.coefficient for r in models.coefficient_table(model).collect()}
    assert len(found) == 3 * len(model.terms)
    assert all((found[label, f"author{i}"] > 0) == (label == 7 * i) for label in (0, 7, 14) for i in range(3))
