"""Training, scoring and evaluation of the attribution classifiers.

One fitting function covers every preset: tokens -> capped vocabulary ->
count vectors -> optional unit length -> classifier. Labels are indexed
densely in sorted order before fitting (raw integer ids would make the
classifier allocate a class for every id up to the largest, including ones
that never occur) and mapped back on prediction, so callers only ever see
real labels.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators.features import (
    FeatureConfig, count_vectorizer, fit_vocabulary, vocabulary_terms,
)
from quillspark.operators.stats import every_split
from quillspark.operators.text_regression import TextRegressionModel
from quillspark.operators.text_tree import TextTree

# Far more classes than any attribution corpus has; the label list travels
# to the driver and into a literal array, so its size is checked.
MAX_CLASSES = 100_000

# Training rows (passages, each with hundreds of distinct terms) per partition
# for iterative fits. Every solver iteration runs one task per partition and
# merges one dense gradient per task, so a small training set spread over many
# partitions pays that overhead for nothing; a large one keeps its partitions.
ROWS_PER_FIT_PARTITION = 250

# A gradient holds labels x terms numbers, whatever the rows it comes from. With one row per this many
# terms, a task's own work weighs up the merging of its gradient.
TERMS_PER_FIT_ROW = 50

# Value ranges per term that a tree chooses its thresholds from; a term takes few distinct counts.
TREE_BINS = 8

# Training rows per label that a classifier is fitted on; the vocabulary always comes from
# all rows. A solver passes over its rows a hundred times, and gains nothing from the millionth
# passage of one author.
ROWS_PER_LABEL = 20_000
SHARE_BUCKETS = 1_000_000

# A term for texts without any: no tokeniser leaves a line break in a token.
NO_TERM = "\n"

# Levels in which executors merge their gradients (each labels x terms numbers)
# before the driver adds up the rest.
AGGREGATION_DEPTH = 4


def fit_partitioned(df: DataFrame, n_rows: int, n_terms: int = 0) -> DataFrame:
    """``df`` in at most one partition per ROWS_PER_FIT_PARTITION rows, or more rows where vectors have many terms."""
    return df.coalesce(max(1, -(-n_rows // max(ROWS_PER_FIT_PARTITION, n_terms // TERMS_PER_FIT_ROW))))


def logistic(max_iter: int = 100, reg_param: float = 0.0, tol: float = 1e-6,
             standardization: bool = True) -> LogisticRegression:
    """Multinomial logistic regression; unregularised unless ``reg_param`` is set."""
    return LogisticRegression(featuresCol="features", labelCol="label_idx",
                              family="multinomial", maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=0.0, tol=tol, standardization=standardization,
                              aggregationDepth=AGGREGATION_DEPTH)


def tree(max_depth: int = 5, max_bins: int = TREE_BINS) -> TextTree:
    """Classification decision tree on the same features."""
    return TextTree(max_depth, max_bins)


@dataclass
class FittedModel:
    """A fitted classifier with everything needed to score and explain it.

    Fitted on texts without a single term, it predicts the most common training label;
    fitted on no labelled row (``pipeline`` None), it predicts null.
    """

    name: str
    pipeline: PipelineModel | None
    labels: list[int]
    terms: list[str]
    config: FeatureConfig
    vocabulary: DataFrame | None = None
    fit_seconds: float = 0.0
    extra: dict = field(default_factory=dict)

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    def save(self, path: str) -> None:
        """Save the pipeline and the label list under ``path`` (overwriting)."""
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"name": self.name, "labels": self.labels, "config": self.config.__dict__}
        (spark.createDataFrame([(json.dumps(meta),)], "meta string")
         .repartition(1).write.mode("overwrite").text(f"{path}/meta"))

    @staticmethod
    def load(spark, path: str) -> "FittedModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        pipeline = PipelineModel.load(f"{path}/pipeline") if meta["labels"] else None
        terms = [t for t in pipeline.stages[0].vocabulary if t != NO_TERM] if pipeline else []
        return FittedModel(meta["name"], pipeline, [int(x) for x in meta["labels"]], terms,
                           FeatureConfig(**meta["config"]))


def label_list(df: DataFrame, label_col: str = "label") -> list[int]:
    """Sorted distinct labels on the driver (checked against MAX_CLASSES)."""
    rows = (df.select(label_col).where(F.col(label_col).isNotNull()).distinct()
            .orderBy(label_col).limit(MAX_CLASSES + 1).collect())
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels")
    return [r[0] for r in rows]


def index_labels(df: DataFrame, labels: list[int], label_col: str = "label") -> DataFrame:
    """Add ``label_idx``: the label's position in the sorted label list."""
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<int>")
    return df.withColumn("label_idx", (F.array_position(arr, F.col(label_col)) - 1).cast("double"))


def bounded_rows(train: DataFrame, counts: dict[int, int], rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every label that has more (``counts``), chosen by a hash of their tokens."""
    shares = {label: rows_per_label / n for label, n in counts.items() if n > rows_per_label}
    if not shares:
        return train
    share = F.create_map(*[F.lit(x) for item in shares.items() for x in item])[F.col("label")]
    return train.where(F.pmod(F.xxhash64("tokens"), F.lit(SHARE_BUCKETS)) < F.coalesce(share, F.lit(1.0)) * SHARE_BUCKETS)


def fit_classifier(train: DataFrame, config: FeatureConfig, estimator, name: str,
                   vocabulary: DataFrame | None = None,
                   terms: list[str] | None = None, rows_per_label: int = ROWS_PER_LABEL) -> FittedModel:
    """Fit vocabulary (unless given) and classifier on labelled training rows.

    ``train`` holds (tokens, label), one row per training row, repeats
    included. It is read several times, so persist what is costly to compute.
    """
    start = time.time()
    train = train.where(F.col("label").isNotNull()).select("tokens", "label")
    found = train.groupBy("label").count().orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(found) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels")
    counts = {r["label"]: r["count"] for r in found}
    if not counts:
        return FittedModel(name, None, [], [], config)
    if terms is None:
        if vocabulary is None:
            vocabulary = fit_vocabulary(train, config.max_terms)
        terms = vocabulary_terms(vocabulary)
    stages = [count_vectorizer(terms or [NO_TERM], "tokens", "counts" if config.normalize else "features")]
    if config.normalize:
        stages.append(Normalizer(p=2.0, inputCol="counts", outputCol="features"))
    stages.append(estimator)
    n_rows = sum(min(n, rows_per_label) for n in counts.values())
    rows = fit_partitioned(bounded_rows(train, counts, rows_per_label), n_rows, len(terms))
    pipeline = Pipeline(stages=stages).fit(index_labels(rows, list(counts)))
    return FittedModel(name, pipeline, list(counts), terms, config, vocabulary, fit_seconds=time.time() - start)


def predict(model: FittedModel, df: DataFrame, keep: tuple[str, ...] | None = None, confidence: bool = False) -> DataFrame:
    """Score rows holding ``tokens``; ``prediction`` is a real label, never a class index.

    With ``confidence``, also the model's probability for that label (0 without a model).
    """
    cols = list(keep) if keep is not None else [c for c in df.columns if c != "tokens"]
    if model.pipeline is None:
        return df.select(*cols, F.lit(None).cast("int").alias("prediction"), *[F.lit(0.0).alias("confidence")] * confidence)
    arr = F.array(*[F.lit(x) for x in model.labels])
    scored = model.pipeline.transform(df)
    pred = F.element_at(arr, scored["prediction"].cast("int") + 1).alias("prediction")
    sure = [F.array_max(vector_to_array("probability")).alias("confidence")] if confidence else []
    return scored.select(*cols, pred, *sure)


def accuracy(predictions: DataFrame, by: str = "split") -> DataFrame:
    """(split, n_rows, n_correct, accuracy) for both splits, from labelled scored rows."""
    lab = predictions.where(F.col("label").isNotNull())
    per = lab.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("bigint")).alias("n_correct"))
    if by != "split":
        per = per.withColumnRenamed(by, "split")
    return every_split(predictions.sparkSession, per)


def coefficient_table(model: FittedModel) -> DataFrame:
    """(label, term_idx, term, coefficient) for every class and vocabulary term; no rows without terms."""
    if not model.terms:
        return weight_table(np.empty((0, 0)), [], [])
    fitted = model.classifier
    matrix = fitted.weights if isinstance(fitted, TextRegressionModel) else np.ascontiguousarray(fitted.coefficientMatrix.toArray().T)
    return weight_table(matrix, model.terms, model.labels)


def weight_table(matrix: np.ndarray, names: list[str], labels: list[int]) -> DataFrame:
    """(label, term_idx, term, coefficient) of a matrix with a row per term and a column per label.

    Tasks look up each term's weights in the matrix, which they share; the long table never exists on the driver.
    """
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if not names:
        return spark.createDataFrame([], "label int, term_idx int, term string, coefficient double")
    shared = spark.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<double>")
    def weights(terms: pa.Array) -> pa.Array:
        found = shared.value[terms.to_numpy(zero_copy_only=False)].astype(float)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    terms = spark.createDataFrame(pd.DataFrame({"term_idx": pd.Series(range(len(names)), dtype="int32"), "term": names}),
                                  "term_idx int, term string")
    return (terms.select("term_idx", "term", F.posexplode(weights("term_idx")).alias("i", "coefficient"))
            .select(F.get(F.array(*[F.lit(x) for x in labels]), F.col("i")).alias("label"), "term_idx", "term", "coefficient"))
