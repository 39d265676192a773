"""Multinomial logistic regression for many labels and many terms.

A model has labels x terms weights. A solver that merges whole gradients moves that many numbers per
task and step, and keeps some twenty copies of them in one place. Here every task descends through its
own rows, one at a time, which only touches the weights of a row's terms. After a few passes the tasks'
changes are averaged, term by term over the tasks that hold the term, and the next round starts from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A task takes more rows than this only when there are TASKS of them, and never more than MAX_ROWS.
ROWS_PER_TASK = 1_000
TASKS = 16
MAX_ROWS = 100_000

PASSES_PER_ROUND = 3
MAX_PASSES = 100
# The fit ends when a round lowers the mean log loss by less than this share of the loss without a model.
TOLERANCE = 1e-3

TERMS_PER_BLOCK = 4_096
CHANGES = "block int, terms binary, changes binary, loss double"


def sparse_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, values) of the non-zero cells of every vector in an Arrow column."""
    cells = vectors.storage if isinstance(vectors, pa.ExtensionArray) else vectors
    for vector in zip(*(cells.field(name) for name in ("indices", "values"))):
        positions, values = (x.values for x in vector)
        values = values.to_numpy().astype(np.float32)
        if positions is None:
            yield np.flatnonzero(values), values[values != 0]
        else:
            yield positions.to_numpy(), values


def descend(weights: np.ndarray, steps: np.ndarray, rows: list, passes: int) -> float:
    """Change ``weights`` (terms x labels, the last row being the intercepts) in place; returns the last pass's summed log loss.

    ``steps`` sums every term's squared slopes: the more a term has moved, the smaller its next step.
    """
    loss = 0.0
    for _ in range(passes):
        loss = 0.0
        for label, terms, values in rows:
            own = weights[terms]
            slope = values @ own
            slope = np.exp(slope - slope.max())
            slope /= slope.sum()
            loss -= np.log(max(slope[label], 1e-30))
            slope[label] -= 1
            steps[terms] += values * values * (slope @ slope)
            own -= np.outer(values / np.sqrt(steps[terms] + 1e-12), slope)
            weights[terms] = own
    return float(loss)


def _with_constant(terms: np.ndarray, values: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    return np.append(terms, n_terms), np.append(values, np.float32(1))


def _average(key: tuple, changes: pa.Table) -> pa.Table:
    """A block's changes: each term's mean over the tasks that hold the term."""
    held = [np.frombuffer(x.as_py(), np.int32) for x in changes["terms"]]
    terms, counts = np.unique(np.concatenate(held), return_counts=True)
    total = None
    for own, change in zip(held, changes["changes"]):
        change = np.frombuffer(change.as_py(), np.float32).reshape(len(own), -1)
        total = np.zeros((len(terms), change.shape[1]), np.float32) if total is None else total
        total[np.searchsorted(terms, own)] += change
    total /= counts[:, None].astype(np.float32)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "terms": [terms.tobytes()], "changes": [total.tobytes()],
                     "loss": [sum(changes["loss"].to_pylist())]})


class TextRegression(Estimator):
    """Unregularised multinomial logistic regression on sparse ``features`` and class numbers ``label_idx``."""

    def _fit(self, dataset: DataFrame) -> TextRegressionModel:
        spark = dataset.sparkSession
        n_rows, last = dataset.agg(F.count("*"), F.max("label_idx")).first()
        n_terms, n_labels = dataset.first()["features"].size, int(last) + 1
        n_tasks = max(min(-(-n_rows // ROWS_PER_TASK), TASKS), -(-n_rows // MAX_ROWS))
        rows = dataset.select("label_idx", "features").repartition(n_tasks).persist(StorageLevel.MEMORY_AND_DISK)
        weights = np.zeros((n_terms + 1, n_labels), np.float32)
        steps = np.zeros(n_terms + 1, np.float32)
        # Nothing has to be averaged over a single task, which can make all its passes at once.
        rounds, passes = (1, MAX_PASSES) if n_tasks == 1 else (-(-MAX_PASSES // PASSES_PER_ROUND), PASSES_PER_ROUND)
        enough = TOLERANCE * np.log(n_labels) * n_rows
        before = np.inf
        try:
            for _ in range(rounds):
                loss = self._round(spark, rows, weights, steps, passes, enough)
                if before - loss <= enough:
                    break
                before = loss
        finally:
            rows.unpersist()
        return TextRegressionModel(weights)

    @staticmethod
    def _round(spark: SparkSession, rows: DataFrame, weights: np.ndarray, steps: np.ndarray, passes: int, enough: float) -> float:
        """One round of all tasks, which changes ``weights`` and ``steps``; returns the summed log loss."""
        n_terms = len(steps) - 1
        shared = spark.sparkContext.broadcast((weights, steps))

        def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [(int(label), *_with_constant(*cells, n_terms)) for batch in batches
                   for label, cells in zip(batch.column("label_idx").to_pylist(), sparse_rows(batch.column("features")))]
            if not own:
                return
            # An order that follows from the rows alone, and mixes the labels.
            own.sort(key=lambda row: (zlib.crc32(row[1].tobytes() + row[2].tobytes()), row[0]))
            start, start_steps = shared.value
            moved, moved_steps = start.copy(), start_steps.copy()
            before = np.inf
            for _ in range(-(-passes // PASSES_PER_ROUND)):
                loss = descend(moved, moved_steps, own, PASSES_PER_ROUND)
                if before - loss <= enough:
                    break
                before = loss
            touched = np.flatnonzero(moved_steps != start_steps).astype(np.int32)
            touched = touched if len(touched) else np.array([n_terms], np.int32)
            for block in np.split(touched, np.flatnonzero(np.diff(touched // TERMS_PER_BLOCK)) + 1):
                change = np.column_stack([moved[block] - start[block], moved_steps[block] - start_steps[block]])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block[0] // TERMS_PER_BLOCK], pa.int32()), "terms": [block.tobytes()],
                                                  "changes": [change.tobytes()], "loss": [loss]})
                loss = 0.0

        merged = rows.mapInArrow(changes, CHANGES).groupBy("block").applyInArrow(_average, CHANGES)
        total = 0.0
        for row in merged.collect():
            terms = np.frombuffer(row["terms"], np.int32)
            change = np.frombuffer(row["changes"], np.float32).reshape(len(terms), -1)
            weights[terms] += change[:, :-1]
            steps[terms] += change[:, -1]
            total += row["loss"]
        shared.destroy()
        return total


class TextRegressionModel(Model, MLWritable, MLReadable):
    """Weights of every term (one row each, then the intercepts) for every label, shared with the tasks once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights
        self._shared = SparkSession.getActiveSession().sparkContext.broadcast(weights)

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        return DenseMatrix(self.weights.shape[1], len(self.weights) - 1, self.weights[:-1].ravel())

    @property
    def interceptVector(self) -> DenseVector:
        return DenseVector(self.weights[-1])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = self._shared

        def odds(vectors: pa.Array) -> Iterator[np.ndarray]:
            weights = shared.value
            return (values @ weights[terms] + weights[-1] for terms, values in sparse_rows(vectors))

        @F.arrow_udf("double")
        def best(vectors: pa.Array) -> pa.Array:
            return pa.array([float(x.argmax()) for x in odds(vectors)], pa.float64())

        @F.arrow_udf("array<double>")
        def probabilities(vectors: pa.Array) -> pa.Array:
            exps = [np.exp(x.astype(float) - x.max()) for x in odds(vectors)]
            return pa.array([x / x.sum() for x in exps], pa.list_(pa.float64()))

        return (dataset.withColumn("probability", array_to_vector(probabilities("features")))
                .withColumn("prediction", best("features")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TextRegressionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        weights = self.model.weights
        blocks = [(i, weights[i:i + TERMS_PER_BLOCK].tobytes(), weights.shape[1]) for i in range(0, len(weights), TERMS_PER_BLOCK)]
        self.sparkSession.createDataFrame(blocks, "first int, weights binary, n_labels int").write.parquet(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> TextRegressionModel:
        blocks = self.sparkSession.read.parquet(f"{path}/data").orderBy("first").collect()
        model = TextRegressionModel(np.concatenate([np.frombuffer(r["weights"], np.float32).reshape(-1, r["n_labels"]) for r in blocks]))
        model._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return model
