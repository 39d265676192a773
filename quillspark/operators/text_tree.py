"""Decision trees on sparse vectors: only the terms that occur in a passage cost anything.

The cells are dealt out by term once, so that a task has all rows in which its terms occur. The tree then grows level by
level: every task counts, per open node, the labels of the rows in which a term's value is above a threshold, and names
its best split by Gini impurity. Rows that lack the term need no counting: they are the node's other rows. Counts never
leave their task. Spark's driver keeps two numbers per training row, its label and its node, and shares them with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.sources.reports import saved

# Non-zero cells of a block of terms. A term's cells stay together, so a block may hold up to one more per row.
CELLS_PER_BLOCK = 500_000
LEAST_BLOCKS = 16
# A split has to lower the impurity by more than rounding does.
LEAST_GAIN = 1e-9

DATA_SCHEMA = ("id int, prediction double, leftChild int, rightChild int, "
               "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>")


@dataclass
class Cells:
    """The non-zero cells of a batch of sparse vectors, ordered by row and term."""

    n_rows: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(vectors: pa.Array) -> Cells:
        fields = vectors.storage if isinstance(vectors, pa.ExtensionArray) else vectors
        terms, values = fields.field("indices"), fields.field("values")
        return Cells(len(vectors), np.repeat(np.arange(len(vectors)), np.diff(terms.offsets.to_numpy())),
                     terms.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy())


@dataclass
class Nodes:
    """A tree as arrays over its nodes; ``left`` is -1 at leaves, and a child's number exceeds its parent's."""

    term: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    label: np.ndarray

    def reached(self, cells: Cells) -> np.ndarray:
        """The leaf that every row ends in; a row goes left when its value of the node's term is at most the threshold."""
        node = np.zeros(cells.n_rows, np.int64)
        width = max(int(cells.term.max(initial=0)), int(self.term.max())) + 1
        places = cells.row * width + cells.term
        rows = np.flatnonzero(self.left[node] >= 0)
        while len(rows):
            at = node[rows]
            wanted = rows * width + self.term[at]
            found = np.minimum(np.searchsorted(places, wanted), max(len(places) - 1, 0))
            value = np.where(places[found] == wanted, cells.value[found], 0.0) if len(places) else np.zeros(len(rows))
            node[rows] = np.where(value <= self.threshold[at], self.left[at], self.right[at])
            rows = rows[self.left[node[rows]] >= 0]
        return node


def term_thresholds(term: np.ndarray, value: np.ndarray, ranges: int) -> np.ndarray:
    """Values that split a term's rows into up to ``ranges`` groups (terms x thresholds): 0, then quantiles of the others.

    ``term`` numbers the cells' terms from 0 without gaps.
    """
    # Rounded, even the most frequent term takes few different values.
    value = np.round(value, 3)
    order = np.lexsort((value, term))
    term, value = term[order], value[order]
    last = np.flatnonzero(np.append((np.diff(term) != 0) | (np.diff(value) != 0), True))
    term, value, sizes, groups = term[last], value[last], np.bincount(term), ranges - 1
    below = last + 1 - (np.cumsum(sizes) - sizes)[term]
    n = np.diff(last, prepend=-1)
    ends = (below * groups // sizes[term] > (below - n) * groups // sizes[term]) & (below < sizes[term])
    term, value = term[ends], value[ends]
    thresholds = np.full((len(sizes), groups), np.inf)
    thresholds[:, 0] = 0
    thresholds[term, 1 + np.arange(len(term)) - np.searchsorted(term, term)] = value
    return thresholds


@dataclass
class Open:
    """The training rows at the nodes that may still be split.

    A group is the rows of one node and label, ordered by node; ``group`` has each row's, or -1. Nodes are numbered from 0.
    """

    group: np.ndarray
    node: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(node: np.ndarray, label: np.ndarray, first: int, n_nodes: int) -> tuple[Open, np.ndarray, np.ndarray]:
        """The open rows, the tree's numbers of their nodes, and the most common label of every node from ``first`` on."""
        new, n_labels = np.flatnonzero(node >= first), int(label.max(initial=0)) + 1
        found, group, size = np.unique((node[new] - first) * n_labels + label[new], return_inverse=True, return_counts=True)
        at, labels = np.divmod(found, n_labels)
        order = np.lexsort((labels, -size, at))
        common = labels[order][np.searchsorted(at, np.arange(n_nodes - first))]
        mixed = np.bincount(at, minlength=n_nodes - first) > 1
        kept = mixed[at]
        groups = np.full(len(node), -1, np.int32)
        groups[new] = np.where(kept, np.cumsum(kept) - 1, -1)[group]
        return Open(groups, (np.cumsum(mixed) - 1)[at[kept]], size[kept]), first + np.flatnonzero(mixed), common


class TextTree(Estimator):
    """A classification tree on sparse ``features`` and class numbers ``label_idx``."""

    def __init__(self, max_depth: int, ranges: int):
        super().__init__()
        self.max_depth, self.ranges = max_depth, ranges

    def _fit(self, dataset: DataFrame) -> TextTreeModel:
        rows = saved(dataset.select("label_idx", "features", F.monotonically_increasing_id().alias("at")))

        def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = Cells.of(batch.column("features"))
                yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("label_idx"), pa.array(np.bincount(cells.row, minlength=cells.n_rows))],
                                                 names=["at", "label", "n"])

        found = rows.mapInArrow(sizes, "at bigint, label double, n bigint").toArrow().sort_by("at")
        n_blocks = max(LEAST_BLOCKS, -(-int(found["n"].to_numpy().sum()) // CELLS_PER_BLOCK))
        columns = _by_term(rows, found["at"].to_numpy(), n_blocks, self.ranges).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return TextTreeModel(self._grow(columns, found["label"].to_numpy().astype(np.int64)))
        finally:
            columns.unpersist()

    def _grow(self, columns: DataFrame, label: np.ndarray) -> Nodes:
        nodes = Nodes(*(np.array([x]) for x in (-1, 0.0, -1, -1, 0)))
        node, first = np.zeros(len(label), np.int64), 0
        for depth in range(self.max_depth + 1):
            # Every node from ``first`` on is new.
            rows, open_nodes, nodes.label[first:] = Open.of(node, label, first, len(nodes.left))
            if depth == self.max_depth or not len(open_nodes):
                break
            best = _best_splits(columns, rows).toArrow().sort_by("node")
            if not len(best):
                break
            split, term, threshold = (best[name].to_numpy() for name in ("node", "term", "threshold"))
            at, first = open_nodes[split], len(nodes.left)
            nodes.term[at], nodes.threshold[at] = term, threshold
            nodes.left[at] = first + 2 * np.arange(len(at))
            nodes.right[at] = nodes.left[at] + 1
            right = _rows_above(columns, rows, split, term, best["place"].to_numpy())
            inner = nodes.left[node] >= first
            inner[right] = False
            node[right] = nodes.right[node[right]]
            node[inner] = nodes.left[node[inner]]
            new = 2 * len(at)
            nodes = Nodes(*(np.append(x, np.full(new, fill, x.dtype)) for x, fill in
                            zip((nodes.term, nodes.threshold, nodes.left, nodes.right, nodes.label), (-1, 0, -1, -1, 0))))
        return nodes


def _by_term(rows: DataFrame, at: np.ndarray, n_blocks: int, ranges: int) -> DataFrame:
    """Blocks of terms with all their cells: each cell's term, row (its place in ``at``) and number of thresholds that it is above."""
    shared = rows.sparkSession.sparkContext.broadcast(at)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = Cells.of(batch.column("features"))
            row = np.searchsorted(shared.value, batch.column("at").to_numpy())[cells.row].astype(np.int32)
            # Terms are ranked by frequency: in turn, blocks get about equally many cells.
            order = np.argsort(cells.term % n_blocks, kind="stable")
            blocks, starts = np.unique(cells.term[order] % n_blocks, return_index=True)
            parts = [np.split(x[order], starts[1:]) if len(starts) else [] for x in (cells.term.astype(np.int32), row, cells.value)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *(pa.array([x.tobytes() for x in part], pa.binary()) for part in parts)],
                                             names=["block", "terms", "rows", "cells"])

    def pack(block: pa.Table) -> pa.Table:
        term, row, value = (np.frombuffer(b"".join(block[name].to_pylist()), kind)
                            for name, kind in (("terms", np.int32), ("rows", np.int32), ("cells", np.float64)))
        terms, own = np.unique(term, return_inverse=True)
        thresholds = term_thresholds(own, value, ranges)
        above = np.zeros(len(value), np.int8)
        for place in range(ranges - 1):
            above += value > thresholds[own, place]
        return pa.table({name: [x.tobytes()] for name, x in (
            ("terms", terms), ("thresholds", thresholds), ("own", own.astype(np.int32)), ("rows", row), ("above", above))})

    return (rows.mapInArrow(deal, "block bigint, terms binary, rows binary, cells binary").groupBy("block")
            .applyInArrow(pack, "terms binary, thresholds binary, own binary, rows binary, above binary"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(terms, thresholds, each cell's place in terms, row, thresholds below it) of every block."""
    for batch in batches:
        for block in zip(*batch.columns):
            terms, thresholds, own, rows, above = (np.frombuffer(x.as_buffer(), kind) for x, kind in
                                                   zip(block, (np.int32, np.float64, np.int32, np.int32, np.int8)))
            yield terms, thresholds.reshape(len(terms), -1), own, rows, above


def _best_splits(columns: DataFrame, rows: Open) -> DataFrame:
    """(node, term, place, threshold) of every open node's best split, if any lowers its Gini impurity.

    Ties go to the smallest term, then to the lowest threshold, whose number is ``place``.
    """
    shared = columns.sparkSession.sparkContext.broadcast(rows)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        both, squares = np.bincount(rows.node, rows.size), np.bincount(rows.node, rows.size.astype(float) ** 2)
        for terms, thresholds, own, row, above in _blocks(batches):
            group, width = rows.group[row], thresholds.shape[1]
            cell = np.flatnonzero((group >= 0) & (above > 0))
            times = above[cell].astype(np.int64)
            # A cell counts for every threshold below it.
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            cell = np.repeat(cell, times)
            found, n = np.unique((own[cell].astype(np.int64) * width + place) * len(rows.node) + group[cell], return_counts=True)
            if not len(found):
                continue
            key, group = np.divmod(found, len(rows.node))
            node, n = rows.node[group], n.astype(float)
            start = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(node) != 0)))
            right, right_squares, products = (np.add.reduceat(x, start) for x in (n, n * n, n * rows.size[group]))
            key, node = key[start], node[start]
            split = right < both[node]
            key, node, right, right_squares, products = (x[split] for x in (key, node, right, right_squares, products))
            purity = (right_squares / right + (squares[node] - 2 * products + right_squares) / (both[node] - right)) / both[node]
            better = np.flatnonzero(purity > squares[node] / both[node] / both[node] + LEAST_GAIN)
            order = better[np.lexsort((key[better], -purity[better], node[better]))]
            order = order[np.diff(node[order], prepend=-1) != 0]
            term, place = np.divmod(key[order], width)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[order], purity[order], terms[term].astype(np.int64), place, thresholds[term, place])],
                                             names=["node", "purity", "term", "place", "threshold"])

    found = columns.mapInArrow(best, "node bigint, purity double, term bigint, place bigint, threshold double")
    first = F.min(F.struct((-F.col("purity")).alias("impurity"), "term", "place", "threshold")).alias("best")
    return found.groupBy("node").agg(first).select("node", "best.term", "best.place", "best.threshold")


def _rows_above(columns: DataFrame, rows: Open, node: np.ndarray, term: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The rows right of the splits of the open nodes ``node``."""
    wanted = np.full((2, int(rows.node.max()) + 1), -1)
    wanted[:, node] = term, place
    shared = columns.sparkSession.sparkContext.broadcast((rows.group, *wanted[:, rows.node]))

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, term, place = shared.value
        for terms, _, own, row, above in _blocks(batches):
            cell = np.flatnonzero(np.isin(terms, term)[own])
            cell = cell[groups[row[cell]] >= 0]
            group = groups[row[cell]]
            cell = cell[(terms[own[cell]] == term[group]) & (above[cell] > place[group])]
            yield pa.RecordBatch.from_arrays([pa.array([row[cell].tobytes()], pa.binary())], names=["rows"])

    return np.frombuffer(b"".join(columns.mapInArrow(right, "rows binary").toArrow()["rows"].to_pylist()), np.int32)


class TextTreeModel(Model, MLWritable, MLReadable):
    """A fitted tree; saved with one row per node."""

    def __init__(self, nodes: Nodes):
        super().__init__()
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.nodes)

        @F.arrow_udf("double")
        def predicted(vectors: pa.Array) -> pa.Array:
            return pa.array(shared.value.label[shared.value.reached(Cells.of(vectors))].astype(float))

        return dataset.withColumn("prediction", predicted("features"))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TextTreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        x = self.model.nodes
        rows = [(i, float(label), left, right, (term, [threshold])) for i, (label, left, right, term, threshold) in
                enumerate(zip(*(a.tolist() for a in (x.label, x.left, x.right, x.term, x.threshold))))]
        self.sparkSession.createDataFrame(rows, DATA_SCHEMA).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> TextTreeModel:
        rows = self.sparkSession.read.parquet(f"{path}/data").orderBy("id").collect()
        model = TextTreeModel(Nodes(*(np.array(x) for x in zip(*(
            (r["split"][0], r["split"][1][0], r["leftChild"], r["rightChild"], int(r["prediction"])) for r in rows)))))
        model._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return model
