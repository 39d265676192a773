"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf. A search walks the tree best bin first: a priority queue holds the parts
not yet entered, and the one whose centre has the largest inner product with
the query comes next. How many leaves a search visits is calibrated: for a
sample of queries the true neighbours are found by brute force, and the visits
are widened until enough of them lie in visited leaves. A search whose leaves
hold too few vectors goes on to further ones.

Leaves and queries meet by a shuffle on the leaf. Large leaves, as many equal
vectors make them, are cut into parts that are searched apart.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import block_count, by_block, groups, saved

# Vectors on which the tree is fitted, and queries with which it is calibrated, on average at most.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 100
BRANCHES = 8
LEAF_SAMPLE = 80
TARGET_RECALL = 0.97
# Vectors of a leaf that are searched together.
PART_ROWS = 4_096


class Tree(NamedTuple):
    """Node i has the centre ``centres[i]``, and children ``children[i]`` or the leaf number ``leaf[i]``."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @property
    def n_leaves(self) -> int:
        return max(self.leaf) + 1


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_SAMPLE, seed: int = 7) -> Tree:
    """Split the sample by k-means, and each part again, until parts have ``leaf_rows`` rows or are all equal."""
    random = np.random.default_rng(seed)
    centres, children, leaf, n_leaves = [sample.mean(axis=0)], [[]], [-1], 0
    todo = [(0, sample)]
    while todo:
        node, rows = todo.pop()
        start = np.unique(rows[random.choice(len(rows), min(len(rows), 4 * branches), replace=False)], axis=0)
        if len(rows) <= leaf_rows or len(start) < 2:
            leaf[node], n_leaves = n_leaves, n_leaves + 1
            continue
        own = start[random.choice(len(start), min(branches, len(start)), replace=False)]
        for _ in range(12):
            nearest = np.argmin((own ** 2).sum(axis=1) - 2 * rows @ own.T, axis=1)
            own = np.stack([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = np.argmin((own ** 2).sum(axis=1) - 2 * rows @ own.T, axis=1)
        parts = [rows[nearest == i] for i in range(len(own))]
        if max(map(len, parts)) == len(rows):
            leaf[node], n_leaves = n_leaves, n_leaves + 1
            continue
        for centre, part in zip(own, parts):
            if len(part):
                children[node].append(len(centres))
                todo.append((len(centres), part))
                centres.append(centre)
                children.append([])
                leaf.append(-1)
    return Tree(np.array(centres), children, leaf)


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector reaches by going to the nearest centre at every step."""
    out = np.zeros(len(vectors), dtype=np.int64)
    todo = [(0, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if tree.leaf[node] >= 0:
            out[rows] = tree.leaf[node]
        elif len(rows):
            own = tree.centres[tree.children[node]]
            nearest = np.argmin((own ** 2).sum(axis=1) - 2 * vectors[rows] @ own.T, axis=1)
            todo += [(child, rows[nearest == i]) for i, child in enumerate(tree.children[node])]
    return out


def visit_order(tree: Tree, query: np.ndarray, visits: int, sizes: np.ndarray | None = None, wanted: int = 0) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order, and more until they hold ``wanted`` vectors by ``sizes``."""
    products = tree.centres @ query
    queue, found, held = [(-products[0], 0)], [], 0
    while queue and (len(found) < visits or held < wanted):
        _, node = heapq.heappop(queue)
        if tree.leaf[node] >= 0:
            found.append(tree.leaf[node])
            held += sizes[tree.leaf[node]] if sizes is not None else 0
        for child in tree.children[node]:
            heapq.heappush(queue, (-products[child], child))
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows for each query, the query's own left out; ties go to the smaller id."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    out = []
    for i, row in enumerate(rough):
        n = min(k, int((row > -np.inf).sum()))
        if not n:
            continue
        # a matrix product may round equal vectors differently: take all near the k-th, then sum each alike
        least = np.partition(row, len(row) - n)[len(row) - n]
        near = np.flatnonzero(row >= least - 1e-9 * (1 + abs(least)))
        exact = (vectors[near] * queries[i]).sum(axis=1)
        top = np.lexsort((ids[near], -exact))[:n]
        out.append((np.full(n, query_ids[i]), ids[near[top]], exact[top]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, v) without vectors that are null or zero or hold null, infinite or NaN components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    v = F.col(vector).cast("array<double>")
    return (table.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))
            .where("vec_id is not null and v is not null").where(~F.exists("v", bad)).where(F.exists("v", lambda x: x != 0)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = TARGET_RECALL,
           sample_vectors: int = SAMPLE_VECTORS, sample_queries: int = SAMPLE_QUERIES) -> DataFrame:
    """The k vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables come from ``usable_vectors``; all vectors have one length. A
    query's own row is no candidate. Scores are exact, in double precision;
    ties go to the smaller vec_id. A query with fewer candidates than k gets
    them all.
    """
    n, n_queries = vectors.count(), queries.count()
    if not n or not n_queries:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    draw = lambda df, size, total, salt: df.where(F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1_000_000)) < 1e6 * size / total)
    sample = draw(vectors, sample_vectors, n, 1).orderBy("vec_id").toPandas()
    if not len(sample):
        sample = vectors.orderBy("vec_id").limit(sample_vectors).toPandas()
    tree = fit_tree(_matrix(sample["v"]))
    trial = draw(queries, sample_queries, n_queries, 2).orderBy("vec_id").toPandas()
    if not len(trial):
        trial = queries.orderBy("vec_id").limit(sample_queries).toPandas()
    trial_ids, trial_vectors = trial["vec_id"].to_numpy(), _matrix(trial["v"])

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=leaf_of(tree, _matrix(batch["v"])))

    def brute_force(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), PART_ROWS):
                rows = batch.iloc[lo:lo + PART_ROWS]
                leaf = dict(zip(rows["vec_id"].tolist(), rows["leaf"].tolist()))
                found = _best(trial_vectors, trial_ids, _matrix(rows["v"]), rows["vec_id"].to_numpy(), k)
                yield found.assign(leaf=[leaf[i] for i in found["vec_id"].tolist()])

    index = saved(vectors.mapInPandas(file, "vec_id long, v array<double>, leaf long"))
    truth = _ranked(index.mapInPandas(brute_force, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    orders = {q: {leaf: at for at, leaf in enumerate(visit_order(tree, v, tree.n_leaves))} for q, v in zip(trial_ids.tolist(), trial_vectors)}
    needed = np.sort([orders[q][leaf] + 1 for q, leaf in zip(truth["query_id"].tolist(), truth["leaf"].tolist())])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.n_leaves

    # One row per leaf of a tree whose size the settings bound.
    sizes = np.zeros(tree.n_leaves, dtype=np.int64)
    for r in index.groupBy("leaf").agg(F.count("*").alias("n")).collect():
        sizes[r["leaf"]] = r["n"]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # one more than k, as the query itself may be among them
                yield batch.assign(leaves=[visit_order(tree, v, visits, sizes, k + 1) for v in _matrix(batch["v"])])

    parts = index.sparkSession.createDataFrame([(i, -(-int(n) // PART_ROWS)) for i, n in enumerate(sizes) if n], "leaf long, n_parts int")
    asked = (queries.mapInPandas(visit, "vec_id long, v array<double>, leaves array<long>")
             .select("vec_id", "v", F.explode("leaves").alias("leaf")).join(F.broadcast(parts), "leaf")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))))
    held = index.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("n_parts")).cast("int"))
    columns = [F.concat_ws("-", "leaf", "part").alias("cell"), "vec_id", "v"]
    cells = (held.select(*columns, F.lit(False).alias("asks")).unionByName(asked.select(*columns, F.lit(True).alias("asks"))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in groups(batches, "cell"):
            asks = rows["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            own, ids, who = _matrix(rows["v"][~asks]), rows["vec_id"].to_numpy(), np.flatnonzero(asks)
            for lo in range(0, len(who), 1024):
                some = who[lo:lo + 1024]
                yield _best(_matrix(rows["v"].iloc[some]), ids[some], own, ids[~asks], k)

    n_blocks = block_count(n, 4 * PART_ROWS)
    found = by_block(cells, n_blocks, "cell", "asks", "vec_id").mapInPandas(compare, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
