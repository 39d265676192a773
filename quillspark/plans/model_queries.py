"""The classification jobs: fit, score, evaluate, explain and log.

Every job reads labelled passages, splits them by a hash of the passage id
(80/20, seed 100), fits its vocabulary and model on training rows only,
scores both splits in one pass and reports (split, n_rows, n_correct,
accuracy). A run log is written as one text file when an output folder is
configured (``spark.quillspark.outputDir``); otherwise the job is a dry run.

Results that are a handful of numbers (accuracy per split, timings) are
computed once and returned as small DataFrames, so that collecting a result
does not train the model again.
"""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import corpus, explain, features, models, ridge, stats, trees
from quillspark.functions.text import SPLIT_BUCKETS, TEST_FROM_BUCKET, hash_bucket, label_from_author, split_of
from quillspark.operators.features import FeatureConfig
from quillspark.operators.text_regression import TextRegression
from quillspark.sources import reports
from quillspark.sources.tables import read_components, read_passages, table_path

ACCURACY_SCHEMA = "split string, n_rows bigint, n_correct bigint, accuracy double"
SWEEP_SCHEMA = ("ngram int, k int, split string, n_rows bigint, n_correct bigint, "
                "accuracy double, seconds double")

MAIN_CONFIG = FeatureConfig(tokenizer="content", n=1, normalize=True)
COUNT_CONFIG = FeatureConfig(tokenizer="content", n=1, normalize=False)

# The classifier names used in run logs.
MODEL_NAMES = {
    "lr_counts": "logistic regression on counts",
    "lr_unit": "logistic regression on unit-length counts",
    "tree": "decision tree",
}

# Component-table configurations (n-gram order, number of components).
COMPONENT_CONFIGS = ((1, 2), (1, 10), (1, 20), (2, 2), (2, 10), (3, 2))
PCA_SWEEP_CONFIGS = ((1, 2), (1, 10), (1, 20), (1, 200), (2, 2), (2, 10), (3, 2))
PCA_TERMS = 1_000
PCA_OUTPUT_COMPONENTS = 10

# Penalty strength of the explanation model (inverse regularisation, as C).
RIDGE_C = 1.0
SAMPLE_FRACTION = 0.0001

FOLDS = 5


# The latest fit of each job, with what it was fitted on: session, output folder
# and the state of the input table. Queries that explain
# a fit share it; the jobs themselves always train.
_FITTED: dict[str, tuple[tuple, object]] = {}


def _input_signature(spark: SparkSession, path: str) -> tuple:
    """What tells a changed table from an unchanged one: its files' number and size, and when the folder changed."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    content = fs.getContentSummary(hpath)
    return path, content.getFileCount(), content.getLength(), fs.getFileStatus(hpath).getModificationTime()


def _reuse_fit(spark: SparkSession, job: str, data_dir: str, table: str, fit, fresh: bool = False):
    key = (spark.sparkContext.applicationId, reports.output_dir(spark),
           _input_signature(spark, table_path(data_dir, table)))
    if fresh or job not in _FITTED or _FITTED[job][0] != key:
        _FITTED[job] = (key, fit())
    return _FITTED[job][1]


def labelled_rows(spark: SparkSession, data_dir: str, fraction: float | None = None) -> DataFrame:
    """(passage_id, text, label, split) for every labelled delivered row, repeats included."""
    passages = read_passages(spark, data_dir, ("passage_id", "author", "text"))
    if fraction is not None:
        passages = corpus.sample_rows(passages, fraction)
    return corpus.with_split(corpus.labelled(corpus.prepare_corpus(corpus.spread(passages))))


def tokenized(rows: DataFrame, config: FeatureConfig) -> DataFrame:
    return rows.select("passage_id", "label", "split",
                       features.token_column(F.col("text"), config).alias("tokens"))


def _log_path(spark: SparkSession, job: str) -> str | None:
    out = reports.output_dir(spark)
    return f"{out.rstrip('/')}/{job}" if out else None


def _evaluate(model: models.FittedModel, rows: DataFrame) -> list:
    preds = models.predict(model, rows, keep=("passage_id", "label", "split"))
    return models.accuracy(preds).collect()


def classification_run(spark: SparkSession, rows: DataFrame, config: FeatureConfig, estimator,
                       name: str, job: str, extra_lines: list[str] | None = None,
                       write: bool = True) -> tuple[models.FittedModel, DataFrame]:
    """Fit on training rows, score both splits, log, and return (model, accuracy table)."""
    start = time.time()
    toks = tokenized(rows, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.fit_classifier(toks.where(F.col("split") == "train"), config, estimator, name)
        acc = _evaluate(model, toks)
    finally:
        toks.unpersist()
    elapsed = time.time() - start
    result = spark.createDataFrame([(r["split"], r["n_rows"], r["n_correct"], r["accuracy"]) for r in acc],
                                   ACCURACY_SCHEMA)
    if write:
        lines = list(extra_lines or []) + reports.accuracy_lines(MODEL_NAMES.get(name, name), acc)
        lines.append(f"Elapsed: {elapsed:.3f} s")
        reports.write_report(spark, lines, _log_path(spark, f"{job}/logs"))
    return model, result


# -- the main job and its variants ----------------------------------------

def fit_main_model(spark: SparkSession, data_dir: str, fresh: bool = False) -> tuple[models.FittedModel, DataFrame]:
    """The main job's model: unregularised multinomial LR on unit-length counts."""
    return _reuse_fit(spark, "normalized_lr_run", data_dir, "passages", lambda: classification_run(
        spark, labelled_rows(spark, data_dir), MAIN_CONFIG, TextRegression(), "lr_unit", "normalized_lr_run"),
        fresh)


def normalized_lr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: LR on unit-length word counts; accuracy per split."""
    return fit_main_model(spark, data_dir, fresh=True)[1]


def count_lr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """LR on raw word counts; accuracy per split."""
    return classification_run(spark, labelled_rows(spark, data_dir), COUNT_CONFIG, TextRegression(),
                              "lr_counts", "count_lr_run")[1]


def normalized_tree_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 decision tree on unit-length word counts, logged under the tree's own name."""
    return classification_run(spark, labelled_rows(spark, data_dir), MAIN_CONFIG, models.tree(max_depth=5),
                              "tree", "normalized_tree_run")[1]


def sampled_normalized_lr_run(spark: SparkSession, data_dir: str,
                              fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """The main job on a keyed sample of passages (a quick smoke run)."""
    rows = labelled_rows(spark, data_dir, fraction)
    return classification_run(spark, rows, MAIN_CONFIG, TextRegression(), "lr_unit",
                              "sampled_normalized_lr_run",
                              extra_lines=[f"Sampled run: fraction {fraction}"])[1]


def ngram_lr_run(spark: SparkSession, data_dir: str, orders: tuple[int, ...] = (2, 3)) -> DataFrame:
    """LR on word-pair or word-triple counts, one vocabulary per order; accuracy per order and split."""
    rows = labelled_rows(spark, data_dir)
    parts = []
    for n in orders:
        _, acc = classification_run(spark, rows, replace(COUNT_CONFIG, n=n), TextRegression(),
                                    f"lr_counts_{n}gram", f"ngram_lr_run/{n}gram")
        parts.append(acc.select(F.lit(n).alias("n"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validated_lr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main model's accuracy on each of five held-out fifths, fitted afresh on the other four."""
    start = time.time()
    toks = tokenized(labelled_rows(spark, data_dir), MAIN_CONFIG)
    fold = F.floor(hash_bucket(F.col("passage_id")) * FOLDS / SPLIT_BUCKETS).cast("int")
    toks = toks.withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["count"] for r in toks.groupBy("fold").count().collect()}
        out = []
        for i in range(FOLDS):
            model = models.fit_classifier(toks.where(F.col("fold") != i), MAIN_CONFIG, TextRegression(), "lr_unit")
            held_out, n_rows = toks.where(F.col("fold") == i), sizes.get(i, 0)
            n_correct = models.predict(model, held_out).where("label = prediction").count()
            out.append((i, sum(sizes.values()) - n_rows, n_rows, n_correct, n_correct / n_rows if n_rows else None))
    finally:
        toks.unpersist()
    known = [r[-1] for r in out if r[-1] is not None]
    lines = [f"Fold {r[0]} accuracy {_fmt(r[-1], 5)}" for r in out]
    lines += [f"Mean accuracy {_fmt(sum(known) / len(known) if known else None, 5)}", f"Elapsed: {time.time() - start:.3f} s"]
    reports.write_report(spark, lines, _log_path(spark, "cross_validated_lr_run/logs"))
    return spark.createDataFrame(out, "fold int, n_train_rows bigint, n_rows bigint, n_correct bigint, accuracy double")


def _most_common(rows: DataFrame, value: str, count: str) -> DataFrame:
    """(book_id, value, count): each book's most common ``value``, ties to the smallest; nulls don't count."""
    best = F.max(F.struct("n", (-F.col(value)).alias("least"))).alias("best")
    return (rows.where(F.col(value).isNotNull()).groupBy("book_id", value).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("book_id").agg(best)
            .select("book_id", (-F.col("best.least")).alias(value), F.col("best.n").alias(count)))


def book_attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the author of whole unseen books: the label predicted for most of a held-out book's passages.

    Every book is wholly a training book or held out, by a hash of its id.
    """
    start = time.time()
    passages = read_passages(spark, data_dir, ("passage_id", "book_id", "author", "text")).where("book_id is not null")
    rows = corpus.spread(passages).select(
        "passage_id", "book_id", label_from_author(F.col("author")).alias("label"),
        features.token_column(F.col("text"), MAIN_CONFIG).alias("tokens")).persist(StorageLevel.MEMORY_AND_DISK)
    unseen = hash_bucket(F.col("book_id")) >= TEST_FROM_BUCKET
    try:
        model = models.fit_classifier(rows.where(~unseen), MAIN_CONFIG, TextRegression(), "lr_unit")
        voted = reports.saved(models.predict(model, rows.where(unseen).dropDuplicates(["passage_id"]), keep=("book_id", "label")))
    finally:
        rows.unpersist()
    result = (voted.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_passages"))
              .join(_most_common(voted, "label", "n_label"), "book_id", "left")
              .join(_most_common(voted, "prediction", "n_votes"), "book_id", "left")
              .select("book_id", "n_passages", "label", "prediction", "n_votes"))
    right = result.where("label is not null").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    reports.write_report(spark, [f"Books attributed right {_fmt(right, 5)}", f"Elapsed: {time.time() - start:.3f} s"],
                         _log_path(spark, "book_attribution_run/logs"))
    return result


# -- trees and their explanation -------------------------------------------

def fit_explained_tree(spark: SparkSession, data_dir: str, max_depth: int = 30, fresh: bool = False):
    """Depth-30 tree on raw counts with its node table; returns (model, accuracy, nodes)."""
    def fit():
        model, acc = classification_run(spark, labelled_rows(spark, data_dir), COUNT_CONFIG,
                                        models.tree(max_depth=max_depth), "tree", "tree_explain_run")
        return model, acc, trees.tree_nodes(spark, model, reports.shared_dir(spark))
    return _reuse_fit(spark, f"tree_explain_run/{max_depth}", data_dir, "passages", fit, fresh)


def tree_explain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-30 tree: accuracy per split; the node table and split usage are written once."""
    model, acc, nodes = fit_explained_tree(spark, data_dir, fresh=True)
    out = _log_path(spark, "tree_explain_run")
    if out is not None:
        nodes.repartition(1).sortWithinPartitions("node_id").write.mode("overwrite").option("header", True).csv(f"{out}/tree")
        reports.write_named_csv(trees.split_usage(nodes), f"{out}/split_usage", "split_usage.csv",
                                [F.desc("n_splits"), F.asc("term")])
    return acc


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_explained_tree(spark, data_dir)[2]


def tree_split_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.split_usage(fit_explained_tree(spark, data_dir)[2])


def tree_node_usage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many splits of the depth-30 tree use each term at each depth."""
    return trees.split_usage_by_depth(fit_explained_tree(spark, data_dir)[2])


# -- comparison -------------------------------------------------------------

def model_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """LR on counts, LR on unit-length counts and a depth-30 tree on one split and vocabulary."""
    start = time.time()
    toks = tokenized(labelled_rows(spark, data_dir), COUNT_CONFIG).persist(StorageLevel.MEMORY_AND_DISK)
    terms = features.vocabulary_terms(features.fit_vocabulary(toks.where(F.col("split") == "train"), COUNT_CONFIG.max_terms))
    vectors = (features.count_vectorizer(terms or [models.NO_TERM]).transform(toks).select("label", "split", "counts")
               .persist(StorageLevel.MEMORY_AND_DISK))
    vectors.count()
    toks.unpersist()
    counts = vectors.withColumnRenamed("counts", "features")
    runs = [("lr_counts", counts, TextRegression()),
            ("lr_unit", Normalizer(p=2.0, inputCol="counts", outputCol="features").transform(vectors), TextRegression()),
            ("tree", counts, models.tree(max_depth=30))]
    out_rows, lines = [], []
    for name, data, estimator in runs:
        t0 = time.time()
        acc = _fit_score_vectors(data, estimator)
        secs = time.time() - t0
        out_rows += [(name, r["split"], r["n_rows"], r["n_correct"], r["accuracy"], secs) for r in acc]
        lines += reports.accuracy_lines(MODEL_NAMES[name], acc) + [f"{MODEL_NAMES[name]} took {secs:.3f} seconds"]
    vectors.unpersist()
    lines.append(f"Elapsed: {time.time() - start:.3f} s")
    reports.write_report(spark, lines, _log_path(spark, "model_comparison_run/logs"))
    return spark.createDataFrame(out_rows, "model string, split string, n_rows bigint, n_correct bigint, "
                                           "accuracy double, seconds double")


# -- the main model, explained -------------------------------------------

def lr_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient of the main job's LR with its label and term."""
    model, _ = fit_main_model(spark, data_dir)
    return models.coefficient_table(model)


def lr_extreme_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per author, the k terms with the largest and the k with the smallest coefficients of the main model."""
    return explain.extreme_terms(lr_coefficient_table(spark, data_dir), k)


def lr_contrast_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per author, the k terms whose main-model coefficient is most above and most below the mean over all authors."""
    return explain.contrast_terms(lr_coefficient_table(spark, data_dir), k, decimals=None)


def _main_predictions(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    model, _ = fit_main_model(spark, data_dir)
    return models.predict(model, tokenized(rows, MAIN_CONFIG), keep=("passage_id", "label", "split"))


def passage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted author of every distinct labelled passage under the main model."""
    passages = corpus.distinct_passages(read_passages(spark, data_dir, ("passage_id", "author", "text")))
    rows = corpus.with_split(corpus.labelled(corpus.prepare_corpus(passages)))
    return _main_predictions(spark, data_dir, rows).select("passage_id", "split", "label", "prediction")


def label_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true versus predicted label per split, every labelled row counting."""
    preds = _main_predictions(spark, data_dir, labelled_rows(spark, data_dir))
    return preds.groupBy("split", "label", "prediction").agg(F.count(F.lit(1)).alias("n_rows"))


# -- the penalised explanation model ---------------------------------------

def fit_ridge(spark: SparkSession, rows: DataFrame, c: float = RIDGE_C,
              max_iter: int = 500, tol: float = 1e-10) -> models.FittedModel:
    """L2-penalised multinomial LR on word counts of all labelled rows (no split).

    Spark's objective is mean loss + regParam/2 * |w|^2, so regParam = 1/(C n)
    minimises C * sum(loss) + |w|^2 / 2 with unpenalised intercepts. Terms are
    the most frequent ones, up to the vocabulary cap.
    """
    config = FeatureConfig(tokenizer="word", n=1)
    toks = rows.select("label", features.token_column(F.col("text"), config).alias("tokens"))
    n_rows = toks.count()
    estimator = models.logistic(max_iter=max_iter, reg_param=1.0 / (c * max(n_rows, 1)), tol=tol,
                                standardization=False)
    return models.fit_classifier(toks, config, estimator, "ridge")


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient of the penalised model: all labelled rows, every distinct word a term."""
    return _reuse_fit(spark, "ridge_coefficients", data_dir, "passages",
                      lambda: reports.saved(ridge.ridge_coefficients(labelled_rows(spark, data_dir), RIDGE_C)))


def ridge_extreme_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per author, the k terms with the largest and the k with the smallest coefficients of the penalised model."""
    return explain.extreme_terms(ridge_coefficients(spark, data_dir), k)


def ridge_contrast_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per author, the k terms whose penalised coefficient is most above and most below the mean over all authors."""
    return explain.contrast_terms(ridge_coefficients(spark, data_dir), k, decimals=None)


def ridge_heatmap_grid(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """One row per author with the penalised coefficients of the k most frequent words, in order of their ranks.

    The grid is also written as one CSV file with a column per word.
    """
    passages = corpus.prepare_corpus(corpus.spread(read_passages(spark, data_dir, ("passage_id", "author", "text"))))
    top = reports.saved(stats.top_terms(stats.term_frequencies(stats.with_word_tokens(passages)), k))
    grid = explain.coefficient_grid(ridge_coefficients(spark, data_dir), top, stats.distinct_labels(passages))
    out = _log_path(spark, "ridge_heatmap_grid")
    if out is not None:
        reports.write_named_csv(explain.coefficient_matrix(grid, top), out, "heatmap.csv", [F.asc("label")])
    return grid


# -- components -------------------------------------------------------------

def _component_lr(spark: SparkSession, df: DataFrame, k: int) -> list:
    """LR on the first k component columns of (passage_id, author, pc1..); accuracy rows.

    Rows with a null among the k columns are left out.
    """
    data = features.assemble_components(df.withColumn("split", split_of(F.col("passage_id"))), k)
    return _fit_score_vectors(data.withColumnRenamed("author", "label"))


def _fit_score_vectors(data: DataFrame, estimator=None) -> list:
    """Fit LR, or ``estimator``, on train rows of (features, label, split); accuracy rows for both splits."""
    train = data.where(F.col("split") == "train")
    labels = models.label_list(train)
    if not labels:
        per = data.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.lit(0).cast("bigint").alias("n_correct"))
        return stats.every_split(data.sparkSession, per).collect()
    train = models.index_labels(train, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = (estimator or models.logistic()).fit(models.fit_partitioned(train, train.count(), train.first()["features"].size))
    finally:
        train.unpersist()
    arr = F.array(*[F.lit(x) for x in labels])
    scored = fitted.transform(data).withColumn("prediction", F.element_at(arr, F.col("prediction").cast("int") + 1))
    return models.accuracy(scored).collect()


def component_set(spark: SparkSession, data_dir: str, n: int = 1, k: int = 10) -> DataFrame:
    """One precomputed component set: rows of n-gram order n with pc1..pck and the author."""
    comps = read_components(spark, data_dir)
    return comps.where(F.col("ngram") == n).select("passage_id", "author", *[f"pc{i}" for i in range(1, k + 1)])


def component_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled (pc1, pc2) points per n-gram panel and per label-range panel of unigram rows."""
    comps = (read_components(spark, data_dir).select("passage_id", "ngram", "author", "pc1", "pc2")
             .where(F.col("pc1").isNotNull() & F.col("pc2").isNotNull()))
    by_order = comps.select(F.concat(F.lit("ngram_"), F.col("ngram").cast("string")).alias("panel"),
                            "passage_id", "author", "pc1", "pc2")
    ranges = corpus.label_panels(comps.where(F.col("ngram") == 1), label_col="author")
    return by_order.unionByName(ranges.select("panel", "passage_id", "author", "pc1", "pc2"))


def component_lr_sweep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """LR on precomputed components for each (n-gram order, k); accuracy and seconds per split."""
    comps = read_components(spark, data_dir)
    out, lines = [], []
    for n, k in COMPONENT_CONFIGS:
        t0 = time.time()
        acc = _component_lr(spark, comps.where(F.col("ngram") == n), k)
        secs = time.time() - t0
        out += [(n, k, r["split"], r["n_rows"], r["n_correct"], r["accuracy"], secs) for r in acc]
        by = {r["split"]: r["accuracy"] for r in acc}
        lines += [f"-- {n}-gram components, k = {k}",
                  f"Test accuracy {_fmt(by.get('test'), 4)}",
                  f"Train accuracy {_fmt(by.get('train'), 4)}",
                  f"Elapsed {secs:.3f} seconds"]
    reports.write_report(spark, lines, _log_path(spark, "component_lr_sweep_run/logs"))
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def _fmt(x, d):
    return "n/a" if x is None else f"{x:.{d}f}"


# -- principal components from passages -------------------------------------

def project_components(spark: SparkSession, fit_rows: DataFrame, score_rows: DataFrame, n: int, k: int,
                       n_terms: int = PCA_TERMS) -> DataFrame:
    """Project ``score_rows`` on the leading k principal components of training counts.

    Counts over the first ``n_terms`` terms of the n-gram vocabulary are centred by
    their mean and projected on the leading eigenvectors of their covariance, all taken from the
    training rows of ``fit_rows``. One pass over the sparse counts gives both: with a
    constant as one more column, the inner products of columns hold the number of
    rows and the sums too. Only that small matrix meets the driver. Each
    component is signed so that its largest loading is positive. Returns (passage_id,
    label, split, pcs) with ``pcs`` an array of k doubles, 0 past the vocabulary size.
    """
    config = FeatureConfig(tokenizer="content", n=n, max_terms=n_terms)
    train = tokenized(fit_rows, config).where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    terms = features.vocabulary_terms(features.fit_vocabulary(train, n_terms))
    if not terms:
        train.unpersist()
        return score_rows.select("passage_id", "label", "split", F.array_repeat(F.lit(0.0), k).alias("pcs"))
    with_constant = train.select(F.array_append("tokens", F.lit(models.NO_TERM)).alias("tokens"))
    counts = features.count_vectorizer([*terms, models.NO_TERM]).transform(with_constant)
    loadings, centre = features.leading_components(features.gram_matrix(counts, "counts", len(terms) + 1), k)
    train.unpersist()

    @F.pandas_udf("array<double>")
    def project(counts: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(counts.tolist()) @ loadings - centre) if len(counts) else [], dtype=object)

    scored = features.count_vectorizer(terms).transform(tokenized(score_rows, config))
    return scored.select("passage_id", "label", "split", project(vector_to_array("counts")).alias("pcs"))


def principal_components(spark: SparkSession, data_dir: str, k: int = PCA_OUTPUT_COMPONENTS) -> DataFrame:
    """pc1..pc10 of every distinct labelled passage, components shaped by training rows."""
    distinct = corpus.with_split(corpus.labelled(corpus.prepare_corpus(
        corpus.distinct_passages(read_passages(spark, data_dir, ("passage_id", "author", "text"))))))
    projected = project_components(spark, labelled_rows(spark, data_dir), distinct, 1, k)
    return projected.select("passage_id", "split", *[F.col("pcs")[j].alias(f"pc{j + 1}") for j in range(k)])


def pca_sweep_from_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of 1-, 2- and 3-gram training counts, then LR on the first k, per configuration."""
    rows = labelled_rows(spark, data_dir)
    out, lines = [], []
    for n in sorted({n for n, _ in PCA_SWEEP_CONFIGS}):
        t_fit = time.time()
        k_max = max(k for m, k in PCA_SWEEP_CONFIGS if m == n)
        # Every configuration of this order slices the same projection: keep it.
        projected = project_components(spark, rows, rows, n, k_max).persist(StorageLevel.MEMORY_AND_DISK)
        projected.count()
        fit_secs = time.time() - t_fit
        for m, k in PCA_SWEEP_CONFIGS:
            if m != n:
                continue
            t0 = time.time()
            data = projected.select("label", "split", array_to_vector(F.slice("pcs", 1, k)).alias("features"))
            acc = _fit_score_vectors(data)
            secs = time.time() - t0 + fit_secs
            out += [(n, k, r["split"], r["n_rows"], r["n_correct"], r["accuracy"], secs) for r in acc]
            by = {r["split"]: r["accuracy"] for r in acc}
            lines += [f"-- {n}-gram components from passages, k = {k}",
                      f"Test accuracy {_fmt(by.get('test'), 4)}",
                      f"Train accuracy {_fmt(by.get('train'), 4)}",
                      f"Elapsed {secs:.3f} seconds"]
        projected.unpersist()
    reports.write_report(spark, lines, _log_path(spark, "pca_sweep_from_passages/logs"))
    return spark.createDataFrame(out, SWEEP_SCHEMA)
