"""Queries over the CSV drops, and the end-to-end corpus analysis that starts from them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import corpus, explain, ridge, stats
from quillspark.operators.text_regression import TextRegression
from quillspark.plans import model_queries
from quillspark.sources import reports
from quillspark.sources.csv_corpus import parse_component_files, parse_corpus_files
from quillspark.sources.tables import read_corpus_files, read_passages, read_table


def corpus_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every dropped file, read as ISO-8859-1, with raw and integer labels."""
    files = corpus.spread(read_corpus_files(spark, data_dir).select("file_id", "content"))
    return parse_corpus_files(files, "ISO-8859-1").drop("encoding")


def corpus_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, each file decoded as UTF-8 when its bytes are valid UTF-8, else ISO-8859-1."""
    files = corpus.spread(read_corpus_files(spark, data_dir).select("file_id", "content"))
    return parse_corpus_files(files)


def component_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the precomputed component files, as a labelled vector of any length."""
    return parse_component_files(read_table(spark, data_dir, "component_files"))


def csv_corpus_lr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main classification job on the dropped CSV files; accuracy per split.

    A record's side of the split follows from its file's path and its place in
    the file, so a file that is delivered again falls on the same side.
    """
    files = corpus.spread(read_corpus_files(spark, data_dir).select("file_id", "path", "content"))
    records = (parse_corpus_files(files, "ISO-8859-1")
               .select(F.concat_ws(":", "path", F.col("record").cast("string")).alias("passage_id"), "text", "label"))
    return model_queries.classification_run(spark, corpus.with_split(corpus.labelled(records)), model_queries.MAIN_CONFIG,
                                            TextRegression(), "lr_unit", "csv_corpus_lr_run")[1]


def corpus_explanation_run(spark: SparkSession, data_dir: str, k: int = 10, top: int = 100) -> DataFrame:
    """The exploratory corpus analysis end to end, as Spark jobs.

    Reads the dropped files with encoding fallback together with the loaded
    passages, profiles the combined corpus, fits the L2-penalised model on
    all labelled rows (no split) and derives the explanation tables: extreme
    and contrast terms per label, the frequent-term grid and spread, the most
    variable terms and the frequent/variable set difference. The tables are
    written under the output folder when one is configured; the returned
    table summarises the run as (section, metric, value).
    """
    start = time.time()
    files = corpus.spread(read_corpus_files(spark, data_dir).select("file_id", "content"))
    dropped = parse_corpus_files(files).select(
        F.xxhash64("file_id", "record").alias("passage_id"), "text", "label")
    loaded = corpus.prepare_corpus(corpus.spread(read_passages(spark, data_dir, ("passage_id", "author", "text"))))
    combined = loaded.unionByName(dropped)

    words = stats.with_word_tokens(combined)
    shape = stats.corpus_shape(words).first()
    balance = stats.label_balance(stats.label_counts(combined)).first()
    coefs = reports.saved(ridge.ridge_coefficients(combined, model_queries.RIDGE_C))
    frequent = stats.top_terms(stats.term_frequencies(words), top)
    tables = {
        "extreme_terms": explain.extreme_terms(coefs, k),
        "contrast_terms": explain.contrast_terms(coefs, k),
        "frequent_term_coefficients": explain.frequent_term_coefficients(coefs, frequent),
        "frequent_term_spread": explain.frequent_term_spread(coefs, frequent),
        "most_variable_terms": explain.most_variable_terms(coefs, top),
    }
    tables["frequent_vs_variable_terms"] = explain.term_set_difference(frequent, tables["most_variable_terms"])
    out = reports.output_dir(spark)
    rows = [("corpus", name, float(shape[name])) for name in ("n_rows", "n_labelled", "n_labels", "n_terms", "n_cells")]
    rows += [("balance", name, None if balance[name] is None else float(balance[name]))
             for name in ("n_labels", "mean_rows", "std_rows", "min_rows", "max_rows")]
    for name, table in tables.items():
        if out:
            table.write.mode("overwrite").parquet(f"{out.rstrip('/')}/corpus_explanation_run/{name}")
        rows.append(("explanation", name, float(table.count())))
    rows.append(("run", "seconds", time.time() - start))
    return spark.createDataFrame(rows, "section string, metric string, value double")
