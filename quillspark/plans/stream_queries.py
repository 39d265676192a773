"""The streaming jobs run over a table folder until drained.

Each function streams the named table under ``data_dir`` through its job,
with checkpoint and output folders under the session's shared checkpoint
directory, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark.plans import model_queries
from quillspark.sources.reports import shared_dir
from quillspark.sources.tables import table_path
from quillspark.streaming import jobs


def _folders(spark: SparkSession) -> tuple[str, str]:
    base = shared_dir(spark)
    return f"{base}/table", f"{base}/checkpoint"


def stream_passage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark)
    return jobs.ingest_passages(spark, table_path(data_dir, "passages"), table, checkpoint)


def stream_label_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark)
    return jobs.daily_label_counts(spark, table_path(data_dir, "passages"), table, checkpoint)


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark)
    return jobs.running_term_frequencies(spark, table_path(data_dir, "passages"), table, checkpoint)


def stream_passage_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model on the table, save it, load it back and score the passage stream."""
    table, checkpoint = _folders(spark)
    model, _ = model_queries.fit_main_model(spark, data_dir)
    model_path = f"{shared_dir(spark)}/model"
    model.save(model_path)
    loaded = jobs.FittedModel.load(spark, model_path)
    return jobs.score_passages(spark, loaded, table_path(data_dir, "passages"), table, checkpoint)


def stream_corpus_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark)
    return jobs.ingest_corpus_files(spark, table_path(data_dir, "corpus_files"), table, checkpoint)
