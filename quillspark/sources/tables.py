"""Readers for the Parquet tables the jobs run on.

Each reader names its columns explicitly so that only those reach the scan
(column pruning), and callers add filters that Spark pushes into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASSAGES_SCHEMA = T.StructType([
    T.StructField("passage_id", T.LongType(), False),
    T.StructField("book_id", T.LongType(), True),
    T.StructField("chunk", T.IntegerType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("content", T.BinaryType(), False),
])

N_COMPONENT_COLUMNS = 20

COMPONENTS_SCHEMA = T.StructType(
    [T.StructField("passage_id", T.LongType(), False),
     T.StructField("ngram", T.IntegerType(), False),
     T.StructField("author", T.IntegerType(), False)]
    + [T.StructField(f"pc{i}", T.DoubleType(), True) for i in range(1, N_COMPONENT_COLUMNS + 1)]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of the table's files, wherever they are stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def read_passages(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The passages table, optionally narrowed to ``columns``."""
    df = spark.read.schema(PASSAGES_SCHEMA).parquet(table_path(data_dir, "passages"))
    return df.select(*columns) if columns else df


def read_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "components")


def read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")
