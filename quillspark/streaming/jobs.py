"""Structured Streaming jobs that keep corpus tables current as passages and files arrive.

Each job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and writes to a table folder with
exactly-once semantics, so it can be stopped and restarted at any point
without losing or repeating rows:

* append-only outputs use Spark's file sink, whose commit log ignores the
  files of an unfinished batch;
* passages go through ``foreachBatch`` too, compared with what the table
  already holds from the same load days;
* running totals (update mode) go through ``foreachBatch`` into one folder
  per batch id, overwritten on replay; the current table is the latest
  version of each key. Every BATCHES_PER_SNAPSHOT batches the whole current
  table is written too, and what came before is never read again.

``run_until_drained`` processes everything available and stops
(``availableNow``); the same query started with a processing-time trigger
runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quillspark.functions.text import label_from_author, word_tokens
from quillspark.operators.features import token_column
from quillspark.operators.models import FittedModel, predict
from quillspark.operators.stats import term_occurrences
from quillspark.sources.csv_corpus import parse_corpus_files
from quillspark.sources.tables import CORPUS_FILES_SCHEMA, PASSAGES_SCHEMA

MICROS_PER_DAY = 86_400_000_000
# Reading running totals takes one snapshot and fewer batches than this, however long the stream has run.
BATCHES_PER_SNAPSHOT = 20


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob.

    The stream source treats a plain path as the folder files arrive in; a
    table stored as one file is matched by a glob naming exactly that file.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def _parquet_stream(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source(spark, source))


def passage_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Passages arriving as Parquet files under ``source`` (explicit schema, no inference)."""
    return _parquet_stream(spark, PASSAGES_SCHEMA, source, max_files_per_trigger)


def corpus_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV drops arriving as rows of bytes in Parquet files under ``source``."""
    return _parquet_stream(spark, CORPUS_FILES_SCHEMA, source, max_files_per_trigger)


def run_until_drained(writer: DataStreamWriter, path: str | None = None) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_new_passages(stream: DataFrame, table: str, checkpoint: str,
                        derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write each passage's derived row once, in whatever order and batches its deliveries come.

    Copies of a passage have the same load time, so a batch is compared only
    with the days of the table on which its own rows were loaded. A batch that
    is repeated after a stop replaces its own folder and nothing else.
    ``derive`` must keep ``passage_id`` and ``loaded_on``.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["passage_id"]).withColumn("loaded_on", F.to_date("loaded_at"))
        if _exists(spark, table):
            days = [r[0] for r in rows.select("loaded_on").distinct().collect()]
            known = (spark.read.option("basePath", table).schema("passage_id long, batch_id long, loaded_on date")
                     .parquet(table).where((F.col("batch_id") != batch_id) & F.col("loaded_on").isin(days)))
            rows = rows.join(known.select("passage_id"), "passage_id", "left_anti")
        derive(rows).write.mode("overwrite").partitionBy("loaded_on").parquet(f"{table}/batch_id={batch_id}")

    run_until_drained(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    schema = derive(spark.createDataFrame([], stream.schema).withColumn("loaded_on", F.to_date("loaded_at"))).schema
    if not _exists(spark, table):
        return spark.createDataFrame([], schema).drop("loaded_on")
    return spark.read.schema(schema).option("basePath", table).parquet(table).drop("loaded_on", "batch_id")


def _append_to(df: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table exactly once; returns the table as it stands."""
    spark = df.sparkSession
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    run_until_drained(writer, table)
    if not _exists(spark, table):
        return spark.createDataFrame([], df.schema)
    return spark.read.schema(df.schema).parquet(table)


def _update_to(df: DataFrame, table: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregation and return the table as it stands, one row per key.

    Each batch's changed rows go to a folder of their own. Folders up to the
    latest snapshot are no longer needed and may be deleted while no job runs.
    """
    spark = df.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            current = latest_versions(spark, table, keys, df.schema, before=batch_id)
            current.write.mode("overwrite").parquet(f"{table}/snapshot={batch_id}")

    run_until_drained(df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    return latest_versions(spark, table, keys, df.schema)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _complete(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Numbers of the folders ``kind=<number>`` in the table that were written to their end, in order."""
    if not _exists(spark, table):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{kind}=*/_SUCCESS")
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def latest_versions(spark: SparkSession, table: str, keys: list[str], schema, before: int | None = None) -> DataFrame:
    """The current state of an upsert table: each key's row from its latest batch.

    ``schema`` is the aggregation's output; an empty stream gives an empty table.
    With ``before``, snapshots of that batch and later ones are left out.
    """
    snapshot = max((s for s in _complete(spark, table, "snapshot") if before is None or s < before), default=-1)
    recent = [f"{table}/batch_id={b}" for b in _complete(spark, table, "batch_id") if b > snapshot]
    versions = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(-1))
    if recent:
        versions = spark.read.schema(schema).option("basePath", table).parquet(*recent)
    if snapshot >= 0:
        whole = spark.read.schema(schema).parquet(f"{table}/snapshot={snapshot}")
        versions = versions.unionByName(whole.withColumn("batch_id", F.lit(snapshot)))
    values = F.struct(*[c for c in schema.names if c not in keys])
    return (versions.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("latest"))
            .select(*keys, "latest.*"))


# -- the jobs ---------------------------------------------------------------

def ingest_passages(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving passages into ``table``, one row per passage id, exactly once."""
    return _write_new_passages(passage_stream(spark, source, max_files_per_trigger), table, checkpoint)


def daily_label_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running passages per (label, capture day); late rows update their own day.

    The state is one count per label and day, so it needs no limit on how
    late a row may come.
    """
    stream = passage_stream(spark, source, max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / MICROS_PER_DAY).cast("int"))
    counts = (stream.select(label_from_author(F.col("author")).alias("label"), day.alias("day"))
              .where(F.col("label").isNotNull()).groupBy("label", "day").agg(F.count(F.lit(1)).alias("n_rows")))
    return _update_to(counts, table, checkpoint, ["label", "day"])


def running_term_frequencies(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Corpus-wide word-term totals kept current as passages arrive (every delivery counts).

    State is one running count per distinct term (the vocabulary), not per
    row; partial counts are combined within each batch before the shuffle.
    """
    stream = passage_stream(spark, source, max_files_per_trigger)
    counts = (term_occurrences(stream.select(word_tokens(F.col("text")).alias("tokens")))
              .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    return _update_to(counts, table, checkpoint, ["term"])


def score_passages(spark: SparkSession, model: FittedModel, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Attribute each arriving passage (labelled or not) with a fitted model, once per passage."""
    def attribute(passages: DataFrame) -> DataFrame:
        rows = passages.select("passage_id", "loaded_on", label_from_author(F.col("author")).alias("label"),
                               token_column(F.col("text"), model.config).alias("tokens"))
        return predict(model, rows, keep=("passage_id", "loaded_on", "label"))

    stream = passage_stream(spark, source, max_files_per_trigger)
    return _write_new_passages(stream, table, checkpoint, attribute).select("passage_id", "label", "prediction")


def ingest_corpus_files(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse CSV drops as they arrive (encoding chosen per file) and append their records."""
    stream = corpus_file_stream(spark, source, max_files_per_trigger)
    parsed = parse_corpus_files(stream.select("file_id", "content"))
    return _append_to(parsed, table, checkpoint).select("file_id", "record", "encoding", "text", "author", "label")
