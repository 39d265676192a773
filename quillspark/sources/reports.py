"""Sinks for run logs and small result tables, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting naming where jobs write their run logs and side tables.
# When it is unset, a job does a dry run: it computes everything and writes nothing.
OUTPUT_DIR_CONF = "spark.quillspark.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a session on one machine may leave both
    unset: a temporary folder is then created and registered. On a cluster
    that folder would be another one on every machine, so it is an error.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="quillspark-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/quillspark-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read from there: later steps don't compute them again."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        shared_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession) -> str | None:
    """The configured output folder, or None for a dry run."""
    return spark.conf.get(OUTPUT_DIR_CONF, None) or None


def write_report(spark: SparkSession, lines: list[str], path: str | None) -> None:
    """Write ordered lines as one text file under ``path``, replacing an earlier run.

    ``path`` None means a dry run: nothing is written. The lines are few (one
    per metric), so one partition is right; ``repartition(1)`` keeps the
    single-task step after any upstream work rather than serialising it.
    """
    if path is None:
        return
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    (df.repartition(1).sortWithinPartitions("n").select("line")
     .write.mode("overwrite").text(path))


def write_named_csv(df: DataFrame, directory: str, filename: str, sort: list | None = None) -> str:
    """Replace ``directory`` with one headed CSV file called ``filename``.

    The rows are in the order of ``sort``. The table is written as a single uncompressed part file, then renamed on
    the directory's own file system (not the default one); a failed rename
    raises. Returns the final path.
    """
    order = sort or []
    one = df.repartition(1)
    ((one.sortWithinPartitions(*order) if order else one).write.mode("overwrite").option("header", True)
     .option("compression", "none").csv(directory))
    spark = df.sparkSession
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(directory)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {directory}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(directory, filename)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not rename {parts[0]} to {target}")
    return target.toString()


def accuracy_lines(model_name: str, rows, decimals: int = 5) -> list[str]:
    """Run-log lines: one per split with accuracy to ``decimals`` places."""
    out = []
    for r in rows:
        acc = "n/a" if r["accuracy"] is None else f"{r['accuracy']:.{decimals}f}"
        out.append(f"{model_name} {r['split']} accuracy {acc} ({r['n_correct']}/{r['n_rows']})")
    return out

