"""Corpus preparation: labels, label ranges, keyed samples and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.text import (
    hash_bucket, label_from_author, sample_keep, split_of, SPLIT_SEED,
)

# The label panels of the component scatter plots: name, exclusive lower
# bound, exclusive upper bound.
LABEL_PANELS: tuple[tuple[str, int | None, int | None], ...] = (
    ("below_4", None, 4),
    ("11_13", 10, 14),
    ("21_23", 20, 24),
)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a narrow scan enough partitions to keep every core busy.

    A text table stored as one large row group is read by one task; token
    work on it would then run serially. Large inputs already arrive in many
    partitions and are left alone, so this adds a shuffle only where the
    input is small.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def with_label(df: DataFrame, author_col: str = "author", label_col: str = "label") -> DataFrame:
    return df.withColumn(label_col, label_from_author(F.col(author_col)))


def prepare_corpus(df: DataFrame, id_col: str = "passage_id", text_col: str = "text",
                   author_col: str = "author") -> DataFrame:
    """(passage_id, text, label): keep id and text, parse the label, null when malformed.

    Every input row is kept, repeats included, so later counts see the
    corpus as delivered.
    """
    return df.select(F.col(id_col).alias("passage_id"), F.col(text_col).alias("text"),
                     label_from_author(F.col(author_col)).alias("label"))


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a usable label; the only rows that training and accuracy see."""
    return df.where(F.col("label").isNotNull())


def unlabelled_passages(passages: DataFrame) -> DataFrame:
    """One row per passage whose label is missing or malformed, with its delivery count."""
    return (passages.select("passage_id", "author")
            .where(label_from_author(F.col("author")).isNull())
            .groupBy("passage_id")
            .agg(F.first("author", ignorenulls=False).alias("author"), F.count(F.lit(1)).alias("n_rows")))


def filter_labels(df: DataFrame, above: int | None = None, below: int | None = None,
                  label_col: str = "label") -> DataFrame:
    """Keep rows whose label lies strictly between ``above`` and ``below``."""
    cond = F.col(label_col).isNotNull()
    if above is not None:
        cond = cond & (F.col(label_col) > above)
    if below is not None:
        cond = cond & (F.col(label_col) < below)
    return df.where(cond)


def label_panels(df: DataFrame, panels=LABEL_PANELS, label_col: str = "label") -> DataFrame:
    """Tag rows with every label panel they fall in: one output row per row and panel."""
    parts = [filter_labels(df, lo, hi, label_col).withColumn("panel", F.lit(name))
             for name, lo, hi in panels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(df: DataFrame, fraction: float, key: str = "passage_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Keyed Bernoulli-style sample: rows of one key are kept or dropped together.

    The decision hashes the key with its own salt, so it is independent of
    partitioning, of row order and of the train/test split.
    """
    return df.where(sample_keep(F.col(key), fraction, seed))


def with_split(df: DataFrame, key: str = "passage_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test', 80/20) from a hash of the key."""
    return df.withColumn("split", split_of(F.col(key), seed))


def passage_split(passages: DataFrame, key: str = "passage_id", seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct key with its hash bucket and split."""
    return (passages.select(F.col(key).alias("passage_id")).distinct()
            .select("passage_id", hash_bucket(F.col("passage_id"), seed).alias("bucket"),
                    split_of(F.col("passage_id"), seed).alias("split")))


def distinct_passages(df: DataFrame, key: str = "passage_id") -> DataFrame:
    """One row per passage id. Rows sharing an id are identical copies, so any one will do."""
    return df.dropDuplicates([key])
