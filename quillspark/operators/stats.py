"""Corpus statistics: labels, class balance, term frequencies and passage lengths.

All of these are partial-then-final aggregations, so a hot label (one author
with a third of the rows) is combined map-side before any shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.text import word_tokens

# Text that is empty or holds only white space (ASCII or Unicode separators).
BLANK_TEXT = "^[\\s\\p{Z}]*\\z"


def distinct_labels(prepared: DataFrame) -> DataFrame:
    """The labels that occur (one row each)."""
    return prepared.select("label").where(F.col("label").isNotNull()).distinct()


def label_counts(prepared: DataFrame) -> DataFrame:
    """Rows per label, repeats included; null labels are left out."""
    return (prepared.where(F.col("label").isNotNull())
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")))


def label_balance(counts: DataFrame) -> DataFrame:
    """Number of labels with their mean, population deviation, min and max class size."""
    return counts.agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.avg("n_rows").alias("mean_rows"),
        F.stddev_pop("n_rows").alias("std_rows"),
        F.min("n_rows").alias("min_rows"),
        F.max("n_rows").alias("max_rows"),
    )


def with_word_tokens(prepared: DataFrame, text_col: str = "text") -> DataFrame:
    return prepared.withColumn("tokens", word_tokens(F.col(text_col)))


def term_occurrences(tokenized: DataFrame, keep: tuple[str, ...] = (),
                     tokens_col: str = "tokens") -> DataFrame:
    """Long form: one row per token occurrence, with the ``keep`` columns alongside.

    ``explode_outer`` plus a null filter is used rather than ``explode``: for
    an inner explode the optimiser infers a non-empty filter on the token
    expression and pushes it below the repartition into the scan, where it
    would tokenise every passage a second time in a single task.
    """
    return (tokenized.select(*keep, F.explode_outer(tokens_col).alias("term"))
            .where(F.col("term").isNotNull()))


def term_frequencies(tokenized: DataFrame) -> DataFrame:
    """Total occurrences of every term (not the number of documents containing it)."""
    return (term_occurrences(tokenized).groupBy("term")
            .agg(F.count(F.lit(1)).alias("frequency")))


def top_k(frequencies: DataFrame, k: int, value: str = "frequency", key: str = "term",
          rank_col: str = "rank", floor: bool = False) -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key`` ascending, ranked 1..k.

    ``limit`` after ``orderBy`` plans as a bounded top-k (each task keeps k
    rows), so the final single-partition ranking only ever sees k rows. With
    ``floor``, meant for a large k such as a vocabulary cap, rows below a
    power-of-two floor are dropped first: the floor is the largest power of two that at least k values
    reach, found by a scalar subquery over the same aggregate (Spark reuses
    its shuffle), so the final merge sees about k rows rather than every
    partition's full share.
    """
    source = frequencies
    if floor:
        source = frequencies.where(F.col(value) >= value_floor(frequencies, k, value))
    top = source.orderBy(F.desc(value), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def value_floor(frequencies: DataFrame, k: int, value: str = "frequency"):
    """Scalar column: the largest power of two t with at least k rows having value >= t (0 if none)."""
    reach = [F.when(F.sum((F.col(value) >= F.lit(2 ** i)).cast("bigint")) >= k, F.lit(2 ** i))
             for i in range(62)]
    return frequencies.agg(F.coalesce(F.greatest(*reach), F.lit(0)).alias("floor")).scalar()


def top_terms(frequencies: DataFrame, k: int = 100) -> DataFrame:
    return top_k(frequencies, k).select("rank", "term", "frequency")


def corpus_shape(tokenized: DataFrame) -> DataFrame:
    """Rows, labelled rows, labels, distinct terms and non-zero document-term cells."""
    rows = tokenized.agg(F.count(F.lit(1)).alias("n_rows"), F.count("label").alias("n_labelled"), F.count_distinct("label").alias("n_labels"))
    # Only this side reads the text: a term's cells are the rows that hold it.
    terms = (term_occurrences(tokenized.select(F.array_distinct("tokens").alias("tokens"))).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("n_terms"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_cells")))
    # Both sides are single rows; stack them and take each column's one value.
    cols = ["n_rows", "n_labelled", "n_labels", "n_terms", "n_cells"]
    stacked = rows.unionByName(terms, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def label_term_frequencies(tokenized: DataFrame) -> DataFrame:
    """Occurrences of each term within each label's rows."""
    return (term_occurrences(tokenized.where(F.col("label").isNotNull()), ("label",))
            .groupBy("label", "term").agg(F.count(F.lit(1)).alias("frequency")))


def passage_length_stats(tokenized: DataFrame) -> DataFrame:
    """Length in word tokens per label: count, mean, population deviation, min and max."""
    lengths = (tokenized.where(F.col("label").isNotNull())
               .select("label", F.size("tokens").cast("bigint").alias("n_tokens")))
    return lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.stddev_pop("n_tokens").alias("std_tokens"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def split_label_counts(split_rows: DataFrame) -> DataFrame:
    """Labelled rows and distinct passages per split and label."""
    return (split_rows.where(F.col("label").isNotNull())
            .groupBy("split", "label")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("passage_id").alias("n_passages")))


def majority_baseline_accuracy(split_rows: DataFrame) -> DataFrame:
    """Accuracy per split of always predicting the most common training label."""
    lab = split_rows.where(F.col("label").isNotNull())
    train_counts = lab.where(F.col("split") == "train").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    # One small row comes back to the driver: the winning label.
    top = train_counts.orderBy(F.desc("n"), F.asc("label")).limit(1).collect()
    majority = top[0]["label"] if top else None
    hits = F.coalesce((F.col("label") == F.lit(majority)).cast("bigint"), F.lit(0))
    per_split = lab.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.sum(hits).alias("n_correct"))
    return (every_split(lab.sparkSession, per_split)
            .withColumn("majority_label", F.lit(majority).cast("int"))
            .select("split", "majority_label", "n_rows", "n_correct", "accuracy"))


def every_split(spark, per_split: DataFrame) -> DataFrame:
    """Both splits, zero-filled, with accuracy (null for an empty split).

    ``per_split`` holds (split, n_rows, n_correct) already aggregated, so the
    join here is between two tiny tables.
    """
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return (splits.join(F.broadcast(per_split), "split", "left")
            .select("split",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.when(F.col("n_rows") > 0,
                                           F.col("n_correct") / F.col("n_rows"))))


def split_text_overlap(split_rows: DataFrame) -> DataFrame:
    """Test passages whose exact text also occurs among training rows.

    Texts are long, so they are not shuffled wholesale: a first pass matches
    64-bit text fingerprints between the splits (shuffling only fingerprints
    and ids); only rows whose fingerprint is shared are then compared on the
    exact text and counted. Blank texts never match.
    """
    lab = (split_rows.where(F.col("label").isNotNull() & ~F.coalesce(F.col("text").rlike(BLANK_TEXT), F.lit(True)))
           .withColumn("fp", F.xxhash64("text")))
    train = lab.where(F.col("split") == "train")
    test = lab.where(F.col("split") == "test")
    shared = (test.select("fp").distinct()
              .join(train.select("fp").distinct(), "fp", "inner"))
    train_texts = (train.join(shared, "fp", "left_semi").groupBy("fp", "text")
                   .agg(F.count(F.lit(1)).alias("n_train_rows")))
    test_texts = (test.join(shared, "fp", "left_semi").select("passage_id", "fp", "text")
                  .dropDuplicates(["passage_id"]))
    return test_texts.join(train_texts, ["fp", "text"], "inner").select("passage_id", "n_train_rows")
