"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the result is written and read again before the next stage starts, so a
failed run can go on from the last finished stage. The final stage returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import bpe, phrase_index, queries, similarity_join, substring_dedup, toxicity
from quillspark.llm.tokenizer_files import tokenizer_path
from quillspark.sources.reports import shared_dir
from quillspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below one half; the labelled documents of the folder are the examples."""
    examples = queries.toxicity_examples(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(examples)("text")["score"] < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a similarity of at least 0.8 on five-word shingles, keep the one with the smallest id."""
    kept = similarity_join.near_duplicates(docs).where("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that stand earlier in the corpus, and documents of which nothing is left."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words").select("doc_id", "text")
    rest = docs.drop("text", "n_chars").join(cut, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that do not repeat a benchmark's items."""
    found = phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where(queries.is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (packed little-endian uint32), and the text that they stand for."""
    coded = bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the folder's documents."""
    docs, folder = read_table(spark, data_dir, "documents"), shared_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
