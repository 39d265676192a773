"""Token counts with a cache keyed by content: every distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import saved
from .hashing import chunks
from .tokenizer_files import encoder, share_file

CACHE = "content string, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, or none if nothing has been stored under ``path`` yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document.

    A text is known by the SHA-256 digest of its content (null and empty are
    the same content), a tokenizer by that of its file. Counts that the table
    at ``cache`` holds are joined; the other texts are encoded once each,
    however many documents share them, and appended to it. ``doc_id`` must be
    unique.

    Only ids and digests are shuffled for the joins. The texts move once, to
    meet the ids of the documents that stand for missing contents.
    """
    spark = docs.sparkSession
    shared = share_file(spark, tokenizer)
    version = hashlib.sha256(shared.value[1]).hexdigest()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    contents = saved(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                 F.sha2("text", 256).alias("content")))
    stored = read_cache(spark, cache).where(F.col("tokenizer") == version)
    missing = (contents.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
               .join(stored, "content", "left_anti"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library = encoder(shared)
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [len(ids) // 4 for lo, hi in chunks(texts) for ids in library.encode(texts[lo:hi])]
            yield pd.DataFrame({"content": batch["content"], "tokenizer": version, "n_tokens": counts})

    new = docs.join(missing, "doc_id").select("content", "text").mapInPandas(encode, CACHE)
    new.write.mode("append").parquet(cache)
    # A job that ran twice may have stored a content twice.
    counts = (read_cache(spark, cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return contents.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
