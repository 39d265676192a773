"""Queries over a folder of tables: the operators with production settings, and digests of what they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.sources.reports import shared_dir
from quillspark.sources.tables import read_table

from . import bpe, language_model, minhash_dedup, phrase_index, shards, similarity_join, substring_dedup, token_counts, token_files, toxicity, vector_search
from .tokenizer_files import tokenizer_path

TOKEN_LIMIT = 1024
SHARDS = 8


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token file, read it back, and report each document's place, length and checksum."""
    path = f"{shared_dir(spark)}/tokens"
    token_files.write_token_file(_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"), path)
    return (token_files.read_token_file(spark, path)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 20 words or more that occurs earlier in the corpus; the kept words are given as a digest."""
    kept = substring_dedup.remove_repeats(_documents(spark, data_dir))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary, decode the ids, and report digests of both."""
    coded = bpe.encode_and_decode(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles, directly or through others."""
    return (similarity_join.near_duplicates(_documents(spark, data_dir), n=4, threshold=(85, 100))
            .select("doc_id", "n_shingles", "component_id", "class_id"))


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.85 on 3-word shingles, and the one of each group to keep."""
    return minhash_dedup.near_duplicates(_documents(spark, data_dir), n=3, threshold=(85, 100))


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, through a fresh cache, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"),
                                       f"{shared_dir(spark)}/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to eight shards of near equal bytes."""
    placed = shards.assign_shards(_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items in runs of 13 words; a document is contaminated from a twentieth of its words on."""
    found = phrase_index.contamination(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """At least a twentieth of a document's words, and one word, are the benchmark's."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; every fifth labelled document, by a checksum of its id, is kept out of the examples."""
    docs = _documents(spark, data_dir)
    score = toxicity.toxicity(toxicity_examples(docs, read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", _share("doc_id", 5, 0).alias("held_out"), score("text").alias("t"))
            .select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("t.neighbours").alias("neighbours")))


def toxicity_examples(docs: DataFrame, labels: DataFrame) -> toxicity.Examples:
    """Examples from the labelled documents that are not held out."""
    return toxicity.fit_examples(docs, labels.where(~_share("doc_id", 5, 0)))


def _share(column: str, n: int, part: int) -> Column:
    """A reproducible n-th of all rows, by the checksum of an id's decimal digits."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n == part


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = vector_search.usable_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of all documents but a held-out seventh."""
    docs, held_out = _documents(spark, data_dir), _share("doc_id", 7, 2)
    model, counts = language_model.fit(docs.where(~held_out))
    return (language_model.score(docs, model, counts)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
