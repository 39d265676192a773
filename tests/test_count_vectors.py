"""Document-term counts on a table that grows."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel

from quillspark.operators import features
from quillspark.plans import corpus_queries


def test_larger_tables_are_counted_in_more_tasks(spark, scratch, monkeypatch):
    # Made-up passages.
    (spark.range(400).selectExpr("id AS passage_id", "id AS book_id", "1 AS chunk", "'7' AS author", "concat('whale whale fog', id) AS text",
                                 "timestamp'2024-01-01' AS captured_at", "timestamp'2024-01-01' AS loaded_at")
     .coalesce(1).write.parquet(f"{scratch}/passages.parquet"))
    monkeypatch.setattr(corpus_queries, "BYTES_PER_COUNTING_TASK", 100, raising=False)
    found = corpus_queries.term_count_vectors(spark, scratch)
    assert found.rdd.getNumPartitions() > 20
    assert found.where("term = 'whale' and count = 2").count() == 400


def test_vocabulary_is_sent_whole(spark, monkeypatch):
    """Any term is counted, and none takes a call of its own."""
    def one_by_one(*_):
        raise AssertionError("a call for each term")

    monkeypatch.setattr(CountVectorizerModel, "_new_java_array", one_by_one)
    terms = ["whale", "\n", 'a"b\\', "é", "\U0001f40b"]
    table = spark.createDataFrame([([*terms, "whale", "unknown"],)], "tokens array<string>")
    vectorizer = features.count_vectorizer(terms)
    assert vectorizer.vocabulary == terms
    assert vectorizer.transform(table).first()["counts"].toArray().tolist() == [2, 1, 1, 1, 1]
