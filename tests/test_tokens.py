"""Tokenisers, stop words, n-grams and labels on hand-made edge cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from quillspark.functions.stopwords import ENGLISH_STOP_WORDS
from quillspark.functions.text import (
    content_tokens, hash_bucket, label_from_author, ngrams, whitespace_tokens, word_tokens,
)

NBSP = " "

# (text, whitespace tokens, content tokens, word tokens)
EDGES = [
    ("The  Cat, sat ", ["the", "", "cat,", "sat"], ["", "cat,", "sat"], ["the", "cat", "sat"]),
    (" a\tB\nc", ["", "a", "b", "c"], ["", "b", "c"], []),
    ("", [""], [""], []),
    ("  ", [], [], []),
    (f"x{NBSP}y Â â", [f"x{NBSP}y", "â", "â"], [f"x{NBSP}y"], []),
    ("don't a_b 42 I été", ["don't", "a_b", "42", "i", "été"], ["a_b", "42", "été"], ["don", "a_b", "42", "été"]),
    (None, [], [], []),
    ("line one\r\nline\x0btwo\x0c", ["line", "one", "", "line", "two"], ["line", "one", "", "line", "two"],
     ["line", "one", "line", "two"]),
]


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(EDGES)], "i int, t string")
    rows = (df.select("i", whitespace_tokens("t").alias("ws"), content_tokens("t").alias("ct"),
                      word_tokens("t").alias("wt")).orderBy("i").collect())
    for r, (_, ws, ct, wt) in zip(rows, EDGES):
        assert r["ws"] == ws
        assert r["ct"] == ct
        assert r["wt"] == wt


def test_whitespace_tokens_match_spark_tokenizer_on_non_null_text(spark):
    from pyspark.ml.feature import Tokenizer
    texts = [t for t, *_ in EDGES if t is not None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ours = [r[0] for r in df.select(whitespace_tokens("text")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="text", outputCol="w").transform(df).select("w").collect()]
    assert ours == theirs


def test_ngrams_of_tiny_document(spark):
    df = spark.createDataFrame([(["whale", "saw", "whale"],), (["whale", "sea"],), ([],)], "t array<string>")
    rows = df.select(ngrams("t", 2).alias("b"), ngrams("t", 3).alias("c")).collect()
    assert rows[0]["b"] == ["whale saw", "saw whale"]
    assert rows[0]["c"] == ["whale saw whale"]
    assert rows[1]["c"] == []
    assert rows[2]["b"] == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "", "c d"]), max_size=12), st.integers(min_value=2, max_value=4))
def test_ngram_count_law(spark, tokens, n):
    got = spark.createDataFrame([(tokens,)], "t array<string>").select(ngrams("t", n)).first()[0]
    assert len(got) == max(0, len(tokens) - n + 1)
    assert got == [" ".join(tokens[i:i + n]) for i in range(len(tokens) - n + 1)]


def test_labels(spark):
    cases = [("07", 7), (" 7", 7), ("\t12\n", 12), ("unknown", None), ("?", None), ("", None),
             (None, None), ("x1", None), ("1 2", None), ("99999999999", None), ("23", 23)]
    df = spark.createDataFrame(cases, "a string, want int")
    for r in df.select(label_from_author("a").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_split_bucket_matches_known_value(spark):
    # md5('100:1') starts with 0x..., bucket 9704 as DuckDB computes it.
    assert spark.range(2).select(hash_bucket(F.col("id"))).collect()[1][0] == 9704
