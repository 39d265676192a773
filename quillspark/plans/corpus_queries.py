"""Named corpus queries: each reads the tables under ``data_dir`` and returns a DataFrame.

These are the profiling, tokenising, feature and explanation queries of the
attribution study. Each function takes ``(spark, data_dir)`` and builds its
plan from the operators; nothing is collected except small, bounded values
(label lists, a vocabulary size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import content_tokens, ngrams, whitespace_tokens, word_tokens
from quillspark.operators import approx, corpus, explain, features, stats
from quillspark.sources.tables import read_passages, table_bytes

TOP_K_TERMS = 100
EXTREME_K = 10
NGRAM_ORDERS = (2, 3)

# Stored passages whose terms one task counts. Counting takes some fifty times this in memory.
BYTES_PER_COUNTING_TASK = 2_000_000


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """(passage_id, text, label) for every delivered row, spread over the cores."""
    return corpus.prepare_corpus(corpus.spread(read_passages(spark, data_dir, ("passage_id", "author", "text"))))


def _word_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.with_word_tokens(_prepared(spark, data_dir))


def _labelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _word_tokenized(spark, data_dir).where(F.col("label").isNotNull())


def _distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passage id; the de-duplication also partitions by passage_id."""
    passages = read_passages(spark, data_dir, ("passage_id", "author", "text"))
    return corpus.distinct_passages(passages)


def _training_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows (repeats kept) with their content tokens."""
    rows = corpus.with_split(corpus.labelled(_prepared(spark, data_dir)))
    return (rows.where(F.col("split") == "train")
            .select("passage_id", "label", content_tokens(F.col("text")).alias("tokens")))


# -- corpus preparation ---------------------------------------------------

def labelled_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row as (passage_id, text, label); malformed labels become null."""
    return corpus.prepare_corpus(read_passages(spark, data_dir, ("passage_id", "author", "text")))


def unlabelled_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that training must leave out, with their raw author value and delivery count."""
    return corpus.unlabelled_passages(read_passages(spark, data_dir, ("passage_id", "author")))


def passages_in_label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each label panel (below 4, 11..13, 21..23), one row per row and panel."""
    prepared = labelled_passages(spark, data_dir)
    return corpus.label_panels(prepared).select("panel", "passage_id", "label")


def passage_sample(spark: SparkSession, data_dir: str, fraction: float = 0.0001) -> DataFrame:
    """Keyed sample of delivered rows; repeats of a passage follow it."""
    passages = read_passages(spark, data_dir, ("passage_id", "author", "text"))
    return corpus.sample_rows(passages, fraction)


def passage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(passage_id, bucket, split) per distinct passage."""
    return corpus.passage_split(read_passages(spark, data_dir, ("passage_id",)))


# -- corpus statistics ----------------------------------------------------

def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that occur; padding and leading zeros do not create extra labels."""
    return stats.distinct_labels(labelled_passages(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label as delivered (repeats count): the class-distribution chart's data."""
    return stats.label_counts(labelled_passages(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of labels and the mean, population deviation, min and max of rows per label."""
    return stats.label_balance(label_counts(spark, data_dir))


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, labels, distinct word terms and non-zero document-term cells."""
    return stats.corpus_shape(_word_tokenized(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every word term over all rows (not document frequency)."""
    return stats.term_frequencies(_word_tokenized(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """The k most frequent word terms, ranked by frequency then term."""
    return stats.top_terms(term_frequencies(spark, data_dir), k)


def label_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word term within each label's rows: the per-class word profile."""
    return stats.label_term_frequencies(_word_tokenized(spark, data_dir))


def passage_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passage length in word tokens per label: count, mean, population deviation, min, max."""
    return stats.passage_length_stats(_word_tokenized(spark, data_dir))


def ngram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every word pair and triple over all rows."""
    toks = _prepared(spark, data_dir).select(content_tokens(F.col("text")).alias("t"))
    per_n = [stats.term_occurrences(toks.select(F.lit(n).alias("n"), ngrams(F.col("t"), n).alias("tokens")), ("n",))
             for n in NGRAM_ORDERS]
    occ = per_n[0]
    for p in per_n[1:]:
        occ = occ.unionByName(p)
    return occ.groupBy("n", "term").agg(F.count(F.lit(1)).alias("frequency"))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows and distinct passages per split and label."""
    return stats.split_label_counts(corpus.with_split(labelled_passages(spark, data_dir)))


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of always predicting the most common training label."""
    return stats.majority_baseline_accuracy(corpus.with_split(labelled_passages(spark, data_dir)))


def split_text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages whose exact text also occurs among training rows (a held-out leak)."""
    return stats.split_text_overlap(corpus.with_split(labelled_passages(spark, data_dir)))


# -- tokens and features --------------------------------------------------

def whitespace_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case whitespace tokens per distinct passage."""
    return _distinct_passages(spark, data_dir).select("passage_id", whitespace_tokens(F.col("text")).alias("tokens"))


def content_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens without stop words and the encoding artefact, per distinct passage."""
    return _distinct_passages(spark, data_dir).select("passage_id", content_tokens(F.col("text")).alias("tokens"))


def word_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens (runs of two or more letters, digits or underscores) per distinct passage."""
    return _distinct_passages(spark, data_dir).select("passage_id", word_tokens(F.col("text")).alias("tokens"))


def passage_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs and triples of each distinct passage's content tokens."""
    toks = _distinct_passages(spark, data_dir).select("passage_id", content_tokens(F.col("text")).alias("t"))
    parts = [toks.select(F.lit(n).alias("n"), "passage_id", ngrams(F.col("t"), n).alias("ngrams"))
             for n in NGRAM_ORDERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_vocabulary(spark: SparkSession, data_dir: str,
                        max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Content terms of labelled training rows, ranked, capped."""
    return features.fit_vocabulary(_training_content(spark, data_dir), max_terms)


def _labelled_distinct_content(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """(passage_id, tokens) for each distinct labelled passage, partitioned by passage_id.

    The number of partitions grows with the table, so that a task's share doesn't.
    """
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-table_bytes(spark, data_dir, "passages") // BYTES_PER_COUNTING_TASK))
    passages = read_passages(spark, data_dir, ("passage_id", "author", "text")).repartition(n_tasks, "passage_id")
    distinct = corpus.labelled(corpus.prepare_corpus(corpus.distinct_passages(passages)))
    toks = content_tokens(F.col("text"))
    return distinct.select("passage_id", (toks if n == 1 else ngrams(toks, n)).alias("tokens"))


def term_count_vectors(spark: SparkSession, data_dir: str,
                       max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Long-form document-term counts over the training vocabulary, for every labelled passage."""
    vocab = training_vocabulary(spark, data_dir, max_terms)
    return features.count_vectors_long(_labelled_distinct_content(spark, data_dir), vocab)


def unit_length_vectors(spark: SparkSession, data_dir: str,
                        max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Term counts scaled to unit Euclidean length per labelled passage."""
    return features.unit_length_long(term_count_vectors(spark, data_dir, max_terms))


def ngram_vocabulary(spark: SparkSession, data_dir: str,
                     max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Separate ranked vocabularies of training word pairs and triples."""
    train = _training_content(spark, data_dir)
    parts = [features.fit_vocabulary(train.select(ngrams(F.col("tokens"), n).alias("tokens")), max_terms)
             .select(F.lit(n).alias("n"), "term_idx", "term", "frequency") for n in NGRAM_ORDERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ngram_count_vectors(spark: SparkSession, data_dir: str,
                        max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Per-passage counts of the word pairs and triples in their training vocabularies."""
    vocab = ngram_vocabulary(spark, data_dir, max_terms)
    parts = []
    for n in NGRAM_ORDERS:
        counts = features.count_vectors_long(
            _labelled_distinct_content(spark, data_dir, n), vocab.where(F.col("n") == n))
        parts.append(counts.select(F.lit(n).alias("n"), "passage_id", "term_idx", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_vocabulary_coverage(spark: SparkSession, data_dir: str,
                             max_terms: int = features.DEFAULT_MAX_TERMS) -> DataFrame:
    """Share of labelled test rows' content tokens that the training vocabulary knows, per label."""
    vocab = training_vocabulary(spark, data_dir, max_terms)
    test = (corpus.with_split(corpus.labelled(_prepared(spark, data_dir)))
            .where(F.col("split") == "test")
            .select("label", F.explode_outer(content_tokens(F.col("text"))).alias("term")))
    known = vocab.select("term", F.lit(1).alias("known"))
    joined = test.join(F.broadcast(known), "term", "left")
    return (joined.groupBy("label")
            .agg(F.count("term").alias("n_tokens"),
                 F.coalesce(F.sum("known"), F.lit(0)).cast("bigint").alias("n_known"))
            .withColumn("share", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens"))))


# -- explanation with closed-form class weights ---------------------------

def class_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label paired with every labelled-row word term and its smoothed log share."""
    return explain.class_term_weights(label_term_frequencies(spark, data_dir), distinct_labels(spark, data_dir))


def _weights_of(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """The class weights of a short list of terms."""
    return explain.class_term_weights(label_term_frequencies(spark, data_dir), distinct_labels(spark, data_dir), terms)


def _count_weights(spark: SparkSession, data_dir: str) -> explain.CountWeights:
    return explain.CountWeights(label_term_frequencies(spark, data_dir), distinct_labels(spark, data_dir))


def extreme_terms(spark: SparkSession, data_dir: str, k: int = EXTREME_K) -> DataFrame:
    """Per label, the k terms with the largest and the k with the smallest class weights."""
    return explain.extreme_count_terms(_count_weights(spark, data_dir), k)


def contrast_terms(spark: SparkSession, data_dir: str, k: int = EXTREME_K) -> DataFrame:
    """Per label, the k terms most above and most below their mean weight over all labels."""
    return explain.contrast_count_terms(_count_weights(spark, data_dir), k)


def frequent_term_coefficients(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """Label x term weights for the k most frequent words, in long form (the heatmap's data)."""
    top = top_terms(spark, data_dir, k)
    return explain.frequent_term_coefficients(_weights_of(spark, data_dir, top), top)


def frequent_term_spread(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """Mean and spread across labels of each frequent word's weight, spread scaled to 0..1."""
    top = top_terms(spark, data_dir, k)
    return explain.frequent_term_spread(_weights_of(spark, data_dir, top), top)


def most_variable_terms(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """The k terms whose weights vary most across labels."""
    return explain.largest_spread(_count_weights(spark, data_dir).spread(), k)


def frequent_vs_variable_terms(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """Terms among the k most frequent but not the k most variable, and the reverse."""
    return explain.term_set_difference(top_terms(spark, data_dir, k), most_variable_terms(spark, data_dir, k))


def author_style_distances(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """Burrows's Delta between every two authors: how differently they use the k most frequent words."""
    return explain.style_distances(label_term_frequencies(spark, data_dir), top_terms(spark, data_dir, k),
                                   distinct_labels(spark, data_dir))


# -- bounded-memory estimates ---------------------------------------------

def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct word terms per label and (null label) for the whole corpus."""
    return approx.approx_vocabulary_size(_word_tokenized(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_K_TERMS) -> DataFrame:
    """Estimated k most frequent word terms from a frequent-items sketch."""
    return approx.approx_top_terms(_word_tokenized(spark, data_dir), k)


def approx_passage_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile passage length in word tokens per label."""
    return approx.approx_length_quantiles(_word_tokenized(spark, data_dir))
