"""Text features: token columns, ranked vocabularies, count and unit-length vectors.

Vocabularies are ranked deterministically (frequency descending, then term
by code point) so the same corpus always gives the same term indices, on any
partitioning. They are capped, which bounds everything that is broadcast or
sent to the driver: the term list a vectoriser needs and the model itself.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import content_tokens, ngrams, whitespace_tokens, word_tokens
from quillspark.operators.stats import term_occurrences, top_k

# The vectoriser's default vocabulary cap.
DEFAULT_MAX_TERMS = 262_144


@dataclass(frozen=True)
class FeatureConfig:
    """How passages become feature vectors.

    tokenizer: 'content' (whitespace tokens without stop words, as the
    classification jobs use) or 'word' (runs of letters and digits, as the
    corpus analysis uses). n: n-gram order (1 = single tokens).
    """

    tokenizer: str = "content"
    n: int = 1
    max_terms: int = DEFAULT_MAX_TERMS
    normalize: bool = False


def token_column(text, config: FeatureConfig):
    """The token array a config asks for, as a column expression."""
    if config.tokenizer == "content":
        toks = content_tokens(text)
    elif config.tokenizer == "whitespace":
        toks = whitespace_tokens(text)
    elif config.tokenizer == "word":
        toks = word_tokens(text)
    else:
        raise ValueError(f"unknown tokenizer {config.tokenizer!r}")
    return toks if config.n == 1 else ngrams(toks, config.n)


def with_tokens(df: DataFrame, config: FeatureConfig, text_col: str = "text",
                out: str = "tokens") -> DataFrame:
    return df.withColumn(out, token_column(F.col(text_col), config))


def fit_vocabulary(tokenized: DataFrame, max_terms: int = DEFAULT_MAX_TERMS,
                   tokens_col: str = "tokens") -> DataFrame:
    """(term_idx, term, frequency): terms ranked by total count, ties by term.

    ``term_idx`` is the 0-based rank; only the first ``max_terms`` are kept.
    """
    freqs = (term_occurrences(tokenized, (), tokens_col)
             .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    ranked = (top_k(freqs, max_terms, rank_col="term_idx", floor=True)
              .withColumn("term_idx", (F.col("term_idx") - 1).cast("int")))
    return ranked.select("term_idx", "term", "frequency")


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The ranked term list, in index order, on the driver.

    Bounded by the vocabulary cap; a vectoriser needs it in this form.
    """
    return [r["term"] for r in vocabulary.orderBy("term_idx").select("term").collect()]


def count_vectorizer(terms: list[str], tokens_col: str = "tokens",
                     out: str = "counts") -> CountVectorizerModel:
    """Raw term counts over a fixed vocabulary; unknown tokens are dropped.

    The terms reach the JVM in one call; ``from_vocabulary`` makes a call for each.
    """
    jvm = SparkSession.getActiveSession()._jvm
    kind = jvm.java.lang.Class.forName("[Ljava.lang.String;")
    vocabulary = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(json.dumps(terms), kind)
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", vocabulary)
    return model._set(vocabSize=len(terms)).setInputCol(tokens_col).setOutputCol(out)


def count_vectors_long(tokenized: DataFrame, vocabulary: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """The document-term matrix in long form: (passage_id, term_idx, term, count).

    The vocabulary is broadcast: its cap bounds its size. ``tokenized`` should hold one row per passage. When it is partitioned by
    passage_id (as after de-duplication) the count aggregation reuses that
    partitioning and adds no shuffle.
    """
    occ = term_occurrences(tokenized, ("passage_id", *keep))
    known = occ.join(F.broadcast(vocabulary.select("term", "term_idx")), "term", "inner")
    return (known.groupBy("passage_id", *keep, "term_idx", "term")
            .agg(F.count(F.lit(1)).alias("count")))


def unit_length_long(counts: DataFrame) -> DataFrame:
    """Scale each passage's counts to unit Euclidean length: (passage_id, term_idx, weight)."""
    from pyspark.sql import Window
    w = Window.partitionBy("passage_id")
    norm = F.sqrt(F.sum(F.col("count").cast("double") * F.col("count")).over(w))
    return counts.select("passage_id", "term_idx", (F.col("count") / norm).alias("weight"))


def gram_matrix(vectors: DataFrame, column: str, size: int):
    """Inner products of every two columns of a vector column, as a NumPy array; summed on the executors in one pass."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils
    return RowMatrix(MLUtils.convertVectorColumnsFromML(vectors.select(column), column), 0, size).computeGramianMatrix().toArray()


def leading_components(inner, k: int):
    """(loadings, centre) of the k leading principal components, from inner products of columns of which the last is constantly 1.

    A row's coordinates are its product with ``loadings`` (one column per component) minus ``centre``.
    Components past the number of columns are 0.
    """
    import numpy as np
    n, mean = inner[-1, -1], inner[-1, :-1] / inner[-1, -1]
    covariance = (inner[:-1, :-1] - n * np.outer(mean, mean)) / max(n - 1, 1)
    axes = np.linalg.eigh(covariance)[1][:, ::-1][:, :k]
    loadings = np.zeros((len(mean), k))
    loadings[:, :axes.shape[1]] = axes * component_signs(axes)
    return loadings, mean @ loadings


def component_signs(loadings) -> list[float]:
    """+1 or -1 per component (column) so that its largest-magnitude loading is positive.

    On equal magnitudes the lowest term index decides. ``loadings`` is the
    terms x components matrix as a NumPy array.
    """
    import numpy as np
    signs = []
    for j in range(loadings.shape[1]):
        col = loadings[:, j]
        i = int(np.argmax(np.abs(col)))  # first index of the largest magnitude
        signs.append(-1.0 if col[i] < 0 else 1.0)
    return signs


def assemble_components(df: DataFrame, k: int, prefix: str = "pc", out: str = "features") -> DataFrame:
    """Pack the first k component columns, in numeric order, into one vector column."""
    from pyspark.ml.feature import VectorAssembler
    cols = [f"{prefix}{i}" for i in range(1, k + 1)]
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip").transform(df)
