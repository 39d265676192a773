"""Stylometry: the author whose use of the most frequent words is nearest to a passage's."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators import stats
from quillspark.operators.features import count_vectorizer
from quillspark.operators.models import MAX_CLASSES

# Decimals to which distances are compared: authors that are equally near tie.
TIE_DECIMALS = 9


class StyleProfiles:
    """What share of their words authors give to each of the k most frequent words, in standard scores.

    ``training`` is (tokens, label). Authors without words are left out, and so are
    words that have the same share with all of them. Profiles are small: k numbers per author.
    """

    def __init__(self, training: DataFrame, k: int = 100):
        counts = stats.label_term_frequencies(training)
        top = stats.top_terms(counts.groupBy("term").agg(F.sum("frequency").alias("frequency")), k)
        terms = [r["term"] for r in top.orderBy("rank").collect()]
        used = F.map_from_entries(F.collect_list(F.when(F.col("term").isin(terms), F.struct("term", "frequency"))))
        authors = counts.groupBy("label").agg(F.sum("frequency").alias("n"), used.alias("used")).orderBy("label").limit(MAX_CLASSES + 1).collect()
        if len(authors) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES} labels")
        shares = np.array([[r["used"].get(t, 0) / r["n"] for t in terms] for r in authors]).reshape(len(authors), len(terms))
        differs = (shares != shares[:1]).any(axis=0)
        self.terms = [t for t, d in zip(terms, differs) if d]
        self.labels = np.array([r["label"] for r in authors], dtype=np.int64)
        shares = shares[:, differs]
        self.mean, self.deviation = (shares.mean(axis=0), shares.std(axis=0)) if self.terms else (np.zeros(0), np.ones(0))
        self.scores = (shares - self.mean) / self.deviation

    def nearest(self, passages: DataFrame) -> DataFrame:
        """Add ``prediction``, the nearest author of each row's ``tokens``, and the ``distance`` to it.

        The distance is the mean absolute difference of scores. Both are null for a
        row without tokens, or when no word tells authors apart.
        """
        others = [c for c in passages.columns if c != "tokens"]
        if not self.terms:
            return passages.select(*others, F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("distance"))
        labels, mean, deviation, scores = self.labels, self.mean, self.deviation, self.scores

        @F.pandas_udf("prediction int, distance double")
        def judge(shares: pd.Series) -> pd.DataFrame:
            found = pd.DataFrame({"prediction": pd.Series([None] * len(shares), dtype="Int32"), "distance": np.nan})
            worded = np.flatnonzero(shares.notna())
            if len(worded):
                own = (np.stack(shares.iloc[worded].tolist()) - mean) / deviation
                distances = np.stack([np.abs(own - author).mean(axis=1) for author in scores], axis=1)
                best = np.round(distances, TIE_DECIMALS).argmin(axis=1)
                found.iloc[worded, 0], found.iloc[worded, 1] = labels[best], distances[np.arange(len(best)), best]
            return found

        n_words = F.size("tokens")
        shares = F.when(n_words > 0, F.transform(vector_to_array("counts"), lambda c: c / n_words))
        judged = count_vectorizer(self.terms).transform(passages).select(*others, judge(shares).alias("found"))
        return judged.select(*others, "found.prediction", F.when(F.col("found.prediction").isNotNull(), F.col("found.distance")).alias("distance"))
