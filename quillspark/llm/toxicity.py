"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Examples are a bounded sample of labelled texts. Terms are all their words and
word beginnings (which catch inflected forms). A term's TF-IDF weight is
multiplied by how unevenly the labels share it, so that a rare insult is not
drowned by the subject of a text, but every term counts.

The examples' vectors form an inverted index. Rare terms are summed from their
postings; frequent terms lie in a dense matrix, which is multiplied with many
texts at once. Every example is compared, so the nearest ones found are exact.
They vote with their similarity, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import saved
from .hashing import SMALL_CHUNK_BYTES, chunks, split_words
from .similarity_join import set_digests, shingle_sets

# Labelled texts used per class at most, on average: the sample is drawn by a hash of the id.
EXAMPLES_PER_CLASS = 4_000
NEIGHBOURS = 15
# The most frequent terms, whose weights lie in a dense matrix.
DENSE_TERMS = 4_096
# Texts that are multiplied with the matrix at once.
BLOCK_DOCS = 512
# Postings of rare terms that are summed at once: few enough to stay in the processor's cache.
POSTINGS_AT_ONCE = 60_000
PREFIXES = (4, 5, 6)
# Added to the label part of every term's weight, so that terms that both classes share alike count too.
LEAST_LIFT = 0.1
# Weight of the share of toxic texts overall against one neighbour's vote.
PRIOR_WEIGHT = 0.5

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[97:123] = False
_SEPARATORS[128:] = False


class Examples(NamedTuple):
    """Labelled vectors as an inverted index; its size depends on the number of examples and their length.

    ``terms`` are sorted fingerprints, ``numbers`` their places by falling
    frequency, by which ``weights`` and ``offsets`` (into ``docs`` and
    ``values``) go.
    """

    terms: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    values: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    base_rate: float
    silent_rate: float


def _terms(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last + 1, text number, term) for all terms of each text, repeats included."""
    for lo, hi in chunks(texts, SMALL_CHUNK_BYTES):
        words = split_words(texts[lo:hi], lower=True, separators=_SEPARATORS, prefix_bytes=PREFIXES)
        own = np.repeat(np.arange(hi - lo), np.diff(words.offsets))
        # a word shorter than a beginning has none of that length
        fits = [words.end - words.begin >= n for n in PREFIXES]
        term = np.concatenate([words.hashes, *(p[f] for p, f in zip(words.prefixes, fits))])
        doc = np.concatenate([own, *(own[f] for f in fits)])
        yield lo, hi, doc, term


def _distinct(doc: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])])) if len(doc) else np.empty(0, int)
    return doc[first], term[first], np.diff(np.append(first, len(doc)))


def _distinct_numbers(doc: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_distinct``, for terms given by number: text and term fit into one value, which sorts faster."""
    both = np.sort((doc.astype(np.int64) << 32) | number)
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.empty(0, int)
    return both[first] >> 32, both[first] & 0xFFFFFFFF, np.diff(np.append(first, len(both)))


def fit_examples(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> Examples:
    """Draw the examples and index them.

    ``labels`` has (doc_id, toxic) with toxic 1 or 0; rows with null in either
    are ignored. About ``per_class`` texts of each class are used; of texts
    of a class with the same three-word runs, one. Without examples, every text gets the
    same score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {t: min(1.0, per_class / counts[t]) for t in counts}
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000))
    chosen = labels.where(place < F.when(F.col("toxic") == 1, share.get(1, 0) * 1e6).otherwise(share.get(0, 0) * 1e6))
    base_rate = counts.get(1, 0) / max(1, sum(counts.values()))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text with a digest of its whole set of three-word runs; a text without words is like no other."""
        for batch in batches:
            digest = batch["doc_id"].to_numpy().copy()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), 3):
                worded = np.flatnonzero(np.diff(offsets))
                digest[lo + worded] = set_digests(grams, offsets)[worded]
            yield batch.assign(digest=digest)

    # The sample's ids are bounded by the setting, so they are sent to the texts and not the texts to them.
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(signed, "doc_id long, text string, toxic int, digest long"))
    texts = texts.groupBy("digest", "toxic").agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("t")).select("t.*", "toxic")
    texts = saved(texts)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi, doc, term in _terms(batch["text"].tolist()):
                doc, term, count = _distinct(doc, term)
                cuts = np.searchsorted(doc, np.arange(hi - lo + 1))
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[lo:hi], "toxic": batch["toxic"].to_numpy()[lo:hi],
                                    "terms": [term[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                                    "counts": [count[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    # Row by row into flat buffers, so that the driver never holds the examples twice.
    kept, silent, lengths, term_bytes, count_bytes = [], [], [], bytearray(), bytearray()
    for r in texts.mapInPandas(counted, "doc_id long, toxic int, terms binary, counts binary").orderBy("doc_id").toLocalIterator():
        if r["terms"]:
            kept.append((r["doc_id"], r["toxic"]))
            lengths.append(len(r["terms"]) // 8)
            term_bytes += r["terms"]
            count_bytes += r["counts"]
        else:
            silent.append(r["toxic"])
    vote = {t: 1 / share[t] for t in share}
    silent_votes = [sum(vote[t] for s in silent if s == t) for t in (0, 1)]
    ids, toxic = np.array([i for i, _ in kept], dtype=np.int64), np.array([t for _, t in kept], dtype=float)
    doc = np.repeat(np.arange(len(kept), dtype=np.int32), lengths)
    value = np.log(np.frombuffer(count_bytes, dtype=np.int32), dtype=np.float32) + np.float32(1)
    all_terms = np.frombuffer(term_bytes, dtype=np.uint64)
    terms = np.unique(all_terms)
    term = np.searchsorted(terms, all_terms).astype(np.int32)
    del all_terms, term_bytes, count_bytes

    in_all = np.bincount(term, minlength=len(terms))
    numbers = np.empty(len(terms), dtype=np.int32)
    numbers[np.argsort(-in_all, kind="stable")] = np.arange(len(terms))
    term, in_all = numbers[term], -np.sort(-in_all)
    in_toxic = np.bincount(term, toxic[doc], len(terms))
    n1 = toxic.sum()
    lift = np.log((in_toxic + 0.5) / (n1 + 1)) - np.log((in_all - in_toxic + 0.5) / (len(toxic) - n1 + 1))
    weights = (np.log(1 + len(toxic) / in_all) * (np.abs(lift) + LEAST_LIFT)).astype(np.float32)
    value *= weights[term]
    value /= np.sqrt(np.bincount(doc, value ** 2, len(toxic)))[doc]

    # Examples go by their most frequent terms; that order settles ties between equally near ones.
    starts = np.searchsorted(doc, np.arange(len(toxic) + 1))
    place = np.array(sorted(range(len(toxic)), key=lambda i: np.sort(term[starts[i]:starts[i + 1]])[:64].tolist()), dtype=np.int64)
    moved = np.empty(len(toxic), dtype=np.min_scalar_type(max(len(toxic), 1)))
    moved[place] = np.arange(len(toxic))
    doc = moved[doc]
    by_term = np.lexsort((doc, term))
    return Examples(terms, numbers, weights, np.append(0, np.cumsum(in_all)), doc[by_term], value[by_term], ids[place], toxic[place],
                    np.array([vote[t] for t in toxic[place]], dtype=float), base_rate,
                    (silent_votes[1] + base_rate) / (sum(silent_votes) + 1))


def _lookup(terms: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from fingerprints to (which of them are in the sorted ``terms``, their places there).

    Fingerprints are spread evenly, so their first bits lead to within a few places.
    """
    bits = len(terms).bit_length() + 1
    shift = np.uint64(64 - bits)
    starts = np.append(np.searchsorted(terms, np.arange(1 << bits, dtype=np.uint64) << shift), len(terms)).astype(np.int32)

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = (wanted >> shift).astype(np.int64)
        at, end = starts[first], starts[first + 1]
        place = np.full(len(wanted), -1, dtype=np.int32)
        open_ = np.flatnonzero(at < end)
        at, end = at[open_], end[open_]
        while len(open_):
            hit = terms[at] == wanted[open_]
            place[open_[hit]] = at[hit]
            more = ~hit & (at + 1 < end)
            open_, at, end = open_[more], at[more] + 1, end[more]
        known = np.flatnonzero(place >= 0)
        return known, place[known]

    return find


def _vectors(texts: list[str | None], examples: Examples) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Unit vectors over the examples' terms: (first, last + 1, text number, term number, weight) per chunk."""
    lookup = _lookup(examples.terms)
    for lo, hi, doc, term in _terms(texts):
        known, at = lookup(term)
        doc, number, count = _distinct_numbers(doc[known], examples.numbers[at])
        weight = (1 + np.log(count)) * examples.weights[number] if len(number) else np.empty(0)
        norm = np.sqrt(np.bincount(doc, weight ** 2, hi - lo))
        yield lo, hi, doc, number, (weight / norm[doc]).astype(np.float32)


class Index:
    """Finds the nearest examples of many texts at once."""

    def __init__(self, examples: Examples):
        self.examples = examples
        self.n_dense = min(DENSE_TERMS, len(examples.terms))
        last = examples.offsets[self.n_dense]
        self.dense = np.zeros((self.n_dense, len(examples.doc_ids)), dtype=np.float32)
        self.dense[np.repeat(np.arange(self.n_dense), np.diff(examples.offsets[:self.n_dense + 1])), examples.docs[:last]] = examples.values[:last]

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(text number, its k examples with the largest cosine, their cosines) for each text that has terms.

        Cosines are rounded to five decimals; ties go to the smaller example.
        """
        new = np.diff(text, prepend=-1) != 0
        first, names = np.append(np.flatnonzero(new), len(text)), text[new]
        own = np.cumsum(new) - 1
        for a in range(0, len(names), BLOCK_DOCS):
            b = min(a + BLOCK_DOCS, len(names))
            part = slice(first[a], first[b])
            found, best, cosines = self._compare(own[part] - a, term[part], weight[part], b - a, k)
            ends = np.searchsorted(found, np.arange(b - a + 1))
            for i in range(b - a):
                nearest = slice(ends[i], min(ends[i] + k, ends[i + 1]))
                yield int(names[a + i]), best[nearest], cosines[nearest]

    def _compare(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, example, cosine) for the k nearest examples of each text, and any that may tie with them, nearest first."""
        examples, n_docs = self.examples, len(self.examples.doc_ids)
        frequent = term < self.n_dense
        query = np.zeros((n, self.n_dense), dtype=np.float32)
        query[text[frequent], term[frequent]] = weight[frequent]
        sums = query @ self.dense

        text, term, weight = text[~frequent], term[~frequent], weight[~frequent]
        length = examples.offsets[term + 1] - examples.offsets[term]
        ends = np.searchsorted(text, np.arange(n + 1))
        group = np.append(0, np.cumsum(length))[ends[:-1]] // POSTINGS_AT_ONCE
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), n)
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = slice(ends[a], ends[b])
            count = length[part]
            at = np.arange(count.sum()) + np.repeat(examples.offsets[term[part]] - np.cumsum(count) + count, count)
            cell = np.repeat((text[part] - a) * n_docs, count) + examples.docs[at]
            sums[a:b] += np.bincount(cell, examples.values[at] * np.repeat(weight[part], count), (b - a) * n_docs).reshape(b - a, n_docs)
        # Cosines are rounded to five decimals, so that ties are settled; 0 is not near.
        text, best = np.nonzero(sums >= np.maximum(_kth_largest(sums, k) - 1e-5, 5e-6)[:, None])
        cosine = np.rint(sums[text, best] * 1e5).astype(np.int64)
        order = np.lexsort((best, -cosine, text))
        order = order[cosine[order] > 0]
        return text[order], best[order], cosine[order] / 1e5


def _kth_largest(rows: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, 0 in shorter rows."""
    at = rows.shape[1] - k
    return np.partition(rows, at, axis=1)[:, at] if at >= 0 else np.zeros(len(rows), dtype=rows.dtype)


def toxicity(examples: Examples, k: int = NEIGHBOURS) -> Callable[[Column | str], Column]:
    """A column function: text to struct<score, neighbours, similarities>.

    ``score`` is from 0 to 1: the similarity-weighted share of toxic votes,
    drawn towards the overall share when little is near. A text that shares no
    term with any example, such as a null or empty one, gets the share of toxic
    texts among labelled texts without words, and no neighbours.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = Index(examples)
        for batch in batches:
            # Copies are scored once.
            copy_of, texts = pd.factorize(batch.fillna(""))
            n = len(texts)
            scores = np.full(n, examples.silent_rate)
            ids: list[list[int]] = [[] for _ in range(n)]
            similarities: list[list[float]] = [[] for _ in range(n)]
            for lo, _, text, term, weight in _vectors(texts.tolist(), examples):
                for i, best, near in index.nearest(text, term, weight, k):
                    votes = near * examples.votes[best]
                    scores[lo + i] = ((votes * examples.toxic[best]).sum() + PRIOR_WEIGHT * examples.base_rate) / (votes.sum() + PRIOR_WEIGHT)
                    ids[lo + i], similarities[lo + i] = examples.doc_ids[best].tolist(), near.tolist()
            yield pd.DataFrame({"score": scores[copy_of], "neighbours": [ids[i] for i in copy_of], "similarities": [similarities[i] for i in copy_of]})

    return F.pandas_udf(score, "score double, neighbours array<long>, similarities array<double>")
