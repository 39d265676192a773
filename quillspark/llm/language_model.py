"""A hashed maximum-entropy language model: how likely is a text, given the corpus?

A word's probability is that of its class after the words before it, times its
share of the class (class-factored softmax). Classes come from the form of a
word, its last letters, grouped by the short words around such forms, which
mostly separates languages. The class softmax has three hashed features: the
form of the word before (bigram), of the one before that (skip), and the two
classes before together (trigram).

Feature weights are trained by gradient updates. Each update uses another part
of the training texts: tasks sum observed minus expected class counts per
feature, and only these sums, of fixed size, come to the driver. Word counts
grow with the corpus; they stay in blocks by word, and the texts' distinct
words are sent there to be looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import block_count, by_block, groups, pack, partition_count, saved, text_bytes, unpack
from .hashing import Words, chunks, mix, split_words

# Word forms, contexts by which forms are grouped, and classes (the last one is the end of a text).
FORMS = 2_048
CONTEXTS = 64
CLASSES = 64
PAIRS = 4_096
UPDATES = 4
STEP = 0.45
# Text whose documents, or whose words, one block holds.
BLOCK_BYTES = 12_000_000
END = np.uint64(0x5DEECE66D)
TOKENS_AT_ONCE = 50_000
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1_500_000


class Model(NamedTuple):
    """Weights of fixed size, and totals of the training tokens."""

    classes: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_words: int
    unknown: float


def block_starts(n_blocks: int) -> np.ndarray:
    """The smallest fingerprint of each block of words."""
    return np.array([(b << 64) // n_blocks for b in range(n_blocks)], dtype=np.uint64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint, form, document offsets) of all tokens: the words of each text, then its end."""
    n_docs = len(words.offsets) - 1
    data = np.frombuffer(words.data, dtype=np.uint8).astype(np.int64)
    length = words.end - words.begin
    last = sum(data[np.maximum(words.end - i, words.begin)] * m for i, m in ((1, 1), (2, 257), (3, 66_049)))
    form = (mix((last + (length <= 3) * 91_733_729).astype(np.uint64)) >> np.uint64(20)).astype(np.int64) % (FORMS - 1)
    at = words.offsets[1:]
    return np.insert(words.hashes, at, END), np.insert(form, at, FORMS - 1), words.offsets + np.arange(n_docs + 1)


def _before(values: np.ndarray, offsets: np.ndarray, steps: int, start: int) -> np.ndarray:
    """The value ``steps`` tokens earlier in the same text, or ``start``."""
    out = np.full(len(values), start, dtype=np.int64)
    out[steps:] = values[:-steps] if steps else values
    for i in range(steps):
        first = offsets[:-1] + i
        out[first[first < offsets[1:]]] = start
    return out


def _features(form: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Three weight rows for each token."""
    one, two = _before(form, offsets, 1, FORMS - 1), _before(form, offsets, 2, FORMS - 1)
    return np.stack([one, FORMS + two, 2 * FORMS + classes[two] * CLASSES + classes[one]])


def _probabilities(features: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> np.ndarray:
    score = weights[features[0]] + weights[features[1]] + weights[features[2]] + bias
    score -= score.max(axis=1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(axis=1, keepdims=True)
    return score


def _group_forms(around: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Class of each form: frequent forms get their own, the others are grouped by what stands around them."""
    classes = np.zeros(FORMS, dtype=np.int64)
    own = np.argsort(-size[:-1], kind="stable")[:CLASSES // 2]
    rest = np.setdiff1d(np.arange(FORMS - 1), own)
    profile = np.sqrt((around[rest] + around.sum(axis=0) / max(1, around.sum())) / (around[rest].sum(axis=1, keepdims=True) + 1))
    n = CLASSES - 1 - len(own)
    centres = profile[np.argsort(-size[rest], kind="stable")[:n]]
    for _ in range(20):
        nearest = np.argmax(profile @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for i in range(n):
            if (nearest == i).any():
                centres[i] = np.average(profile[nearest == i], axis=0, weights=size[rest][nearest == i] + 1)
    classes[own], classes[rest], classes[FORMS - 1] = np.arange(len(own)), len(own) + nearest, CLASSES - 1
    return classes


def fit(docs: DataFrame, block_bytes: int = BLOCK_BYTES, updates: int = UPDATES) -> tuple[Model, DataFrame]:
    """The model and the saved word counts (block, words, counts, ...) of training texts (doc_id, text)."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = block_count(text_bytes(docs), block_bytes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        around, size = np.zeros((FORMS, CONTEXTS), dtype=np.int64), np.zeros(FORMS, dtype=np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, inverse = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(inverse, np.concatenate([c for _, c in held])).astype(np.int64)

        def cells() -> pd.DataFrame:
            words, counts = merged()
            cuts = np.append(np.searchsorted(words, block_starts(n_blocks)), len(words))
            used = np.flatnonzero(np.diff(cuts))
            return pd.DataFrame({"block": used, "words": [pack(words[cuts[b]:cuts[b + 1]]) for b in used],
                                 "counts": [pack(counts[cuts[b]:cuts[b + 1]]) for b in used], "forms": b""})

        for batch in batches:
            texts = batch["text"].tolist()
            for lo, hi in chunks(texts):
                words, form, offsets = _tokens(split_words(texts[lo:hi], lower=True))
                held.append(np.unique(words, return_counts=True))
                size += np.bincount(form, minlength=FORMS)
                short = form % CONTEXTS
                for steps in (1, 2):
                    before = _before(short, offsets, steps, 0)
                    around += np.bincount(form * CONTEXTS + before, minlength=FORMS * CONTEXTS).reshape(FORMS, CONTEXTS)
                if sum(len(w) for w, _ in held) > 2 * HELD_WORDS:
                    held = [merged()]
                    if len(held[0][0]) > HELD_WORDS:
                        yield cells()
                        held = []
        if held:
            yield cells()
        if size.any():
            yield pd.DataFrame({"block": [-1], "words": b"", "counts": b"",
                                "forms": [np.concatenate([around.reshape(-1), size]).tobytes()]})

    raw = saved(docs.mapInPandas(count, "block int, words binary, counts binary, forms binary"))

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in groups(batches, "block"):
            words, inverse = np.unique(unpack(rows["words"].tolist(), 8, "<u8"), return_inverse=True)
            counts = np.bincount(inverse, unpack(rows["counts"].tolist())).astype(np.int64)
            yield pd.DataFrame({"block": [block], "words": [pack(words)], "counts": [pack(counts)], "n": [counts.sum()],
                                "distinct": [len(words)], "once": [(counts == 1).sum()], "n_blocks": n_blocks})

    counts = saved(by_block(raw.where("block >= 0"), n_blocks, "block")
                   .mapInPandas(total, "block int, words binary, counts binary, n long, distinct long, once long, n_blocks int"))
    n_tokens, n_words, once = (x or 0 for x in counts.agg(F.sum("n"), F.sum("distinct"), F.sum("once")).first())

    def summed(rows: DataFrame, column: str, dtype: type, length: int) -> np.ndarray:
        """Sum arrays of fixed size, in two steps so that the driver sees few of them."""
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = np.zeros(length, dtype=dtype)
            for batch in batches:
                for cell in batch[column]:
                    out += np.frombuffer(cell, dtype=dtype)
            yield pd.DataFrame({column: [out.tobytes()]})
        parts = rows.select(column).repartition(8).mapInPandas(add, f"{column} binary").collect()
        return sum((np.frombuffer(r[0], dtype=dtype) for r in parts), np.zeros(length, dtype=dtype))

    forms = summed(raw.where("block < 0"), "forms", np.int64, FORMS * (CONTEXTS + 1))
    around, size = forms[:FORMS * CONTEXTS].reshape(FORMS, CONTEXTS), forms[FORMS * CONTEXTS:]
    classes = _group_forms(around.astype(float), size)
    mass = np.bincount(classes, size, CLASSES)
    bias = np.log((mass + 0.5) / (mass.sum() + 0.5 * CLASSES)).astype(np.float32)
    weights = np.zeros((2 * FORMS + PAIRS, CLASSES), dtype=np.float32)

    for update in range(updates):
        def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, expected = np.zeros(weights.size), np.zeros(weights.shape)
            for batch in batches:
                texts = batch["text"].tolist()
                for lo, hi in chunks(texts):
                    _, form, offsets = _tokens(split_words(texts[lo:hi], lower=True))
                    features, target = _features(form, offsets, classes), classes[form]
                    for a in range(0, len(form), TOKENS_AT_ONCE):
                        some = features[:, a:a + TOKENS_AT_ONCE]
                        probability = _probabilities(some, bias, weights)
                        for rows in some:
                            seen += np.bincount(rows * CLASSES + target[a:a + TOKENS_AT_ONCE], minlength=weights.size)
                            order = np.argsort(rows, kind="stable")
                            first = np.flatnonzero(np.diff(rows[order], prepend=-1))
                            expected[rows[order[first]]] += np.add.reduceat(probability[order], first, axis=0)
            yield pd.DataFrame({"sums": [np.concatenate([seen, expected.reshape(-1)]).astype(np.float32).tobytes()]})

        part = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(updates)) == update)
        sums = summed(part.mapInPandas(gradient, "sums binary"), "sums", np.float32, 2 * weights.size)
        seen, expected = sums[:weights.size].reshape(weights.shape), sums[weights.size:].reshape(weights.shape)
        # the gradient, scaled by the counts behind it
        weights = weights + STEP * 2 * (seen - expected) / (seen + expected + 4)
    unknown = min(0.5, max(once, 1) / max(n_tokens, 2))
    return Model(classes, bias, weights, mass, n_tokens, n_words, unknown), counts


def score(docs: DataFrame, model: Model, counts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document, scores as log10 probabilities.

    ``base_score`` uses word counts alone, with one added to each. Both treat
    all words that training texts lack as one word. A null or empty text has
    one token, its end. ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_word_blocks = counts.agg(F.max("n_blocks")).first()[0] or 1
    n_blocks = block_count(text_bytes(docs), block_bytes)
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")).repartition(partition_count(n_blocks), "block")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                texts = rows["text"].tolist()
                own = [np.unique(_tokens(split_words(texts[lo:hi], lower=True))[0]) for lo, hi in chunks(texts)]
                words = np.unique(np.concatenate(own))
                cuts = np.append(np.searchsorted(words, block_starts(n_word_blocks)), len(words))
                used = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({"word_block": used, "block": block, "words": [pack(words[cuts[b]:cuts[b + 1]]) for b in used],
                                    "counts": None})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = own = np.empty(0, dtype=np.int64)
        current = None
        for batch in batches:
            for row in batch.itertuples():
                if row.word_block != current:
                    current, words = row.word_block, np.empty(0, dtype=np.uint64)
                if row.block < 0:
                    words, own = unpack([row.words], 8, "<u8"), unpack([row.counts])
                    continue
                asked = unpack([row.words], 8, "<u8")
                if len(words):
                    at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
                    known = words[at] == asked
                    if known.any():
                        yield pd.DataFrame({"block": [row.block], "words": [pack(asked[known])], "counts": [pack(own[at[known]])]})

    def rate(key: tuple, texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        words, counted = unpack(known["words"].tolist(), 8, "<u8"), unpack(known["counts"].tolist())
        order = np.argsort(words)
        words, counted = np.append(words[order], np.uint64(2 ** 64 - 1)), np.append(counted[order], 0)
        ids, texts, out = texts["doc_id"].to_numpy(), texts["text"].tolist(), []
        base = np.log10(model.n_tokens + model.n_words + 1)
        for lo, hi in chunks(texts):
            tokens, form, offsets = _tokens(split_words(texts[lo:hi], lower=True))
            at = np.searchsorted(words, tokens)
            count = np.where(words[at] == tokens, counted[at], 0)
            features, target = _features(form, offsets, model.classes), model.classes[form]
            likely = np.concatenate([_probabilities(features[:, a:a + TOKENS_AT_ONCE], model.bias, model.weights)[
                np.arange(len(target[a:a + TOKENS_AT_ONCE])), target[a:a + TOKENS_AT_ONCE]]
                for a in range(0, len(target), TOKENS_AT_ONCE)]).astype(float)
            share = likely * np.maximum(count, 1) / np.maximum(model.mass[target], 1)
            logs = np.where(count > 0, np.log10((1 - model.unknown) * share), np.log10(model.unknown))
            sums = lambda x: np.add.reduceat(x, offsets[:-1])
            out.append(pd.DataFrame({"doc_id": ids[lo:hi], "n_tokens": np.diff(offsets), "n_known": sums((count > 0).astype(np.int64)),
                                     "base_score": sums(np.log10(count + 1) - base), "score": sums(logs)}))
        return pd.concat(out)

    asked = placed.mapInPandas(ask, "word_block int, block int, words binary, counts binary")
    stored = counts.select(F.col("block").alias("word_block"), F.lit(-1).alias("block"), "words", "counts")
    answers = by_block(asked.unionByName(stored), n_word_blocks, "word_block", "block").mapInPandas(
        answer, "block int, words binary, counts binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        rate, "doc_id long, n_tokens long, n_known long, base_score double, score double")
