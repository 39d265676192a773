"""Repeated passages, found by parsing each document into factors of earlier text.

Relative Lempel-Ziv parsing writes a document as a list of factors: stretches
that occur word for word in reference text, each given by its source and its
length. Here the reference of a document is everything before it (documents
with a smaller id, and its own earlier words), so a long factor is a passage
that can go.

The reference is indexed in blocks. A phrase of ``window`` words belongs to the
block that its smallest 8-word piece points to, wherever the phrase stands, so
one block sees every copy of it and no document has to visit the other blocks.
A block keeps the earliest place of each phrase. Back in the document, phrases
whose sources follow each other join into one factor; where a factor ends, the
phrases across its boundary are looked up as well, so no repeated phrase that
straddles two factors is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import block_count, by_block, groups, pack, text_bytes, unpack
from .hashing import chunks, gram_hashes, mix, split_words

WINDOW = 20
PIECE = 8
# Text whose phrases one index block holds; a task keeps about 15 times as much in memory.
BLOCK_BYTES = 12_000_000
# With the block number, 56 bits tell phrases apart.
PHRASE_BYTES = 7

FACTORS = "doc_id long, start int, length int, source_id long, source_start int"


def _smallest_in_run(values: np.ndarray, run: int) -> np.ndarray:
    """Smallest value of each ``run`` neighbours, by doubling."""
    out, have = values, 1
    while have * 2 <= run:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    extra = run - have
    return np.minimum(out[:len(out) - extra], out[extra:]) if extra else out


def _phrase_starts(offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a phrase fits into its document, and the document of each."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[doc], doc


def _factor_rows(doc_id, start, source_id, source_start, window: int) -> pd.DataFrame:
    """Join repeated phrases whose sources follow each other; input is ordered by document and start."""
    if not len(start):
        return pd.DataFrame({"doc_id": [], "start": [], "length": [], "source_id": [], "source_start": []})
    follows = ((doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1] + 1)
               & (source_id[1:] == source_id[:-1]) & (source_start[1:] == source_start[:-1] + 1))
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    phrases = np.diff(np.append(first, len(start)))
    return pd.DataFrame({"doc_id": doc_id[first], "start": start[first], "length": phrases + window - 1,
                         "source_id": source_id[first], "source_start": source_start[first]})


def find_factors(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Factors of at least ``window`` words that also occur earlier.

    Returns (doc_id, start, length, source_id, source_start), positions in
    words from 0. Every repeated phrase of ``window`` words lies inside one
    row; the rows of a document may overlap. Null and short texts have none.
    ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    n_blocks = block_count(text_bytes(docs), block_bytes)
    piece = min(PIECE, window)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells of phrases for the index; repeats within a chunk are settled here, so a phrase
        that fills a third of the corpus sends one row per chunk to its block."""
        for batch in batches:
            batch = batch.sort_values("doc_id")
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for lo, hi in chunks(texts):
                words = split_words(texts[lo:hi])
                at, doc = _phrase_starts(words.offsets, window)
                if not len(at):
                    continue
                phrase = gram_hashes(words.hashes, window)[at]
                smallest = _smallest_in_run(gram_hashes(words.hashes, piece), window - piece + 1)[at]
                block = ((mix(smallest) >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)
                doc_id, start = ids[lo + doc], at - words.offsets[doc]
                _, first, inverse = np.unique(phrase, return_index=True, return_inverse=True)
                source = first[inverse]
                again = np.flatnonzero(source != np.arange(len(source)))
                local = _factor_rows(doc_id[again], start[again], doc_id[source[again]], start[source[again]], window)
                if len(local):
                    yield pd.DataFrame({"block": [int(ids[lo] % n_blocks)], "first_id": [ids[lo]], "known": [True],
                                        "phrases": [b""], "doc_ids": [pack(local["doc_id"].to_numpy())],
                                        "starts": [pack(local["start"].to_numpy())],
                                        "lengths": [pack(local["length"].to_numpy())],
                                        "source_ids": [pack(local["source_id"].to_numpy())],
                                        "source_starts": [pack(local["source_start"].to_numpy())]})
                new = np.sort(first)
                new = new[np.argsort(block[new], kind="stable")]
                cuts = np.searchsorted(block[new], np.arange(n_blocks + 1))
                used = np.flatnonzero(np.diff(cuts))
                # neighbours in a document mostly share a block: only the first of each run carries its place
                rows = []
                for b in used:
                    own = new[cuts[b]:cuts[b + 1]]
                    run = np.flatnonzero(np.concatenate([[True], (np.diff(own) != 1) | (np.diff(doc[own]) != 0)]))
                    rows.append((int(b), ids[lo], False, pack(phrase[own], PHRASE_BYTES), pack(doc_id[own[run]]),
                                 pack(start[own[run]], 4), pack(np.diff(np.append(run, len(own))), 4), b"", b""))
                yield pd.DataFrame(rows, columns=["block", "first_id", "known", "phrases", "doc_ids", "starts",
                                                  "lengths", "source_ids", "source_starts"])

    def earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, cells in groups(batches, "block"):
            for row in cells[cells["known"]].itertuples():
                yield pd.DataFrame({"doc_id": unpack([row.doc_ids]), "start": unpack([row.starts]),
                                    "length": unpack([row.lengths]), "source_id": unpack([row.source_ids]),
                                    "source_start": unpack([row.source_starts])})
            cells = cells[~cells["known"]]
            if not len(cells):
                continue
            phrase = unpack(cells["phrases"].tolist(), PHRASE_BYTES, "<u8")
            run_doc, run_start = unpack(cells["doc_ids"].tolist()), unpack(cells["starts"].tolist(), 4)
            run_length = unpack(cells["lengths"].tolist(), 4)
            begins = np.cumsum(run_length) - run_length
            order = np.lexsort((run_start, run_doc))
            lengths = run_length[order]
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            phrase = phrase[np.repeat(begins[order], lengths) + within]
            doc_id, start = np.repeat(run_doc[order], lengths), np.repeat(run_start[order], lengths) + within
            by_phrase = np.argsort(phrase, kind="stable")
            ordered = phrase[by_phrase]
            new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            source = np.empty(len(phrase), dtype=np.int64)
            source[by_phrase] = by_phrase[np.flatnonzero(new)][np.cumsum(new) - 1]
            again = np.flatnonzero(source != np.arange(len(source)))
            yield _factor_rows(doc_id[again], start[again], doc_id[source[again]], start[source[again]], window)

    cells = docs.mapInPandas(phrases, "block int, first_id long, known boolean, phrases binary, doc_ids binary, "
                                      "starts binary, lengths binary, source_ids binary, source_starts binary")
    return by_block(cells, n_blocks, "block", "first_id", "known").mapInPandas(earliest, FACTORS)


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the words that a repeated phrase covers.

    Returns (doc_id, text, n_words, n_removed). A document that loses nothing
    keeps its text as it is; otherwise the kept words are joined by single
    spaces. The first copy of a passage always stays. A null text stays null
    and has no words.
    """
    spans = (find_factors(docs, window, block_bytes).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            n_words, n_removed = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            starts, lengths = batch["starts"].tolist(), batch["lengths"].tolist()
            for lo, hi in chunks(texts):
                words = split_words(texts[lo:hi])
                n_words[lo:hi] = np.diff(words.offsets)
                for i in range(lo, hi):
                    if starts[i] is None:
                        continue
                    first, last = words.offsets[i - lo], words.offsets[i - lo + 1]
                    change = np.zeros(last - first + 1, dtype=np.int64)
                    np.add.at(change, np.asarray(starts[i]), 1)
                    np.add.at(change, np.asarray(starts[i]) + np.asarray(lengths[i]), -1)
                    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0) + first
                    n_removed[i] = last - first - len(keep)
                    texts[i] = b" ".join([words.data[b:e] for b, e in zip(words.begin[keep].tolist(), words.end[keep].tolist())]
                                         ).decode("utf-8", "surrogatepass")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": pd.Series(texts, index=batch.index, dtype=object),
                                "n_words": n_words, "n_removed": n_removed})

    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInPandas(cut, "doc_id long, text string, n_words long, n_removed long"))

