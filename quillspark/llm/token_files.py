"""Token files compressed with a grammar per shard, readable from any document or token on.

Re-Pair compression replaces frequent pairs of neighbouring ids by new symbols
(nonterminals), again and again. Here each round replaces all pairs that are
frequent enough at once, until none is left. A shard stores its symbols, the two symbols behind
each nonterminal, how many ids each nonterminal stands for, and where each
document begins, so a reader finds any id without decoding what comes before.

A token file is a Parquet folder with one row per shard, shards and the
documents in them in ascending doc_id order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import block_count, pack, partition_count, text_bytes, unpack
from .hashing import chunks
from .tokenizer_files import encoder, share_file

END_ID = 1
# Text per partition of a token file, and ids per shard.
PARTITION_BYTES = 32_000_000
SHARD_IDS = 1_000_000
RULES_PER_ROUND = 8_192
# A pair must save more than the rule that it costs.
LEAST_PAIRS = 24
# Counters for pairs: a power of two.
SLOTS = 1 << 18
SYMBOL_BYTES = 3

SHARD = ("part int, first_id long, ids_before long, n_ids long, doc_ids binary, doc_lengths binary, "
         "doc_symbols binary, n_base int, rules binary, rule_lengths binary, symbols binary")


class Grammar(NamedTuple):
    """``rules[i]`` are the two symbols behind symbol ``n_base + i``; ``lengths[i]`` is how many ids it stands for."""

    n_base: int
    rules: np.ndarray
    lengths: np.ndarray


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The counter of each pair."""
    pair = left.astype(np.int64) << 24 | right
    return (pair * np.int64(0x9E3779B97F4A7C1) >> 30 & (SLOTS - 1)).astype(np.int32)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """(symbols, symbols per document, grammar) of documents that end before positions ``ends``; no pair crosses an end.

    Pairs are counted once. Each round replaces frequent pairs and corrects
    the counts around them, until no pair found is frequent any more.
    """
    n_base = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.int32)
    last = np.zeros(len(ids), dtype=bool)
    last[ends[ends > 0] - 1] = True
    last[-1:] = True
    rules, lengths = [], np.ones(n_base, dtype=np.int64)
    # the pair from each place on; the extra counter, for places without a pair, stays at 0
    slot = np.append(_slots(symbols[:-1], symbols[1:]), np.int32(SLOTS))[:len(ids)]
    slot[last] = SLOTS
    counts = np.bincount(slot, minlength=SLOTS + 1)
    counts[SLOTS] = 0
    is_frequent, number = np.zeros(SLOTS + 1, dtype=bool), np.zeros(SLOTS + 1, dtype=np.int32)
    random = np.random.default_rng(len(ids))
    while True:
        frequent = np.flatnonzero(counts >= LEAST_PAIRS)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:RULES_PER_ROUND]]
        is_frequent[frequent] = True
        places = np.flatnonzero(is_frequent[slot])
        is_frequent[frequent] = False
        number[frequent] = np.arange(len(frequent))
        own = number[slot[places]]
        pair = symbols[places].astype(np.int64) << 24 | symbols[places + 1]
        # pairs that share a counter: one occurrence picked at random stands for it, so most often the frequent pair
        chosen = np.full(len(frequent), -1, dtype=np.int64)
        first = int(random.integers(len(places) + 1))
        chosen[own[first:]] = pair[first:]
        chosen[own[:first]] = pair[:first]
        kept = chosen[own] == pair
        places, own = places[kept], own[kept]
        # of overlapping pairs, every other one
        run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        kept = (np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 0
        places, own = places[kept], own[kept]
        used = np.bincount(own, minlength=len(frequent)) >= LEAST_PAIRS
        kept = used[own]
        places, own, used = places[kept], own[kept], np.flatnonzero(used)
        if not len(used):
            break
        symbol = np.zeros(len(frequent), dtype=np.int32)
        symbol[used] = np.arange(len(used)) + len(lengths)
        rules.append(np.stack([chosen[used] >> 24, chosen[used] & 0xFFFFFF], axis=1))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        changed = np.zeros(len(symbols) + 1, dtype=bool)
        changed[places - 1] = changed[places] = changed[places + 1] = True
        np.subtract.at(counts, slot[changed[:-1]], 1)
        symbols[places] = symbol[own]
        last[places] = last[places + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[places + 1] = False
        symbols, last, slot = symbols[keep], last[keep], slot[keep]
        changed = np.flatnonzero(changed[:-1][keep])
        slot[changed] = np.where(last[changed], SLOTS, _slots(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)]))
        np.add.at(counts, slot[changed], 1)
        counts[SLOTS] = 0
    rules = np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.int64)
    return (symbols.astype(np.int64), np.diff(np.concatenate([[0], np.flatnonzero(last) + 1])),
            Grammar(n_base, rules, lengths[n_base:]))


def expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids behind the symbols."""
    body = grammar.rules.reshape(-1)
    while (nested := body >= grammar.n_base).any():
        at = np.cumsum(1 + nested) - (1 + nested)
        longer = np.empty(len(body) + int(nested.sum()), dtype=np.int64)
        longer[at[~nested]] = body[~nested]
        longer[at[nested]], longer[at[nested] + 1] = grammar.rules[body[nested] - grammar.n_base].T
        body = longer
    table = np.concatenate([np.arange(grammar.n_base), body])
    lengths = np.concatenate([np.ones(grammar.n_base, dtype=np.int64), grammar.lengths])
    offsets = np.cumsum(lengths) - lengths
    own = lengths[symbols]
    ends = np.cumsum(own)
    return table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[symbols] - (ends - own), own)]


def ids_between(symbols: np.ndarray, grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Ids start to stop (exclusive) of a symbol sequence: only the symbols that hold them are expanded."""
    lengths = np.where(symbols >= grammar.n_base, grammar.lengths[np.maximum(symbols - grammar.n_base, 0)]
                       if len(grammar.lengths) else 1, 1)
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[first] - lengths[first] if first < len(ends) else 0
    return expand(symbols[first:last], grammar)[start - skipped:stop - skipped]


def write_token_file(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document, append ``end_id``, and write a token file to the new folder ``path``.

    Null and empty texts consist of the end id alone. An existing folder is an error.
    """
    docs = docs.select("doc_id", "text")
    shared = share_file(docs.sparkSession, tokenizer)
    n_parts = partition_count(block_count(text_bytes(docs), PARTITION_BYTES))
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library, before, size = encoder(shared), 0, 0
        doc_ids: list[np.ndarray] = []
        packed: list[bytes] = []
        part = 0

        def shard() -> pd.DataFrame:
            lengths = np.fromiter((len(p) // 4 for p in packed), dtype=np.int64, count=len(packed))
            own = np.concatenate(doc_ids)
            symbols, doc_symbols, grammar = compress(np.frombuffer(b"".join(packed), dtype="<u4"), np.cumsum(lengths))
            return pd.DataFrame([(part, own[0], before, lengths.sum(), pack(own), pack(lengths, 4), pack(doc_symbols, 4),
                                  grammar.n_base, pack(grammar.rules.reshape(-1), SYMBOL_BYTES), pack(grammar.lengths, 4),
                                  pack(symbols, SYMBOL_BYTES))], columns=[c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            if not len(batch):
                continue
            part = batch["part"].iloc[0]
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for lo, hi in chunks(texts):
                new = [p + end for p in library.encode(texts[lo:hi])]
                doc_ids.append(ids[lo:hi])
                packed += new
                size += sum(map(len, new)) // 4
                if size >= SHARD_IDS:
                    yield shard()
                    before, size, doc_ids, packed = before + size, 0, [], []
        if packed:
            yield shard()

    (docs.repartitionByRange(n_parts, "doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id()).mapInPandas(shards, SHARD).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: (doc_id, start, ids), ids as packed little-endian uint32.

    ``start`` is the number of ids in all documents before. It is put together
    from the place in the shard, the place of the shard in its partition, and
    one total per partition.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    totals = sorted((r["part"], r["n"]) for r in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    base = dict(zip([p for p, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grammar = Grammar(row.n_base, unpack([row.rules], SYMBOL_BYTES).reshape(-1, 2), unpack([row.rule_lengths], 4))
                data = expand(unpack([row.symbols], SYMBOL_BYTES), grammar).astype("<u4").tobytes()
                ends = np.cumsum(unpack([row.doc_lengths], 4))
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = unpack([row.doc_ids])
                for lo in range(0, len(ends), 1000):
                    part = slice(lo, lo + 1000)
                    yield pd.DataFrame({"doc_id": doc_ids[part], "start": starts[part] + base[row.part] + row.ids_before,
                                        "ids": [data[4 * a:4 * b] for a, b in zip(starts[part].tolist(), ends[part].tolist())]})

    return shards.mapInPandas(documents, "doc_id long, start long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """(doc_id, ids) of a few documents of a token file: only their own symbols are expanded.

    Ids that the file lacks give no row.
    """
    wanted = np.unique(np.asarray(doc_ids, dtype=np.int64))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = unpack([row.doc_ids])
                at = np.flatnonzero(np.isin(own, wanted))
                if not len(at):
                    continue
                grammar = Grammar(row.n_base, unpack([row.rules], SYMBOL_BYTES).reshape(-1, 2), unpack([row.rule_lengths], 4))
                symbols, ends = unpack([row.symbols], SYMBOL_BYTES), np.cumsum(unpack([row.doc_symbols], 4))
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"doc_id": own[at], "ids": [expand(symbols[starts[i]:ends[i]], grammar).astype("<u4").tobytes()
                                                               for i in at]})

    shards = spark.read.schema(SHARD).parquet(path).where(F.col("first_id") <= int(wanted.max(initial=-2 ** 63)))
    return shards.mapInPandas(documents, "doc_id long, ids binary")
