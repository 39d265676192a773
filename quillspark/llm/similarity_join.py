"""Near-duplicate documents: an exact Jaccard join on word n-grams by vertical partitioning.

All n-grams have one global order (that of their fingerprints). The order is
cut into fragments, and every document's n-gram set is cut with it.

1. Candidates. Two sets that are similar enough differ in few n-grams, so with
   a few more fragments than that, at least one non-empty fragment is equal in
   both. How many fragments a pair needs depends on its sizes; documents are
   therefore cut once for their own size class and once for the next one.
   Documents that share an equal fragment meet in a group named after one of
   them.
   In a large corpus, most of them merely share a common phrase. Sketches of
   a few dozen bytes give a lower bound for the n-grams in which two sets
   differ, so these leave the group before whole sets are sent.
2. Overlaps. Within a group, fragment by fragment, a product of incidence
   matrices counts the n-grams that each pair shares there, and the partial
   counts are summed per pair. Large groups are cut into blocks, and every
   pair of blocks is its own task, so no group has to fit into one.

Documents with equal sets are one class; only its first document is compared.
Of the links in a task, only those that connect something new are kept, so the
output never grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import block_count, by_block, groups, pack, saved, text_bytes, unpack
from .components import connected_components
from .hashing import SMALL_CHUNK_BYTES, chunks, gram_hashes, mix, split_words

SHINGLE_WORDS = 5
# Similarity as a fraction in whole numbers, so that the threshold is exact.
THRESHOLD = (80, 100)
# Text whose fragments one index block holds.
BLOCK_BYTES = 40_000_000
# N-grams of the documents in one block of a group; a task compares two blocks.
GROUP_GRAMS = 600_000
# Documents in one block of a group: memory grows with the square of their number, however short they are.
GROUP_MEMBERS = 2_000
# The same for blocks of sketches, which are far smaller than the sets.
SKETCHED_GRAMS = 2_400_000
SKETCHED_MEMBERS = 4_000
LEAST_SKETCH_BITS = 64
# Bytes that are sent of a fragment's fingerprint and of a set's digest. Chance matches only add candidates.
SENT_BYTES = 6
# Comparisons that are sent to the texts; with more, the texts are sent to them.
TASKS_TO_BROADCAST = 500_000
# Rows of the overlap matrix that are judged at once.
ROWS_AT_ONCE = 256
# Columns of the incidence matrix that are counted at once.
FRAGMENT_COLUMNS = 2_048


def shingle_sets(texts: list[str | None], n: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct n-gram fingerprints of each text, in chunks (first text, values, offsets).

    A-Z are folded to lower case. A text with fewer than n words has its whole
    word sequence as its only n-gram; one without words has none.
    """
    for lo, hi in chunks(texts, SMALL_CHUNK_BYTES):
        words = split_words(texts[lo:hi], lower=True)
        counts = np.diff(words.offsets)
        fits = np.maximum(counts - n + 1, 0)
        doc = np.repeat(np.arange(hi - lo), fits)
        at = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits) + words.offsets[doc]
        grams = gram_hashes(words.hashes, n)[at] if len(at) else np.empty(0, dtype=np.uint64)
        for length in range(1, n):
            short = np.flatnonzero(counts == length)
            if len(short):
                own = gram_hashes(words.hashes, length)[words.offsets[short]]
                grams, doc = np.concatenate([grams, mix(own + np.uint64(length))]), np.concatenate([doc, short])
        order = np.argsort(grams)
        order = order[np.argsort(doc[order], kind="stable")]
        grams, doc = grams[order], doc[order]
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])]) if len(grams) else np.empty(0, bool)
        grams, doc = grams[new], doc[new]
        yield lo, grams, np.searchsorted(doc, np.arange(hi - lo + 1))


def set_digests(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Order-free digest of each set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def sketches(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bit field for each set, in which every n-gram flips the bit that it falls on.

    N-grams that two sets share cancel out: the fields differ in no more bits than the sets in n-grams. A
    field has one to two bits for each n-gram, a power of two; XOR of its halves is the field of half the length.
    """
    sizes = np.diff(offsets)
    n_bits = 1 << np.ceil(np.log2(np.maximum(sizes, LEAST_SKETCH_BITS))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(n_bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (mix(grams ^ np.uint64(0x2545F4914F6CDD1D)) & (n_bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    fields = np.packbits((np.bincount(starts[owner] + place, minlength=starts[-1]) & 1).astype(np.uint8)).tobytes()
    return [fields[a:b] for a, b in zip(starts[:-1] // 8, starts[1:] // 8)]


def plausible_groups(fields: list[bytes], sizes: np.ndarray, side: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """For each set, the first one of those that it may be linked with, directly or not, as far as sketches tell.

    ``side`` names the block of each set; with two blocks, only pairs between them count.
    """
    n, (t, one) = len(fields), threshold
    n_bits = np.array([len(f) * 8 for f in fields])
    near = np.zeros((n, n), dtype=bool)
    for length in np.unique(n_bits):
        own, longer = np.flatnonzero(n_bits == length), np.flatnonzero(n_bits == 2 * length)
        bits = np.unpackbits(np.frombuffer(b"".join(fields[i] for i in own), dtype=np.uint8)).reshape(-1, length)
        halves = np.unpackbits(np.frombuffer(b"".join(fields[i] for i in longer), dtype=np.uint8)).reshape(-1, 2, length)
        signs = 1 - 2 * np.concatenate([bits, halves[:, 0] ^ halves[:, 1]]).astype(np.float32)
        other = np.concatenate([own, longer])
        for top in range(0, len(own), ROWS_AT_ONCE):
            rows = own[top:top + ROWS_AT_ONCE]
            differing = (length - np.rint(signs[top:top + len(rows)] @ signs.T).astype(np.int64)) // 2
            similar = differing * (one + t) <= (one - t) * (sizes[rows, None] + sizes[None, other])
            near[np.ix_(rows, other)] = similar
            near[np.ix_(other, rows)] = similar.T
    if side.min() != side.max():
        near &= side[:, None] != side[None, :]
    first = np.arange(n, dtype=np.int32)
    while True:
        lowest = np.concatenate([np.where(near[top:top + ROWS_AT_ONCE], first, n).min(axis=1) for top in range(0, n, ROWS_AT_ONCE)])
        lowest = np.minimum(lowest, first).astype(np.int32)
        lowest = lowest[lowest]
        if (lowest == first).all():
            return first
        first = lowest


class SizeClasses:
    """Size classes and the number of fragments that each needs.

    A pair belongs to the class of its larger set; its smaller set is then in
    the same class or in the one before. ``slack`` fragments may be empty.
    """

    def __init__(self, threshold: tuple[int, int], largest: int):
        t, one = threshold
        bounds = [1]
        while bounds[-1] < largest:
            bounds.append(max(bounds[-1] + 1, bounds[-1] * one // t))
        self.bounds = np.array([*bounds, max(bounds[-1] + 1, bounds[-1] * one // t)])
        differing = 2 * self.bounds * (one - t) // (one + t)
        self.slack = 1 + differing // 16
        self.fragments = differing + 1 + self.slack

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes)


def _signatures(grams: np.ndarray, offsets: np.ndarray, threshold: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the non-empty fragments of each set, and the set that each belongs to."""
    sizes = np.diff(offsets)
    classes = SizeClasses(threshold, int(sizes.max(initial=1)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    out, owners = [], []
    for step in (0, 1):
        size_class = classes.of(sizes) + step
        n_fragments = classes.fragments[size_class]
        fragment = ((grams >> np.uint64(32)) * n_fragments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])]))
        own = owner[first]
        label = (size_class[own] << 32) + fragment[first]
        out.append(mix(np.add.reduceat(mixed, first) + mix(label.astype(np.uint64))))
        owners.append(own)
        # Too many empty fragments: fall back on single n-grams from the start of the order, which similar
        # sets must share. Both sets of a pair that the fragments could miss get here.
        empty = n_fragments - np.bincount(own, minlength=len(sizes))
        for i in np.flatnonzero((empty > classes.slack[size_class]) & (sizes > 0)):
            t, one = threshold
            prefix = grams[offsets[i]:offsets[i] + sizes[i] - -(-t * sizes[i] // one) + 1]
            out.append(mix(prefix + np.uint64(size_class[i])))
            owners.append(np.full(len(prefix), i))
    return np.concatenate(out), np.concatenate(owners)


def _links(grams: np.ndarray, offsets: np.ndarray, side: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Pairs (i, j) of similar sets that connect all similar sets of a group.

    ``side`` names the block of each set; with two blocks, only pairs between
    them count.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    t, one = threshold
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(first, len(ordered)))
    shared = np.repeat(counts > 1, counts)
    column, row = np.repeat(np.cumsum(counts > 1) - 1, counts)[shared], owner[order][shared]
    overlap = np.zeros((n, n), dtype=np.float32)
    n_columns = int((counts > 1).sum())
    cuts = np.searchsorted(column, np.arange(0, n_columns + FRAGMENT_COLUMNS, FRAGMENT_COLUMNS))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        present = np.zeros((n, min(FRAGMENT_COLUMNS, n_columns - k * FRAGMENT_COLUMNS)), dtype=np.float32)
        present[row[a:b], column[a:b] - k * FRAGMENT_COLUMNS] = 1
        overlap += present @ present.T
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for top in range(0, n, ROWS_AT_ONCE):
        rows = slice(top, top + ROWS_AT_ONCE)
        similar = np.rint(overlap[rows]).astype(np.int64) * (one + t) >= t * (sizes[rows, None] + sizes[None, :])
        if side.min() != side.max():
            similar &= side[rows, None] != side[None, :]
        i, j = np.nonzero(np.triu(similar, top + 1))
        for a, b in zip((i + top).tolist(), j.tolist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                kept.append((a, b))
    return np.array(kept, dtype=np.int64).reshape(-1, 2)


def document_classes(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, class_id, h1, sketch): documents with equal n-gram sets share the smallest doc_id as class_id.

    Documents without words have class_id null. ``h1`` is the set's digest; ``sketch`` is as in ``sketches``.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), n):
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)))])
                yield pd.DataFrame({"doc_id": ids[lo:lo + len(offsets) - 1], "n_shingles": np.diff(offsets),
                                    "h1": set_digests(grams, offsets),
                                    "h2": (other[offsets[1:]] - other[offsets[:-1]]).view(np.int64),
                                    "sketch": sketches(grams, offsets)})

    sets = saved(docs.select("doc_id", "text").mapInPandas(digest, "doc_id long, n_shingles long, h1 long, h2 long, sketch binary"))
    keys = ["n_shingles", "h1", "h2"]
    # A left join, not a window: a class that holds a third of all rows is then only a skewed join.
    first = sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("class_id"))
    return sets.join(first, keys, "left").select("doc_id", "n_shingles", "class_id", "h1", "sketch")


def group_blocks(members: DataFrame, group_grams: int = GROUP_GRAMS, group_members: int = GROUP_MEMBERS) -> DataFrame:
    """(leader, grams, n_blocks) of each group of (leader, doc_id, n_shingles) with two members or more."""
    return (members.groupBy("leader").agg(F.sum("n_shingles").alias("grams"), F.count("*").alias("members")).where("members > 1")
            .select("leader", "grams", F.ceil(F.greatest(F.col("grams") / group_grams, F.col("members") / group_members))
                    .cast("int").alias("n_blocks")))


def block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """``members`` once for every pair (i, j) of blocks that they take part in; ``own`` is a member's block."""
    # Row i and column i of the triangle of block pairs need block i.
    return (members.join(blocks.drop("grams"), "leader")
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "n_blocks"))


def plausible_members(members: DataFrame, threshold: tuple[int, int] = THRESHOLD, block_bytes: int = BLOCK_BYTES,
                      group_grams: int = SKETCHED_GRAMS, group_members: int = SKETCHED_MEMBERS) -> DataFrame:
    """(leader, doc_id, n_shingles): groups of (leader, doc_id, n_shingles, sketch) cut down to sets that may be similar.

    Sets that are similar and shared a group still do. A group is named after one of its documents,
    so that one found several times is compared once.
    """
    def relate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in groups(batches, "task"):
            first = plausible_groups(rows["sketch"].tolist(), rows["n_shingles"].to_numpy(), rows["own"].to_numpy(), threshold)
            ids = rows["doc_id"].to_numpy()
            several = np.bincount(first, minlength=len(first))[first] > 1
            yield pd.DataFrame({"leader": ids[first], "doc_id": ids, "n_shingles": rows["n_shingles"].to_numpy()})[several]

    blocks = saved(group_blocks(members, group_grams, group_members))
    # A field has up to two bits for each n-gram.
    dealt_bytes = blocks.agg(F.sum(F.col("grams") * F.col("n_blocks") / 4)).first()[0] or 0
    dealt = block_pairs(members, blocks).select(F.concat_ws("-", "leader", "i", "j").alias("task"), "doc_id", "n_shingles", "own", "sketch")
    return (by_block(dealt, block_count(dealt_bytes, block_bytes // 4), "task", "doc_id")
            .mapInPandas(relate, "leader long, doc_id long, n_shingles long").distinct())


def similar_links(docs: DataFrame, classes: DataFrame, n: int = SHINGLE_WORDS,
                  threshold: tuple[int, int] = THRESHOLD, block_bytes: int = BLOCK_BYTES,
                  group_grams: int = GROUP_GRAMS, group_members: int = GROUP_MEMBERS) -> DataFrame:
    """Links (a, b) between class representatives that connect all similar documents."""
    docs = docs.select("doc_id", "text").where("text is not null")
    n_blocks = block_count(text_bytes(docs), block_bytes)

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), n):
                if not len(grams):
                    continue
                # a set goes by its digest, so that copies are one member; within the chunk, only the first is sent
                digest = set_digests(grams, offsets)
                chosen = np.zeros(len(digest), dtype=bool)
                chosen[np.unique(digest, return_index=True)[1]] = True
                chosen &= np.diff(offsets) > 0
                sizes = np.where(chosen, np.diff(offsets), 0)
                signature, owner = _signatures(grams[np.repeat(chosen, np.diff(offsets))],
                                               np.concatenate([[0], np.cumsum(sizes)]), threshold)
                block = ((signature >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({"block": used, "first_id": np.full(len(used), ids[lo]),
                                    "signatures": [pack(signature[order[cuts[b]:cuts[b + 1]]], SENT_BYTES) for b in used],
                                    "digests": [pack(digest[owner[order[cuts[b]:cuts[b + 1]]]], SENT_BYTES) for b in used]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sets with an equal fragment, each with the smallest digest among them."""
        for _, cells in groups(batches, "block"):
            signature, digest = (unpack(cells[c].tolist(), SENT_BYTES) for c in ("signatures", "digests"))
            order = np.argsort(signature)
            signature, digest = signature[order], digest[order]
            first = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
            counts = np.diff(np.append(first, len(signature)))
            lowest, highest = np.minimum.reduceat(digest, first), np.maximum.reduceat(digest, first)
            many = np.repeat(lowest != highest, counts)
            yield pd.DataFrame({"leader": np.repeat(lowest, counts)[many], "h1": digest[many]}).drop_duplicates()

    cells = docs.mapInPandas(fragments, "block int, first_id long, signatures binary, digests binary")
    met = by_block(cells, n_blocks, "block", "first_id").mapInPandas(meet, "leader long, h1 long").distinct()
    sent = F.col("h1").bitwiseAND(F.lit((1 << 8 * SENT_BYTES) - 1)).alias("h1")
    first = classes.where("doc_id = class_id").select(sent, "doc_id", "n_shingles", "sketch")
    members = saved(plausible_members(saved(met.join(first, "h1").drop("h1")), threshold, block_bytes))
    blocks = group_blocks(members, group_grams, group_members)
    # Every document goes to as many tasks as its group has blocks.
    dealt_bytes = blocks.agg(F.sum(F.col("grams") * F.col("n_blocks") * 8)).first()[0] or 0
    tasks = saved(block_pairs(members, blocks).groupBy("doc_id").agg(F.collect_list(F.struct("leader", "i", "j", "own")).alias("tasks")))
    if (tasks.agg(F.sum(F.size("tasks"))).first()[0] or 0) <= TASKS_TO_BROADCAST:
        tasks = F.broadcast(tasks)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, tasks = batch["doc_id"].to_numpy(), batch["tasks"].tolist()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), n):
                rows = [(f"{t['leader']}-{t['i']}-{t['j']}", ids[lo + k], t["own"], grams[offsets[k]:offsets[k + 1]].tobytes())
                        for k in range(len(offsets) - 1) for t in tasks[lo + k]]
                yield pd.DataFrame(rows, columns=["task", "doc_id", "own", "grams"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in groups(batches, "task"):
            if len(rows) < 2:
                continue
            cells = rows["grams"].tolist()
            offsets = np.concatenate([[0], np.cumsum([len(c) // 8 for c in cells])])
            ids = rows["doc_id"].to_numpy()
            found = _links(np.frombuffer(b"".join(cells), dtype=np.uint64), offsets, rows["own"].to_numpy(), threshold)
            if len(found):
                yield pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    dealt = docs.join(tasks, "doc_id").mapInPandas(deal, "task string, doc_id long, own int, grams binary")
    return by_block(dealt, max(n_blocks, block_count(dealt_bytes, block_bytes)), "task", "doc_id").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, threshold: tuple[int, int] = THRESHOLD,
                    block_bytes: int = BLOCK_BYTES, group_grams: int = GROUP_GRAMS,
                    group_members: int = GROUP_MEMBERS) -> DataFrame:
    """Groups of documents that are linked by similar n-gram sets.

    Two documents link when their Jaccard similarity is at least ``threshold``
    (numerator, denominator). Returns (doc_id, n_shingles, class_id,
    component_id) for every document: component_id is the smallest doc_id that
    links reach. Null texts and texts without words are alone. ``doc_id`` must
    be unique.
    """
    classes = saved(document_classes(docs, n))
    links = similar_links(docs, classes, n, threshold, block_bytes, group_grams, group_members)
    found = connected_components(links).withColumnRenamed("id", "class_id")
    return (classes.join(found, "class_id", "left")
            .select("doc_id", "n_shingles", "class_id", F.coalesce("component_id", "class_id", "doc_id").alias("component_id")))
