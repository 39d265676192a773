"""Near-duplicate documents by MinHash: banded minima find candidates, full n-gram sets confirm them.

1. Sketches. For many universal hash functions, each document keeps the smallest
   value over its n-grams; two documents agree in one with a chance equal to
   their Jaccard similarity. Minima are joined into bands, and documents that
   share a band meet in a group named after the smallest of them. There are as
   many bands as it takes to miss a pair at the threshold with a chance of ``MISS``.
2. First look. Every member is compared with the first document of its group:
   signatures sort out most chance meetings, full sets decide about the rest. In a
   group of near copies this links nearly all, at a cost that grows with their number.
3. Second look. Members that are unlike the first document are compared with all
   members, in blocks, so that no group has to fit into one task.

Documents with equal sets are one class; only its first document is compared.
Links become groups by alternating large-star and small-star steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import groups, saved
from .components import connected_components
from .hashing import mix
from .similarity_join import SHINGLE_WORDS, THRESHOLD, set_digests, shingle_sets

# Minima joined into one band.
BAND_ROWS = 5
# Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6
# A signature may fall short of the threshold by so many standard deviations before full sets are spared.
DEVIATIONS = 5
# Documents, and n-grams, in one block of a group.
BLOCK_MEMBERS = 1_000
BLOCK_GRAMS = 600_000

SKETCH = "doc_id long, n_shingles long, h1 long, h2 long, bands array<long>, signature binary"


def band_count(threshold: tuple[int, int]) -> int:
    """Bands needed for ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold[0] / threshold[1]) ** BAND_ROWS))


def minima(grams: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of each of n universal hash functions over each set (one row per set; no set is empty)."""
    draw = np.random.default_rng(11)
    factors, shifts = draw.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 1 << 32, n, dtype=np.uint32)
    short, out = (grams >> np.uint64(32)).astype(np.uint32), np.empty((n, len(starts)), dtype=np.uint32)
    for k in range(n):
        np.minimum.reduceat(short * factors[k] + shifts[k], starts, out=out[k])
    return out.T


def _sketches(docs: DataFrame, n: int, bands: int) -> DataFrame:
    """Size, digest, band keys and signature (the low byte of each minimum) of every document's n-gram set."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), n):
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                keys, signatures = np.empty(len(sizes), dtype=object), np.empty(len(sizes), dtype=object)
                if len(full):
                    low = minima(grams, offsets[full], bands * BAND_ROWS)
                    key = np.broadcast_to(mix(number + np.uint64(1)), (len(full), bands))
                    for row in range(BAND_ROWS):
                        key = mix(key ^ low[:, row::BAND_ROWS].astype(np.uint64))
                    keys[full] = list(key.view(np.int64))
                    signatures[full] = [s.tobytes() for s in low.astype(np.uint8)]
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)))])
                yield pd.DataFrame({"doc_id": ids[lo:lo + len(sizes)], "n_shingles": sizes, "h1": set_digests(grams, offsets),
                                    "h2": (other[offsets[1:]] - other[offsets[:-1]]).view(np.int64), "bands": keys, "signature": signatures})

    return docs.select("doc_id", "text").mapInPandas(sketch, SKETCH)


def _alike(signatures: np.ndarray, one: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Which signatures agree with ``one`` (or row by row with an array of them) well enough for similar sets."""
    t, n = threshold[0] / threshold[1], signatures.shape[-1]
    return (signatures == one).sum(axis=-1) >= n * t - DEVIATIONS * math.sqrt(n * t * (1 - t))


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(signatures), -1)


def confirmed(batches: Iterator[pd.DataFrame], threshold: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """Links (a, b) between similar sets of each task, which must have a pivot on one side.

    Members with equal ``known`` labels are linked already; pairs that other links
    connect are not looked at.
    """
    t, one = threshold
    for _, rows in groups(batches, "task"):
        ids, cells = rows["doc_id"].to_numpy(), rows["grams"].tolist()
        sizes = np.array([len(c) // 8 for c in cells])
        ends = np.cumsum(sizes)
        grams, signatures = np.frombuffer(b"".join(cells), dtype=np.uint64), _matrix(rows["signature"])
        part = pd.factorize(np.where(rows["known"], -1, ids))[0]
        found = []
        for p in np.flatnonzero(rows["pivot"]):
            near = np.flatnonzero(_alike(signatures, signatures[p], threshold) & (part != part[p]))
            if not len(near):
                continue
            own = grams[ends[p] - sizes[p]:ends[p]]
            others = np.concatenate([grams[ends[i] - sizes[i]:ends[i]] for i in near])
            hit = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            shared = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for i in near[shared * (one + t) >= t * (sizes[p] + sizes[near])]:
                if part[i] != part[p]:
                    found.append((ids[p], ids[i]))
                    part[part == part[i]] = part[p]
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])


def _compare(docs: DataFrame, sketches: DataFrame, tasks: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    """Links of (task, doc_id, pivot, known), confirmed on full sets."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, tasks, signatures = batch["doc_id"].to_numpy(), batch["tasks"].tolist(), batch["signature"].tolist()
            for lo, grams, offsets in shingle_sets(batch["text"].tolist(), n):
                rows = [(t["task"], ids[lo + k], t["pivot"], t["known"], signatures[lo + k], grams[offsets[k]:offsets[k + 1]].tobytes())
                        for k in range(len(offsets) - 1) for t in tasks[lo + k]]
                yield pd.DataFrame(rows, columns=["task", "doc_id", "pivot", "known", "signature", "grams"])

    wanted = (tasks.groupBy("doc_id").agg(F.collect_list(F.struct("task", "pivot", "known")).alias("tasks"))
              .join(sketches.select("doc_id", "signature"), "doc_id"))
    return (docs.select("doc_id", "text").join(wanted, "doc_id")
            .mapInPandas(deal, "task string, doc_id long, pivot boolean, known boolean, signature binary, grams binary")
            .repartition("task").sortWithinPartitions("task")
            .mapInPandas(lambda batches: confirmed(batches, threshold), "a long, b long"))


def _blocks(members: str, shingles: str):
    return F.ceil(F.greatest(F.col(members) / BLOCK_MEMBERS, F.col(shingles) / BLOCK_GRAMS)).cast("int")


def _block_of(n_blocks: str):
    return F.pmod(F.xxhash64("doc_id"), F.col(n_blocks)).cast("int")


def similar_links(docs: DataFrame, sketches: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    """Links (a, b) that connect all similar documents of ``sketches``, which has one document per set."""
    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                b["alike"] = _alike(_matrix(b["signature"]), _matrix(b["first_signature"]), threshold)
                yield b[["leader", "doc_id", "n_shingles", "alike"]]

    banded = sketches.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    met = banded.join(leaders.select("band", "leader"), "band").where("doc_id > leader").select("leader", "doc_id").distinct()
    first = sketches.select(F.col("doc_id").alias("leader"), F.col("signature").alias("first_signature"))
    members = saved(met.join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id").join(first, "leader")
                    .mapInPandas(alike, "leader long, doc_id long, n_shingles long, alike boolean"))

    # First look: the leader goes to every block of its group.
    near = members.where("alike")
    sizes = near.groupBy("leader").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams")).select("leader", _blocks("n", "grams").alias("blocks"))
    task = lambda *parts: F.concat_ws("-", "leader", *parts).alias("task")
    tasks = (near.join(sizes, "leader").select(task(_block_of("blocks")), "doc_id", F.lit(False).alias("pivot"), F.lit(False).alias("known"))
             .unionByName(sizes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                          .select(task("block"), F.col("leader").alias("doc_id"), F.lit(True).alias("pivot"), F.lit(False).alias("known"))))
    links = saved(_compare(docs, sketches, tasks, n, threshold))

    # Second look: what is not linked to its leader, against the whole group.
    linked = links.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.lit(True).alias("known"))
    judged = members.join(linked, ["leader", "doc_id"], "left").withColumn("known", F.coalesce("known", F.lit(False)))
    apart, apart_grams = F.count_if(~F.col("known")), F.sum(F.when(~F.col("known"), F.col("n_shingles")))
    sizes = (judged.groupBy("leader").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams"), apart.alias("apart"), apart_grams.alias("apart_grams"))
             .where("n > 1 and apart > 0").select("leader", _blocks("n", "grams").alias("blocks"), _blocks("apart", "apart_grams").alias("pivot_blocks")))
    open_groups = judged.join(sizes, "leader")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    tasks = (open_groups.withColumn("i", every("pivot_blocks")).select(task("i", _block_of("blocks")), "doc_id", F.lit(False).alias("pivot"), "known")
             .unionByName(open_groups.where(~F.col("known")).withColumn("j", every("blocks"))
                          .select(task(_block_of("pivot_blocks"), "j"), "doc_id", F.lit(True).alias("pivot"), "known"))
             .groupBy("task", "doc_id").agg(F.bool_or("pivot").alias("pivot"), F.first("known").alias("known")))
    return links.unionByName(_compare(docs, sketches, tasks, n, threshold))


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams.

    Two documents link when their Jaccard similarity is at least ``threshold``
    (numerator, denominator); a pair at the threshold is overlooked with a chance
    of about ``MISS``, a closer one with less. Returns (doc_id, n_shingles,
    component_id, kept) for every document: component_id is the smallest doc_id that
    links reach, and ``kept`` marks that document. A text with fewer than n words has
    one n-gram. Null texts and texts without words are alone. ``doc_id`` must be
    unique and not null.
    """
    sketches = saved(_sketches(docs, n, band_count(threshold)))
    keys = ["n_shingles", "h1", "h2"]
    classes = sketches.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("class_id"))
    own = saved(sketches.select("doc_id", *keys).join(classes, keys, "left").select("doc_id", "n_shingles", "class_id"))
    first = sketches.join(own.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    found = connected_components(similar_links(docs, first, n, threshold)).withColumnRenamed("id", "class_id")
    component = F.coalesce("component_id", "class_id", "doc_id")
    return (own.join(found, "class_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
