"""Cutting a corpus into shards of near equal size with a k-d tree over document metadata.

Documents are points: length, language, source, and a hash of the text. One
pass sums bytes over a fixed grid of these dimensions, and the tree is built on
the sums: each part above the target size is split at the weighted median of
its widest dimension, so documents of one kind end up side by side. The leaves
are then dealt out, largest first, each to the shard that has least.

Documents with the same text stay together. Texts whose copies alone weigh as
much as a leaf are leaves of their own; only when they would fill half a shard
are their copies spread.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import saved

# Buckets of length, language, source and text hash.
GRID = (16, 8, 16, 64)
CELLS = math.prod(GRID)
# A leaf holds at most this part of a shard.
LEAVES_PER_SHARD = 64
# Copies of one heavy text are numbered in this many parts.
PARTS = 64
# Copies of one text stay together unless they would fill more than this part of a shard.
COPIES_PER_SHARD = 0.5


def kd_leaves(weights: np.ndarray, target: float) -> list[np.ndarray]:
    """Flat cell numbers of each leaf: parts of the grid are split until they weigh ``target`` or cannot be split."""
    cells = np.arange(weights.size).reshape(weights.shape)
    leaves, open_parts = [], [tuple(slice(0, n) for n in weights.shape)]
    while open_parts:
        part = open_parts.pop()
        inside = weights[part]
        total = inside.sum()
        along = [inside.sum(axis=tuple(a for a in range(inside.ndim) if a != axis)) for axis in range(inside.ndim)]
        used = [np.flatnonzero(sums) for sums in along]
        widths = [(u[-1] - u[0]) / n if len(u) > 1 else 0.0 for u, n in zip(used, weights.shape)]
        axis = int(np.argmax(widths))
        if total <= target or not widths[axis]:
            if total:
                leaves.append(cells[part].reshape(-1))
            continue
        running = np.cumsum(along[axis])
        # the cut nearest to half the weight that leaves something on both sides
        choices = np.arange(used[axis][0] + 1, used[axis][-1] + 1)
        cut = int(choices[np.argmin(np.abs(running[choices - 1] - total / 2))]) + part[axis].start
        for piece in (slice(part[axis].start, cut), slice(cut, part[axis].stop)):
            open_parts.append((*part[:axis], piece, *part[axis + 1:]))
    return leaves


def assign_shards(docs: DataFrame, n_shards: int, leaves_per_shard: int = LEAVES_PER_SHARD,
                  copies_per_shard: float = COPIES_PER_SHARD) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the UTF-8 length of the text plus 1 (null: empty), and the
    shards' sums of sizes are nearly equal. ``slot`` numbers the documents of
    a shard from 0 without gaps. Copies of a text share a shard, unless they
    would fill more than ``copies_per_shard`` of it. Null languages and sources count as empty.
    ``doc_id`` must be unique; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    label = lambda c, n: F.pmod(F.xxhash64(F.coalesce(F.min_by(F.col(c).cast("string"), "doc_id"), F.lit(""))), F.lit(n)).cast("int")
    rows = saved(docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content")))
    texts = rows.groupBy("content", "text_crc32", "size").agg(
        F.count("*").alias("copies"), label("lang", GRID[1]).alias("x1"), label("source", GRID[2]).alias("x2"))
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    target = total / (n_shards * leaves_per_shard)
    keys = ["content", "text_crc32", "size"]
    # At most n_shards * leaves_per_shard texts can be this heavy.
    heavy = {(r["content"], r["text_crc32"], r["size"]): i for i, r in enumerate(
        texts.where(F.col("copies") * F.col("size") >= target).select(*keys).orderBy(*keys).collect())}
    x0 = F.least(F.log2("size").cast("int"), F.lit(GRID[0] * 2 - 1)) / 2
    x3 = F.pmod(F.xxhash64("content", F.lit(3)), F.lit(GRID[3]))
    cell = ((x0.cast("int") * GRID[1] + F.col("x1")) * GRID[2] + F.col("x2")) * GRID[3] + x3
    placed = rows.select("doc_id", *keys).join(texts.select(*keys, cell.alias("cell")), keys)
    if heavy:
        table = docs.sparkSession.createDataFrame([(*k, i) for k, i in heavy.items()],
                                                  "content long, text_crc32 long, size long, number int")
        own = CELLS + F.col("number") * PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
        placed = placed.join(F.broadcast(table), keys, "left").withColumn("cell", F.coalesce(own, "cell")).drop("number")
    placed = saved(placed)

    # The grid and the parts of heavy texts have a fixed number of cells, whatever the corpus.
    sums = placed.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toArrow()
    at = sums["cell"].to_numpy().astype(np.int64)
    weight = np.zeros(CELLS + len(heavy) * PARTS, dtype=np.int64)
    count = np.zeros_like(weight)
    weight[at], count[at] = sums["bytes"].to_numpy(), sums["n"].to_numpy()
    leaves = kd_leaves(weight[:CELLS].reshape(GRID), target)
    for i in range(len(heavy)):
        parts = np.arange(CELLS + i * PARTS, CELLS + (i + 1) * PARTS)
        leaves += [parts] if weight[parts].sum() <= total / n_shards * copies_per_shard else list(parts.reshape(-1, 1))
    shard_of, first_slot = np.full(len(weight), -1), np.zeros_like(weight)
    fill, slots = [(0, s) for s in range(n_shards)], [0] * n_shards
    for leaf in sorted(leaves, key=lambda cells: -weight[cells].sum()):
        size, shard = heapq.heappop(fill)
        heapq.heappush(fill, (size + int(weight[leaf].sum()), shard))
        shard_of[leaf] = shard
        first_slot[leaf] = slots[shard] + np.cumsum(count[leaf]) - count[leaf]
        slots[shard] += int(count[leaf].sum())
    plan = docs.sparkSession.createDataFrame(
        [(int(c), int(shard_of[c]), int(first_slot[c])) for c in at], "cell long, shard int, first_slot long")
    number = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id")) - 1
    return (placed.withColumn("number", number).join(F.broadcast(plan), "cell")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number")).alias("slot")))
