"""Connected components of a link table, without bringing the links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has columns (a, b), in any direction, repeats allowed. Returns
    (id, component_id) for every id with a link to another one; ids without
    links do not appear.

    Each pass first hangs every larger neighbour of an id, then every smaller
    one, on the smallest id that it can see. Links become stars whose centre
    is the component's smallest id, after a number of passes that grows with
    the logarithm of the longest chain. Hot centres are never gathered: only
    minima are aggregated and joined back. The links of a pass are saved in
    the checkpoint folder, so that a lost executor costs one pass at most.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = saved(small)
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id"))).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free digest: equal before and after a pass means that nothing moved."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)
