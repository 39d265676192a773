"""A manifest of a table of documents: one digest for all rows, and a proof for any row.

Every row is a leaf. Leaves stand in ascending order of doc_id in a tree of
their source; the roots of these trees, in order of the source, are the leaves
of one more tree, whose root stands for the whole table. A parent is the digest
of up to ``RUN`` consecutive nodes.

Only every ``LEVELS_APART``-th level is written. A proof needs the siblings on
all levels, so the nodes in between are computed again, one small subtree at a
time, from the written level below them, and are dropped when the siblings have
been read off. No subtree holds more than ``RUN ** LEVELS_APART`` written nodes,
however many rows a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .blocks import saved

RUN = 3
LEVELS_APART = 3
SUBTREE = RUN ** LEVELS_APART

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal sha256."""
    return F.sha2(text, 256)


def row_digest() -> Column:
    """The leaf of a row: each field is written as its length in bytes and its value, or as a dash when null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _tree_name() -> Column:
    """Names a source's tree: null comes first, and differs from the empty string."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a row's gapless number from 0 within its ``tree``, and ``n``, the tree's number of rows.

    ``order`` starts with the tree. Rows are sorted in ranges, so that a large
    tree spreads over many tasks; each range then learns how many rows of the
    tree stand before it.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = saved(sorted_rows.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .select("tree", "part", "first", F.sum("rows").over(tree).alias("n"),
                     (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before")))
    return (ranged.join(parts, ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before"))


def _subtrees(nodes: DataFrame, own: str) -> DataFrame:
    """(tree, subtree, n, members, level0 to level3) of the subtrees above a written level.

    ``members`` are the written nodes (i, digest, and the column ``own``) in order.
    A tree that has come down to one node is not raised further.
    """
    member = F.struct((F.col("place") % SUBTREE).cast("int").alias("i"), "digest", own)
    out = (nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("subtree"))
           .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(member)).alias("members"))
           .withColumn("level0", F.col("members.digest")))
    for step in range(LEVELS_APART):
        below = F.col(f"level{step}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        parents = F.transform(runs, lambda run: digest(F.array_join(F.slice(below, run * RUN + 1, RUN), "")))
        out = out.withColumn(f"level{step + 1}", F.when(_goes_on(step), parents).otherwise(below))
    return out


def _goes_on(step: int) -> Column:
    """Whether a tree still has several nodes, ``step`` levels above a written one."""
    return F.col("n") > RUN ** step


def _raise(nodes: DataFrame, own: str, path: str) -> list[str]:
    """Write ``nodes`` and every further level to be kept, up to the roots; returns the folders, lowest level first."""
    spark, folders = nodes.sparkSession, [f"{path}-0"]
    nodes.write.parquet(folders[0])
    largest = spark.read.parquet(folders[0]).agg(F.max("n")).first()[0] or 0
    while largest > 1:
        raised = _subtrees(spark.read.parquet(folders[-1]), own).select(
            "tree", F.col("subtree").alias("place"), F.ceil(F.col("n") / SUBTREE).alias("n"),
            F.get(f"level{LEVELS_APART}", F.lit(0)).alias("digest"), F.lit(None).cast(dict(nodes.dtypes)[own]).alias(own))
        folders.append(f"{path}-{len(folders)}")
        raised.write.parquet(folders[-1])
        largest = -(-largest // SUBTREE)
    return folders


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of all rows to ``path``, which must not exist.

    Rows that are equal are leaves of their own. Rows with the same doc_id stand in
    order of their digests, null ids first. An empty table has no root.
    """
    leaves = saved(docs.select(_tree_name().alias("tree"), "doc_id", row_digest().alias("digest")))
    rows = _raise(_numbered(leaves, "tree", "doc_id", "digest"), "doc_id", f"{path}/rows")
    roots = docs.sparkSession.read.parquet(rows[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    _raise(_numbered(roots, "tree", "source_tree"), "source_tree", f"{path}/sources")


def _written(spark: SparkSession, path: str) -> list[DataFrame]:
    """The written levels of one kind, lowest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}-*")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return [spark.read.parquet(f"{path}-{i}") for i in range(len(found))]


def _with_steps(nodes: DataFrame, own: str, above: DataFrame) -> DataFrame:
    """(tree, place, digest, own, steps, subroot) of every written node below the nodes of ``above``.

    A step holds the digests to the left and to the right in the node's run;
    ``steps`` leads from the node up to the root.
    """
    def step(k: int) -> Column:
        at = F.floor(F.col("member.i") / RUN ** k).cast("int")
        beside = lambda start, length: F.array_join(F.slice(f"level{k}", start, length), "")
        return F.when(_goes_on(k), F.struct(beside(at - at % RUN + 1, at % RUN).alias("left"),
                                            beside(at + 2, RUN - 1 - at % RUN).alias("right")))

    above = above.select("tree", F.col("place").alias("subtree"), F.col("steps").alias("higher"), "subroot")
    members = _subtrees(nodes, own).join(above, ["tree", "subtree"]).withColumn("member", F.explode("members"))
    own_steps = F.filter(F.array(*[step(k) for k in range(LEVELS_APART)]), lambda s: s.isNotNull())
    return members.select("tree", (F.col("subtree") * SUBTREE + F.col("member.i")).alias("place"), "member.digest",
                          f"member.{own}", F.concat(own_steps, "higher").alias("steps"), "subroot")


def root_digest(spark: SparkSession, path: str) -> str | None:
    """The digest that stands for all rows; None for an empty table."""
    row = _written(spark, f"{path}/sources")[-1].first()
    return row and row["digest"]


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """(tree, doc_id, leaf, subroot, steps) of every row in the manifest; ``steps`` are its siblings on each level."""
    *inner, top = _written(spark, f"{path}/sources")
    found = top.select("tree", "place", "digest", "source_tree", F.array().cast(NO_STEPS).alias("steps"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(inner):
        found = _with_steps(nodes, "source_tree", found)
    *inner, top = _written(spark, f"{path}/rows")
    roots = found.select(F.col("source_tree").alias("tree"), "steps")
    found = top.join(roots, "tree").select("tree", "place", "digest", "doc_id", "steps", F.col("digest").alias("subroot"))
    for nodes in reversed(inner):
        found = _with_steps(nodes, "doc_id", found)
    return found.select("tree", "doc_id", F.col("digest").alias("leaf"), "subroot", "steps")


def check_rows(docs: DataFrame, path: str) -> DataFrame:
    """Check documents against the manifest at ``path``: does each one, with its proof, lead to the root?

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for
    each distinct document and each leaf with its doc_id and source. ``leaf`` is the
    manifest's, ``folded_root`` what the given document leads to. A document that the
    manifest doesn't list has only its doc_id, and is not verified.
    """
    spark = docs.sparkSession
    given = docs.select(_tree_name().alias("given_tree"), F.col("doc_id").alias("given_id"), row_digest().alias("given")).distinct()
    known = proofs(spark, path)
    same = F.col("tree").eqNullSafe(F.col("given_tree")) & F.col("doc_id").eqNullSafe(F.col("given_id"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("steps", F.col("given"), lambda node, s: digest(F.concat(s["left"], node, s["right"])))
    return (given.join(known, same, "left")
            .select(F.col("given_id").alias("doc_id"), "leaf", "subroot", F.when(F.col("leaf").isNotNull(), F.lit(root_digest(spark, path))).alias("root"),
                    digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
