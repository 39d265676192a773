"""The manifest against a plain recursive tree, on rows made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quillspark.llm import merkle_manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string, n string, digest string"


def rows() -> list[tuple]:
    out = [(7, None, None, None, None), (8, "", "en", "", 0), (9, "a\nb", "en", "é", 3)]
    out += [(1_000 - i, f"text\n{i}" * (i % 5), "de" if i % 2 else None, "hot", i) for i in range(100)]
    out += [(2_000 + i, "same", "fr", f"s{i % 7}", 4) for i in range(60)]
    return [(*r, "clash", "clash", "clash", "clash") for r in ((a, b, c, d, e) for a, b, c, d, e in out)]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root, and for each node the (left, right) siblings of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = nodes[k - k % 3:k - k % 3 + 3]
            path.append((run[:k % 3], run[k % 3 + 1:]))
        at = [k // 3 for k in at]
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(given: list[tuple], changed: dict[int, tuple]) -> dict[int, tuple]:
    sources = sorted({r[3] for r in given}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in given if r[3] == s), key=lambda r: r[0]) for s in sources]
    below = [tree([leaf(r) for r in m]) for m in members]
    root, above = tree([b[0] for b in below])
    out = {}
    for m, (subroot, paths), upper in zip(members, below, above):
        for row, path in zip(m, paths):
            node = leaf(changed.get(row[0], row))
            for left, right in path + upper:
                node = h(*left, node, *right)
            siblings = [s for left, right in path + upper for s in left + right]
            out[row[0]] = (leaf(row), subroot, root, h(*siblings), node, node == root)
    return out


@pytest.mark.parametrize("n_rows", [163, 3, 1])
def test_proofs_equal_a_plain_tree(spark, scratch, n_rows):
    given = rows()[:n_rows]
    docs = spark.createDataFrame(given, SCHEMA)
    M.write_manifest(docs, f"{scratch}/manifest")
    # Every third document is tampered with for the test: its line breaks go.
    tampered = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    changed = {r[0]: (r[0], re.sub("\n", "", r[1]) if r[1] else r[1], *r[2:]) for r in given if r[0] % 3 == 0}
    got = {r.doc_id: tuple(r)[1:] for r in M.check_rows(tampered, f"{scratch}/manifest").collect()}
    want = expected(given, changed)
    assert got == want
    if n_rows > 3:
        assert {True, False} == {v[-1] for v in want.values()}
        assert len(M._written(spark, f"{scratch}/manifest/rows")) == 3


def test_repeated_unknown_and_missing_rows(spark, scratch):
    row = (1, "twice", "en", "a", 5, "", "", "", "")
    docs = spark.createDataFrame([row, row, (None, "no id", "en", "a", 5, "", "", "", "")], SCHEMA)
    M.write_manifest(docs, f"{scratch}/manifest")
    got = M.check_rows(docs, f"{scratch}/manifest").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True)]
    unknown = spark.createDataFrame([(5, "new", "en", "a", 3, "", "", "", "")], SCHEMA)
    assert [(r.doc_id, r.leaf, r.verified) for r in M.check_rows(unknown, f"{scratch}/manifest").collect()] == [(5, None, False)]
    M.write_manifest(docs.limit(0), f"{scratch}/empty")
    assert M.root_digest(spark, f"{scratch}/empty") is None
    assert [r.verified for r in M.check_rows(unknown, f"{scratch}/empty").collect()] == [False]
