"""Jobs write their run logs and side tables once, under the configured output folder."""

from __future__ import annotations

import os
import re

import pytest

from quillspark.plans import model_queries
from quillspark.sources.reports import OUTPUT_DIR_CONF


@pytest.fixture()
def output(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    yield scratch
    spark.conf.unset(OUTPUT_DIR_CONF)


def read_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_tree_job_writes_log_tree_and_usage(spark, small_dir, output):
    acc = {r.split: r for r in model_queries.tree_explain_run(spark, small_dir).collect()}
    assert set(acc) == {"train", "test"}
    lines = read_lines(spark, os.path.join(output, "tree_explain_run", "logs"))
    assert lines[0].startswith("decision tree ") and re.search(r"accuracy \d\.\d{5} ", lines[0])
    assert lines[-1].startswith("Elapsed: ")
    usage_csv = os.path.join(output, "tree_explain_run", "split_usage", "split_usage.csv")
    with open(usage_csv) as fh:
        rows = fh.read().splitlines()
    assert rows[0] == "term,n_splits"
    counts = [int(r.rsplit(",", 1)[1]) for r in rows[1:]]
    assert counts == sorted(counts, reverse=True)
    nodes = spark.read.option("header", True).csv(os.path.join(output, "tree_explain_run", "tree"))
    assert sum(counts) == nodes.where("is_leaf = 'false'").count()


def test_sampled_run_without_rows_reports_zeros(spark, small_dir, output):
    rows = {r.split: r for r in model_queries.sampled_normalized_lr_run(spark, small_dir).collect()}
    assert all(r.n_correct == 0 for r in rows.values())
    assert all((r.accuracy is None) == (r.n_rows == 0) for r in rows.values())
    lines = read_lines(spark, os.path.join(output, "sampled_normalized_lr_run", "logs"))
    assert lines[0] == "Sampled run: fraction 0.0001"


def test_dry_run_writes_nothing(spark, small_dir, scratch):
    model_queries.sampled_normalized_lr_run(spark, small_dir)
    assert os.listdir(scratch) == []
