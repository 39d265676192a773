"""Streaming jobs: stop after part of the input, restart from the checkpoint, compare with batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quillspark.functions.text import label_from_author
from quillspark.plans import corpus_queries, model_queries
from quillspark.sources.tables import read_passages
from quillspark.streaming import jobs
from tests.frames import assert_same_rows, to_pandas

N_FILES = 4


def write_arrivals(data_dir: str, source: str, upto: int) -> None:
    """Cut the passages table in loaded_at order into N_FILES files; write the first ``upto``."""
    table = pq.read_table(os.path.join(data_dir, "passages.parquet")).sort_by("loaded_at")
    n = table.num_rows
    os.makedirs(source, exist_ok=True)
    for i in range(upto):
        path = os.path.join(source, f"arrival-{i}.parquet")
        if not os.path.exists(path):
            lo, hi = i * n // N_FILES, (i + 1) * n // N_FILES
            pq.write_table(table.slice(lo, hi - lo), path)


def run_in_two_parts(job, data_dir, scratch, **kw):
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_arrivals(data_dir, source, 2)
    job(source=source, table=table, checkpoint=ckpt, max_files_per_trigger=1, **kw)
    write_arrivals(data_dir, source, N_FILES)
    return job(source=source, table=table, checkpoint=ckpt, max_files_per_trigger=1, **kw)


def test_ingest_survives_restart(spark, odd_dir, scratch):
    got = run_in_two_parts(lambda **kw: jobs.ingest_passages(spark, **kw), odd_dir, scratch)
    want = read_passages(spark, odd_dir).dropDuplicates(["passage_id"])
    assert got.count() == want.count() == got.select("passage_id").distinct().count()
    assert got.exceptAll(want).count() == 0


@pytest.mark.parametrize("order", [[3, 2, 1, 0], [1, 2, 3, 0]])
def test_ingest_keeps_passages_that_arrive_out_of_load_order(spark, odd_dir, scratch, order):
    every, source, table, ckpt = (os.path.join(scratch, x) for x in ("every", "source", "table", "checkpoint"))
    write_arrivals(odd_dir, every, N_FILES)
    os.makedirs(source)
    for i in order:
        os.link(os.path.join(every, f"arrival-{i}.parquet"), os.path.join(source, f"arrival-{i}.parquet"))
        got = jobs.ingest_passages(spark, source, table, ckpt)
    want = read_passages(spark, odd_dir).dropDuplicates(["passage_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_counts_survive_restart(spark, odd_dir, scratch):
    got = run_in_two_parts(lambda **kw: jobs.daily_label_counts(spark, **kw), odd_dir, scratch)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    want = (read_passages(spark, odd_dir)
            .select(label_from_author(F.col("author")).alias("label"), F.to_date("captured_at").alias("day"))
            .where(F.col("label").isNotNull()).groupBy("label", "day").agg(F.count(F.lit(1)).alias("n_rows")))
    assert_same_rows(to_pandas(got), to_pandas(want))


def test_term_frequencies_survive_restart(spark, odd_dir, scratch):
    got = run_in_two_parts(lambda **kw: jobs.running_term_frequencies(spark, **kw), odd_dir, scratch)
    assert_same_rows(to_pandas(got), to_pandas(corpus_queries.term_frequencies(spark, odd_dir)))


def test_snapshots_replace_the_batches_before_them(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 3)
    got = run_in_two_parts(lambda **kw: jobs.running_term_frequencies(spark, **kw), odd_dir, scratch)
    want = to_pandas(corpus_queries.term_frequencies(spark, odd_dir))
    assert_same_rows(to_pandas(got), want)
    table = os.path.join(scratch, "table")
    snapshots = [int(f.split("=")[1]) for f in os.listdir(table) if f.startswith("snapshot=")]
    read = {part for f in got.inputFiles() for part in f.split("/") if "=" in part}
    assert snapshots
    assert read == {f"snapshot={max(snapshots)}"} | {f for f in os.listdir(table) if f.startswith("batch_id=")
                                                     and int(f.split("=")[1]) > max(snapshots)}


def test_scoring_gives_one_real_label_per_passage(spark, small_dir, scratch):
    model, _ = model_queries.fit_main_model(spark, small_dir)
    path = os.path.join(scratch, "model")
    model.save(path)
    loaded = jobs.FittedModel.load(spark, path)
    got = run_in_two_parts(lambda **kw: jobs.score_passages(spark, loaded, **kw), small_dir, scratch)
    rows = got.collect()
    n_passages = read_passages(spark, small_dir).select("passage_id").distinct().count()
    assert len(rows) == n_passages == len({r.passage_id for r in rows})
    assert {r.prediction for r in rows} <= set(model.labels)


def test_file_ingest_equals_batch_parse(spark, small_dir, scratch):
    source = os.path.join(scratch, "drops")
    os.makedirs(source)
    table = pq.read_table(os.path.join(small_dir, "corpus_files.parquet"))
    for i in range(table.num_rows):
        pq.write_table(table.slice(i, 1), os.path.join(source, f"drop-{i}.parquet"))
    got = jobs.ingest_corpus_files(spark, source, os.path.join(scratch, "t"), os.path.join(scratch, "c"), 1)
    from quillspark.plans import file_queries
    assert_same_rows(to_pandas(got), to_pandas(file_queries.corpus_csv_fallback(spark, small_dir)))


@pytest.mark.parametrize("name", ["stream_passage_ingest", "stream_term_frequencies"])
def test_registered_stream_queries_drain_the_table(spark, small_dir, name):
    from quillspark.plans import stream_queries
    assert getattr(stream_queries, name)(spark, small_dir).count() > 0
