"""CSV sources: declared-encoding reads, per-file encoding fallback and the report sinks."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pandas as pd
import pytest

from quillspark.plans import file_queries
from quillspark.sources import reports
from tests.frames import assert_same_rows, to_pandas

# Made up for the test: a Latin-1 file (invalid as UTF-8) with a multi-line
# quoted field, a doubled quote and a malformed label, and a UTF-8 file.
LATIN1 = b'text,author\ncaf\xe9 \xe2,1\n"two\r\nlines, ""quoted""",x\n,\n'
UTF8 = "text,author\r\n\"café “quoted”\",07\r\nplain, 3\r\n".encode("utf-8")


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(1, bytearray(LATIN1)), (2, bytearray(UTF8))], "file_id long, content binary")


def test_drops_match_duckdb_csv_reader(spark, sf001_dir, scratch):
    """Each dropped file, parsed by Spark, equals DuckDB's CSV reader on the same bytes."""
    got = to_pandas(file_queries.corpus_csv_rows(spark, sf001_dir))
    drops = pd.read_parquet(os.path.join(sf001_dir, "corpus_files.parquet"))
    con = duckdb.connect()
    frames = []
    for fid, content in zip(drops.file_id, drops.content):
        p = os.path.join(scratch, f"{fid}.csv")
        with open(p, "wb") as fh:
            # ISO-8859-1 maps each byte to the code point of the same number.
            fh.write(bytes(content).decode("latin-1").encode("utf-8"))
        df = con.execute(
            f"SELECT * FROM read_csv('{p}', header=true, quote='\"', escape='\"', "
            "columns={'text': 'VARCHAR', 'author': 'VARCHAR'}, parallel=false, strict_mode=false)").df()
        df.insert(0, "record", range(1, len(df) + 1))
        df.insert(0, "file_id", int(fid))
        frames.append(df)
    want = pd.concat(frames)
    assert_same_rows(got[["file_id", "record", "text", "author"]], want)


def test_report_and_named_csv(spark, scratch):
    out = os.path.join(scratch, "logs")
    reports.write_report(spark, ["b first", "a second"], out)
    reports.write_report(spark, ["replaced"], out)
    assert [r.value for r in spark.read.text(out).collect()] == ["replaced"]
    reports.write_report(spark, ["dry"], None)
    table = spark.createDataFrame([("fog", 2), ("whale", 1)], "term string, n_splits long")
    path = reports.write_named_csv(table, os.path.join(scratch, "usage"), "usage.csv")
    assert path.endswith("usage.csv")
    with open(path.replace("file:", "")) as fh:
        assert fh.read().splitlines() == ["term,n_splits", "fog,2", "whale,1"]
