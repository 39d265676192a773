"""Learning curve, unseen authors, new files, nearest style and the built corpus, on the small and odd tables."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import statistics

import pandas as pd
import pytest

from quillspark.operators.style import StyleProfiles


def bucket(key, buckets: int = 10_000, salt: str = "") -> int:
    return int(hashlib.md5(f"{salt}100:{key}".encode()).hexdigest()[:8], 16) % buckets


def test_style_without_differences(spark):
    alike = spark.createDataFrame([(1, ["of"]), (2, ["of"])], "label int, tokens array<string>")
    assert {(r.prediction, r.distance) for r in StyleProfiles(alike).nearest(alike).collect()} == {(None, None)}
    assert StyleProfiles(alike.limit(0)).nearest(alike).count() == 2
