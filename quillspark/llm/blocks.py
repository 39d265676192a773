"""Moving numpy arrays between tasks: packed columns and groups read from sorted partitions.

A row for every word of a large corpus costs far more than the word itself.
The operators therefore pack many values into one binary cell, shuffle the
cells by a block number, and work on whole arrays on the other side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.sources.reports import shared_dir

# Partitions of one shuffle: Spark's driver keeps track of each, so they don't grow with the corpus for ever.
MAX_PARTITIONS = 20_000


def saved(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read from there: a lost executor takes none of them along."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        shared_dir(df.sparkSession)
    return df.checkpoint()


def pack(values: np.ndarray, n_bytes: int = 8) -> bytes:
    """The low ``n_bytes`` of each 64-bit value, byte by byte: all first bytes, then all second ones.

    Bytes that hardly vary, such as the high ones of ids, then lie together
    and almost vanish when Spark compresses the shuffle.
    """
    planes = np.ascontiguousarray(values, dtype="<i8" if values.dtype.kind == "i" else "<u8").view(np.uint8)
    return np.ascontiguousarray(planes.reshape(-1, 8)[:, :n_bytes].T).tobytes()


def unpack(cells: Sequence[bytes], n_bytes: int = 8, dtype: str = "<i8") -> np.ndarray:
    """The values of all cells, one after the other."""
    total = sum(len(c) for c in cells) // n_bytes
    out = np.zeros((total, 8), dtype=np.uint8)
    at = 0
    for cell in cells:
        n = len(cell) // n_bytes
        out[at:at + n, :n_bytes] = np.frombuffer(cell, dtype=np.uint8).reshape(n_bytes, n).T
        at += n
    return out.reshape(-1).view(dtype)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def block_count(n_bytes: int, block_bytes: int) -> int:
    """How many blocks keep each at about ``block_bytes`` of text."""
    return max(1, math.ceil(n_bytes / block_bytes))


def partition_count(n_blocks: int) -> int:
    """Partitions for so many blocks: one for each, until a partition has to take several, one after the other."""
    return min(n_blocks, MAX_PARTITIONS)


def by_block(df: DataFrame, n_blocks: int, key: str, *order: Column | str) -> DataFrame:
    """Bring the rows of each key together, in order, without building groups in memory."""
    return df.repartition(partition_count(n_blocks), key).sortWithinPartitions(key, *order)


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[object, pd.DataFrame]]:
    """Consecutive rows with equal keys, across the batches of a partition sorted by key."""
    held: list[pd.DataFrame] = []
    current = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for first, last in zip(cuts[:-1], cuts[1:]):
            if held and keys[first] != current:
                yield current, pd.concat(held) if len(held) > 1 else held[0]
                held = []
            current = keys[first]
            held.append(batch.iloc[first:last])
    if held:
        yield current, pd.concat(held) if len(held) > 1 else held[0]
