"""Spelling variants: frequent words that differ from a more frequent one by a single edit.

One code point inserted, deleted or replaced leaves a common prefix and a
common suffix that together reach the longer word's length minus one. So at
least one half of the longer word is left whole: words meet in a group when
they share the first or the last half of the longer length. Groups are cut into
blocks, and every pair of blocks is a tile: a matrix of code points per block,
compared column by column, gives prefix and suffix lengths of all its pairs at
once. Only a summary of each word's near words leaves a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import saved

LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent a word's form must be.
RATIO = 5
# Words in one block of a group; fewer when they are long.
BLOCK_WORDS = 1_024
BLOCK_LETTERS = 100_000
# Small groups are compared together, about so many words at a time.
TILE_WORDS = 256

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least: int = LEAST_LENGTH) -> Column:
    """Longest possible runs of Latin letters (to U+00FF), if they have at least ``least`` of them; only A-Z are lowered."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words long and frequent enough; ``words`` has a row per occurrence, nulls don't count."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _tasks(counts: DataFrame) -> DataFrame:
    """(length, task, side, first_half, word, n): the tiles in which each word is compared, by the longer word's length."""
    length = F.col("length")
    half = F.floor(length / 2).cast("int")
    halves = (counts.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") + 1)))
              .withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("part", F.when(F.col("first_half"), F.left("word", half)).otherwise(F.right("word", length - half))))
    key = ["length", "first_half", "part"]
    block = F.least(F.lit(BLOCK_WORDS), F.lit(BLOCK_LETTERS) / length + 1)
    blocks = halves.groupBy(*key).agg(F.count("*").alias("words")).where("words > 1").select(*key, F.ceil(F.col("words") / block).cast("int").alias("blocks"))
    return (halves.join(blocks, key)
            .withColumn("side", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("length", F.concat_ws(" ", "first_half", F.least("side", "other"), F.greatest("side", "other"), "part").alias("task"),
                    "side", "first_half", "word", "n"))


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole tasks of one length, some small ones together, from a partition sorted by length and task."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        task, length = rows["task"].to_numpy(), rows["length"].to_numpy()
        starts = np.flatnonzero(task[1:] != task[:-1]) + 1
        changes = np.flatnonzero(length[1:] != length[:-1]) + 1
        at = 0
        while True:
            ends = [*starts[np.searchsorted(starts, at + TILE_WORDS):][:1], *changes[np.searchsorted(changes, at + 1):][:1]]
            if not ends:
                break
            yield rows.iloc[at:min(ends)]
            at = min(ends)
        held = rows.iloc[at:]
    if held is not None:
        yield held


def _common(letters: np.ndarray) -> np.ndarray:
    """Number of equal leading columns of each pair of rows."""
    same = np.ones((len(letters), len(letters)), dtype=bool)
    total = np.zeros(same.shape, dtype=np.int32)
    for column in letters.T:
        same &= column[:, None] == column[None, :]
        if not same.any():
            break
        total += same
    return total


def near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n_near, best_n, best) of the words that have near ones in a tile."""
    for tile in _tiles(batches):
        words, n, width = tile["word"].to_numpy(), tile["n"].to_numpy(), int(tile["length"].iloc[0])
        task = pd.factorize(tile["task"])[0]
        letters = np.array(words.tolist(), dtype=f"U{width}").view(np.uint32).reshape(-1, width)
        short = letters[:, -1] == 0
        ending = letters.copy()
        ending[short] = np.roll(letters[short], 1, axis=1)
        prefix = _common(letters)
        near = prefix + _common(ending[:, ::-1]) >= width - 1
        near &= (task[:, None] == task[None, :]) & ~(short[:, None] & short[None, :])
        np.fill_diagonal(near, False)
        # Pairs with a whole first half are counted there, not once more by their endings.
        by_first, side = tile["first_half"].to_numpy(), tile["side"].to_numpy()
        near &= by_first[:, None] | (prefix < width // 2)
        # Where two blocks meet, pairs within one block are another tile's.
        two = np.zeros(task.max() + 1, dtype=bool)
        two[task[side != side[np.unique(task, return_index=True)[1]][task]]] = True
        near &= ~two[task][:, None] | (side[:, None] != side[None, :])
        i, j = np.nonzero(near)
        if len(i):
            order = np.lexsort((pd.factorize(words, sort=True)[0][j], -n[j], i))
            found, first, counts = np.unique(i[order], return_index=True, return_counts=True)
            best = j[order][first]
            yield pd.DataFrame({"word": words[found], "n_near": counts, "best_n": n[best], "best": words[best]})


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root): where the forms of each word lead in the end.

    Counts grow by ``ratio`` with every form, which bounds the length of a chain;
    each join doubles the distance covered.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    longest = max(1, math.ceil(math.log(max(most, 2), ratio)))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the spellings of ``words``, a table with a row for each occurrence of a ``word``.

    Returns (word, form, root, n, n_near, form_n) for every distinct word of at least
    ``least_length`` code points and ``least_count`` occurrences. Near words are those one
    edit away. ``form`` is the most frequent of them, the first in code-point order
    among equals, if it is ``ratio`` times as frequent as the word; ``root`` is the
    last word that forms lead to, or the word itself. Nulls and short words are
    left out; without rows the result is empty.
    """
    counts = saved(word_counts(words, least_length, least_count))
    near = (_tasks(counts).repartition("task").sortWithinPartitions("length", "task")
            .mapInPandas(near_words, "word string, n_near long, best_n long, best string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("best")))
    found = -F.col("best.less") >= ratio * F.col("n")
    variants = saved(counts.join(near, "word", "left")
                     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(found, F.col("best.best")).alias("form"), F.when(found, -F.col("best.less")).alias("form_n")))
    most = counts.agg(F.max("n")).first()[0] or 0
    roots = _roots(variants.where("form is not null"), most, ratio)
    return (variants.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
