"""Column expressions shared by every job: labels, split buckets and tokens.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the work stays inside whole-stage code generation on the executors; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillspark.functions.stopwords import content_stop_words

# The six characters the whitespace tokeniser cuts at (Java's ``\s``):
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A word token: a maximal run of two or more Unicode letters, digits or
# underscores.
WORD_RUN = "[\\p{L}\\p{N}_]{2,}"

# Split parameters: seed of the hash and the bucket at which the test set starts.
SPLIT_SEED = 100
SPLIT_BUCKETS = 10_000
TEST_FROM_BUCKET = 8_000

# Sampling uses its own salt so that sampled rows are independent of the split.
SAMPLE_SALT = "sample:"
SAMPLE_BUCKETS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_author(author: Column | str) -> Column:
    """Integer label from a raw author value, or null when malformed.

    Leading and trailing white space is ignored; what remains must be one or
    more ASCII digits (leading zeros allowed). Values that overflow an int
    are treated as malformed.
    """
    a = _col(author)
    digits = F.regexp_extract(a, f"^{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*\\z", 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def hash_bucket(key: Column | str, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS,
                salt: str = "") -> Column:
    """Stable bucket of a key: first 8 hex digits of md5('<salt><seed>:<key>') mod buckets.

    It depends only on the key, never on row order or partitioning, so a
    split or sample is reproducible on any cluster layout.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_of(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """'test' for buckets 8000..9999, else 'train' (an 80/20 split)."""
    return F.when(hash_bucket(key, seed) >= TEST_FROM_BUCKET, F.lit("test")).otherwise(F.lit("train"))


def sample_keep(key: Column | str, fraction: float, seed: int = SPLIT_SEED) -> Column:
    """True for keys whose sample bucket falls below ``fraction`` of the buckets."""
    cut = int(round(fraction * SAMPLE_BUCKETS))
    return hash_bucket(key, seed, SAMPLE_BUCKETS, SAMPLE_SALT) < F.lit(cut)


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case tokens cut at every single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped, the
    way Java's ``String.split`` behaves; an empty string gives one empty
    token, white space only gives none, and null gives none.
    """
    lowered = F.lower(_col(text))
    trimmed = F.regexp_replace(lowered, f"{WHITESPACE_CLASS}+\\z", "")
    return (F.when(lowered.isNull(), F.array().cast("array<string>"))
            .when(lowered == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1)))


def remove_stop_words(tokens: Column | str, words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words (compared in lower case), keeping order, repeats and empty tokens."""
    stop = list(words if words is not None else content_stop_words())
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def content_tokens(text: Column | str) -> Column:
    """Whitespace tokens without English stop words and the 'â' artefact."""
    return remove_stop_words(whitespace_tokens(text))


def word_tokens(text: Column | str) -> Column:
    """Lower-case runs of two or more letters, digits or underscores; stop words kept."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), F.lit(0)),
                      F.array().cast("array<string>"))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Runs of ``n`` consecutive tokens joined by one space; empty below ``n`` tokens."""
    t = _col(tokens)
    if n == 1:
        return t
    # The i-th n-gram joins position i of n shifted copies of the list. The
    # list is never referenced inside a lambda, so it is evaluated once per
    # row rather than once per n-gram.
    length = F.greatest(F.size(t) - (n - 1), F.lit(0))
    grams = F.slice(t, 1, length)
    for shift in range(1, n):
        grams = F.zip_with(grams, F.slice(t, shift + 1, length),
                           lambda left, right: F.concat(left, F.lit(" "), right))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))
