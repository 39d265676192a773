"""Words of many texts and their 64-bit fingerprints, computed in flat numpy arrays.

Texts are laid end to end in one byte buffer. White space is the ASCII set
{space, tab, line feed, vertical tab, form feed, carriage return}; every other
byte belongs to a word, so multi-byte characters are never cut. A fingerprint
is a polynomial over the word's bytes modulo 2**64, read off a running sum and
then mixed, so the cost per byte does not depend on how long words are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
GRAM_BASE = 0xD6E8FEB86659FD93
# Texts are processed in groups of about this many bytes, which bounds memory.
CHUNK_BYTES = 2_000_000
# Smaller groups where each word takes a dozen arrays of its own.
SMALL_CHUNK_BYTES = 500_000

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a group of texts, in order.

    ``offsets[d]:offsets[d + 1]`` are the words of text d; ``begin`` and
    ``end`` are byte positions in ``data``.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: bytes
    prefixes: np.ndarray | None = None


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), np.uint64(base))
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs (first, last + 1) of about ``limit`` characters; a long text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield first, len(texts)


def split_words(texts: Sequence[str | None], lower: bool = False, separators: np.ndarray = _IS_SPACE,
                prefix_bytes: Sequence[int] = ()) -> Words:
    """Words of each text (null: none); ``lower`` folds A-Z only.

    ``separators`` says for each byte whether it parts words; a space must.
    With ``prefix_bytes``, ``prefixes`` has one row of fingerprints for the
    first so many bytes of every word.
    """
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = b" ".join(raw) + b" "
    buffer = np.frombuffer(data, dtype=np.uint8)
    if lower:
        buffer = _LOWER[buffer]
        data = buffer.tobytes()
    space = separators[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    begin, end = edge[0::2], edge[1::2]
    terms = buffer.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power_table(BASE, len(buffer))
    total = np.cumsum(terms, out=terms)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    inverse = _power_table(BASE_INVERSE, len(buffer))[begin]
    hashes = mix((total[end - 1] - before) * inverse)
    prefixes = None
    if prefix_bytes:
        prefixes = np.stack([mix((total[np.minimum(begin + n, end) - 1] - before) * inverse + np.uint64(n)) for n in prefix_bytes])
    lengths = np.fromiter((len(r) + 1 for r in raw), dtype=np.int64, count=len(raw))
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return Words(np.searchsorted(begin, edges), hashes, begin, end, data, prefixes)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of the n words from each position on; positions near the end give none.

    Longer runs are put together from runs of doubled length.
    """
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    out, have = None, 0
    run, length, factor = words, 1, GRAM_BASE
    rest = n
    while rest:
        if rest & 1:
            out = run if out is None else _joined(run, length, out, have, factor)
            have += length
        rest >>= 1
        if rest:
            run, length = _joined(run, length, run, length, factor), 2 * length
            factor = factor * factor % (1 << 64)
    return mix(out[: len(words) - n + 1])


def _joined(left: np.ndarray, n_left: int, right: np.ndarray, n_right: int, factor: int) -> np.ndarray:
    """left's n_left words followed by right's; factor is the base to the power n_left."""
    count = min(len(left), len(right) - n_left)
    return left[:count] + np.uint64(factor) * right[n_left:n_left + count]
