"""Byte-level BPE as batched numpy merge rounds, and decoding.

New words of a batch lie end to end in one array of symbols. Each round looks
all neighbouring pairs up by binary search in the sorted pair keys, merges the
lowest-ranked pair of every word at all its places, and leaves finished words
out of the next round. The number of rounds follows the longest word, not the
number of words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .tokenizer_files import BYTE_LETTERS, MEMO_PIECES, PIECE, WHITE_SPACE, share_file

# How byte-level tokenizers cut text into words before merging.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
                     rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Symbols that are merged at once.
BATCH_SYMBOLS = 2_000_000
NO_RANK = np.iinfo(np.int64).max

_loaded: dict[int, "ByteBpe"] = {}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary file (tokenizers JSON)."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (splitter.get("type") != "ByteLevel" or not splitter.get("use_regex") or splitter.get("add_prefix_space")
                or spec.get("normalizer") or model.get("end_of_word_suffix") or model.get("ignore_merges")):
            raise ValueError("not a plain byte-level BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that change the text around them are not supported")
        vocab: dict[str, int] = model["vocab"]
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        self.first = np.array([vocab[BYTE_LETTERS[b]] for b in range(256)], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        words = {i: bytes(letters[c] for c in w) for w, i in vocab.items()} | {i: w.encode() for w, i in self.added.items()}
        table = [words.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(w) for w in table], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.memo: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, end to end, and the word of each id."""
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        place = np.arange(len(symbols))
        done = []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == key) & (owner[1:] == owner[:-1]), self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(rank, first)
            counts = np.diff(np.append(first, len(owner)))
            active = np.repeat(lowest != NO_RANK, counts)
            if not active.all():
                done.append((place[~active], owner[~active], symbols[~active]))
            hit = (rank == np.repeat(lowest, counts)) & active
            # of overlapping places of one pair, as in "aaa", the left one wins
            places = np.flatnonzero(hit)
            run = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1])) if len(places) else places
            within = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[within % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            active[places + 1] = False
            symbols, owner, place = symbols[active], owner[active], place[active]
        place, owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], owner[order]

    def _learn(self, pieces: list[str]) -> None:
        words: dict[str, int] = {}
        cut = []
        for piece in pieces:
            if piece in self.old:
                self.memo[piece] = self.old[piece]
            else:
                cut.append((piece, [words.setdefault(w, len(words)) for w in WORD.findall(piece)]))
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        packed: list[bytes] = []
        first = size = 0
        for i, word in enumerate(raw):
            size += len(word)
            if size >= BATCH_SYMBOLS or i == len(raw) - 1:
                ids, owner = self.merge(raw[first:i + 1])
                data = ids.astype("<u4").tobytes()
                ends = (4 * np.searchsorted(owner, np.arange(1, i + 2 - first))).tolist()
                packed += [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                first, size = i + 1, 0
        for piece, own in cut:
            self.memo[piece] = packed[own[0]] if len(own) == 1 else b"".join([packed[w] for w in own])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as packed little-endian uint32; null counts as empty.

        Added tokens are recognised inside texts and given their own id.
        """
        if len(self.memo) > MEMO_PIECES:
            self.memo, self.old = {}, self.memo
        cut = []
        for text in texts:
            text = text or ""
            if self.split and any(a in text for a in self.added):
                cut.append([p for part in self.split.split(text)
                            for p in ([part] if part in self.added else PIECE.findall(part))])
            else:
                cut.append(PIECE.findall(text))
        self.memo.update((a, i.to_bytes(4, "little")) for a, i in self.added.items())
        memo = self.memo
        new = {p for pieces in cut for p in pieces if p not in memo}
        if new:
            self._learn(list(new))
        return [b"".join(map(memo.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: Sequence[bytes]) -> list[str]:
        """Text of each id sequence, added tokens included; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int64)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        data = self.data[source].tobytes()
        at = np.concatenate([[0], ends])[np.cumsum([0, *(len(p) // 4 for p in packed)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


def bpe(shared: Broadcast) -> ByteBpe:
    """The worker's encoder for a shared vocabulary file, made once per worker."""
    content = shared.value[1]
    key = hash(content)
    if key not in _loaded:
        _loaded[key] = ByteBpe(content)
    return _loaded[key]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    ``vocabulary`` is the path of a byte-level BPE file. Returns (doc_id, ids,
    decoded): ids as packed little-endian uint32. A null or empty text has no
    ids and decodes to an empty text. Repeated rows are encoded each.
    """
    from .hashing import chunks

    shared = share_file(docs.sparkSession, vocabulary)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = bpe(shared)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for lo, hi in chunks(texts):
                packed = coder.encode(texts[lo:hi])
                yield pd.DataFrame({"doc_id": ids[lo:hi], "ids": packed, "decoded": coder.decode(packed)})

    return docs.select("doc_id", "text").mapInPandas(tokens, "doc_id long, ids binary, decoded string")
