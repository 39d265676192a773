"""Encoding many texts with a public tokenizer file, each distinct piece of text once.

A library call costs about ten microseconds per word, and most words of a
corpus have been seen before. Texts are cut at places where the tokenizer
itself always cuts, so the ids of a text are those of its pieces in a row; a
bounded memo keeps the ids of pieces. Tokenizer files are read on the driver
and sent to the tasks, which need no copy of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Unicode white space, as a character class
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# Byte-level tokenizers leave the last white-space character of a run to the word that follows it.
PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Letters up to U+017F (without U+0130, which changes its length in lower case).
LATIN_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
# Pieces whose ids a worker keeps in each of two generations; pieces in use move on to the new one.
MEMO_PIECES = 300_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()

_loaded: dict[str, "PieceEncoder | SentencePieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """(name, content) of a tokenizer file for the tasks: a few megabytes, whatever the corpus."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((os.path.basename(path), f.read()))


class SentencePieceEncoder:
    """Ids of whole texts with a sentencepiece model, without begin and end tokens."""

    def __init__(self, content: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        return [np.array(ids, dtype="<u4").tobytes() for ids in self.model.encode([t or "" for t in texts], num_threads=1)]


class PieceEncoder:
    """Ids of texts with a tokenizers file, without added begin and end tokens, as packed little-endian uint32."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
                    for t in spec["added_tokens"])
        splitter = spec.get("pre_tokenizer") or {}
        normalizer = spec.get("normalizer")
        # The two families whose cuts are known; any other file is given whole texts.
        byte_level = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        words_only = (splitter.get("type") == "Sequence" and splitter["pretokenizers"][0].get("behavior") == "Removed"
                      and splitter["pretokenizers"][0].get("invert") is True)
        self.kind = "whole"
        if plain and added and byte_level and normalizer is None:
            self.kind = "bytes"
        elif plain and added and words_only:
            self.kind = "words"
            self.folds_case = any(n["type"] == "Lowercase" for n in (normalizer or {}).get("normalizers", []))
        if self.kind != "whole":
            self.mark, self.mark_id = next(iter(added.items()))
            self.added = list(added)
            self.tails = dict(zip(["", ".", ","], self._encode_apart(["", ".", ","])))
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.memo: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.kind == "words":
            return text.replace("\n", " ").split(" ")
        if any(a in text for a in self.added):
            # an added token ends the piece before it
            parts = re.split("(" + "|".join(map(re.escape, self.added)) + ")", text)
            return [p for part in parts for p in ([part] if part in self.added else PIECE.findall(part))]
        return PIECE.findall(text)

    def _encode_apart(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece: all go through the library as one text, held apart by an added token."""
        odd = [i for i, p in enumerate(pieces) if any(a in p for a in self.added)]
        if odd:
            out = dict(zip(odd, self.tokenizer.encode_batch_fast([pieces[i] for i in odd], add_special_tokens=False)))
            rest = iter(self._encode_apart([p for i, p in enumerate(pieces) if i not in out]))
            return [np.array(out[i].ids, dtype="<u4").tobytes() if i in out else next(rest) for i in range(len(pieces))]
        if not pieces:
            return []
        joined = self.tokenizer.encode_batch_fast([self.mark.join(pieces)], add_special_tokens=False)[0].ids
        ids = np.array(joined, dtype="<u4")
        cuts = np.concatenate([[-1], np.flatnonzero(ids == self.mark_id), [len(ids)]]).tolist()
        data = ids.tobytes()
        return [data[4 * a + 4:4 * b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _plain(self, word: str) -> str:
        """What the model itself is given for a word of Latin letters, for which the steps before it are known."""
        if word.isascii():
            return word.replace(" ", BYTE_LETTERS[32])
        return word.encode().decode("latin-1").translate(BYTE_LETTERS)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces; a full stop or comma behind a word is cut off, as the tokenizer does."""
        memo, old, tails, packed, tokenize = self.memo, self.old, self.tails, self.packed, self.tokenizer.model.tokenize
        folds = self.kind == "words" and self.folds_case
        rest = []
        for piece in pieces:
            if piece in old:
                memo[piece] = old[piece]
                continue
            tail = piece[-1:]
            word, tail = (piece[:-1], tail) if tail == "." or tail == "," else (piece, "")
            letters = word[1:] if word[:1] == " " else word
            if letters.isalpha() and (letters.isascii() or LATIN_LETTERS.fullmatch(letters)):
                if folds:
                    word = word.lower()
                ids = memo.get(word) or old.get(word)
                if ids is None:
                    ids = memo[word] = b"".join([packed[t.id] for t in tokenize(self._plain(word))])
                memo[piece] = ids + tails[tail] if tail else ids
            else:
                rest.append(piece)
        memo.update(zip(rest, self._encode_apart(rest)))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Packed ids of each text; null counts as empty."""
        if self.kind == "whole":
            return [np.array(e.ids, dtype="<u4").tobytes()
                    for e in self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
        if len(self.memo) > MEMO_PIECES:
            self.memo, self.old = {}, self.memo
        cut = [self._pieces(text or "") for text in texts]
        self._learn(list(set().union(*cut).difference(self.memo)))
        known = self.memo.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]


def encoder(shared: Broadcast) -> PieceEncoder | SentencePieceEncoder:
    """The worker's encoder for a shared file, made once per worker."""
    name, content = shared.value
    key = f"{name}:{hash(content)}"
    if key not in _loaded:
        _loaded[key] = SentencePieceEncoder(content) if name.endswith(".model") else PieceEncoder(content)
    return _loaded[key]
