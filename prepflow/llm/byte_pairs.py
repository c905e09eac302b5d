"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Each pre-token is encoded on a contiguous array: the parts it is cut into and
the merge rank of every adjacent pair. The array is scanned for the lowest
rank, the boundary between that pair goes, and the two neighbouring ranks are
looked up again, until no pair can merge. Words of equal length are rows of one
numpy array, so a step handles thousands of them. Scanning is quadratic, so
words of more than ``SHORT_WORD`` bytes take their next pair from a heap
instead; both ways give the same ids.

``encode`` keeps ids as packed little-endian unsigned 32-bit integers, the
form in which token files for training store them.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHORT_WORD = 128

# Pieces whose ids one Python worker remembers before it drops the longer ones.
REMEMBERED_PIECES = 120_000

TEXTS_AT_ONCE = 200

# The split pattern of byte-level vocabularies: English contractions, runs of
# letters, of digits and of other signs with one leading space, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

_NEVER = 1 << 40

# A space beside other white space or at the end.
_ODD_SPACE = re.compile(r" (?:(?<=\s )|(?=\s|$))").search


def _byte_characters() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes in vocabulary files, by rule:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """What encoding and decoding need of a vocabulary file."""

    token_bytes: list[bytes]           # by id
    byte_ids: list[int]                # id of each single byte
    ranks: dict[int, int]              # left id << 20 | right id -> merge rank
    merged: list[int]                  # merge rank -> id of the joined token
    special: dict[str, int]            # texts that are one token as they stand


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON form of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    model, to_byte = data["model"], _byte_characters()
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in data.get("added_tokens") or []}
    token_bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        token_bytes[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    ranks, merged = {}, []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[ids[left] << 20 | ids[right]] = rank
        merged.append(ids[left + right])
    return Vocabulary(token_bytes, [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])],
                      ranks, merged, special)


class Encoder:
    """Encodes texts and remembers the packed ids of frequent pieces."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_PIECES):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(PATTERN).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        order = np.argsort(keys := np.fromiter(vocabulary.ranks, np.int64))
        self.pairs, self.pair_ranks = keys[order], np.fromiter(vocabulary.ranks.values(), np.int64)[order]
        self.merged = np.array(vocabulary.merged, np.int64)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts."""
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NEVER)

    def merge_short(self, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, given as rows of bytes.

        Every round takes the first pair of lowest rank from each row, so all
        rows lose one part and stay equally long. Returns ``(rows, ids)`` for
        the words that were done after each round.
        """
        parts, rows, done = self.byte_ids[words], np.arange(len(words)), []
        ranks = self.ranks_of(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                return [*done, (rows, parts)]
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            go = rank < _NEVER
            if not go.all():
                done.append((rows[~go], parts[~go]))
                rows, parts, ranks, best, rank = rows[go], parts[go], ranks[go], best[go], rank[go]
            each, length = np.arange(len(rows)), parts.shape[1]
            parts[each, best] = self.merged[rank]
            parts = parts[np.arange(length) != best[:, None] + 1].reshape(len(rows), length - 1)
            ranks = ranks[np.arange(length - 1) != best[:, None]].reshape(len(rows), length - 2)
            for of, left in ((best > 0, best - 1), (best < length - 2, best)):
                i, j = each[of], left[of]
                ranks[i, j] = self.ranks_of(parts[i, j], parts[i, j + 1])
        return done

    def merge_long(self, parts: list[int]) -> list[int]:
        rank_of, merged, n = self.vocabulary.ranks.get, self.vocabulary.merged, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 1) for i in range(n - 1)
                if (r := rank_of(parts[i] << 20 | parts[i + 1], _NEVER)) < _NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, j = heapq.heappop(heap)
            if parts[i] < 0 or after[i] != j or rank_of(parts[i] << 20 | parts[j], _NEVER) != rank:
                continue  # one of the two has merged with another part since
            parts[i], parts[j], after[i] = merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank_of(parts[a] << 20 | parts[b], _NEVER)) < _NEVER:
                    heapq.heappush(heap, (r, a, b))
        return [p for p in parts if p >= 0]

    def learn(self, words: set[str]) -> None:
        """Encode words and remember them."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8")
            by_length.setdefault(len(data), []).append((word, data))
        for length, some in by_length.items():
            if length > SHORT_WORD:
                for word, data in some:
                    ids = self.merge_long([self.vocabulary.byte_ids[b] for b in data])
                    self.known[word] = np.array(ids, "<u4").tobytes()
                continue
            table = np.frombuffer(b"".join(data for _, data in some), np.uint8).reshape(-1, length)
            for rows, ids in self.merge_short(table):
                packed, size = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                for i, row in enumerate(rows.tolist()):
                    self.known[some[row][0]] = packed[i * size: (i + 1) * size]

    def pieces(self, text: str) -> list[str]:
        """Cut a text without special tokens where a token always ends.

        A single space between other signs starts a word, so the parts between
        such spaces can be looked up whole; other texts are cut into words.
        """
        if not text or text[0] == " " or _ODD_SPACE(text):
            return self.words(text)
        first, *others = text.split(" ")
        return [first, *[" " + x for x in others]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of whole texts; none for a null or empty one."""
        special = self.vocabulary.special
        cut = [[x for part in self.special.split(text) for x in ([part] if part in special else self.pieces(part))]
               if self.special and text and self.special.search(text) else self.pieces(text or "") for text in texts]
        if len(self.known) > self.remembered:  # short pieces are the frequent ones
            short = {piece: ids for piece, ids in self.known.items() if len(piece) < 9}
            self.known = short if len(short) < self.remembered / 2 else {}
        new = {p: [p] if p[1:].isalpha() and p[0] == " " else self.words(p)
               for p in set().union(*cut).difference(self.known, special)}
        self.learn({w for words in new.values() for w in words}.difference(self.known))
        look = self.known.__getitem__
        for piece, words in new.items():
            if len(words) > 1:
                self.known[piece] = b"".join(map(look, words))
        for token, i in special.items():
            self.known[token] = struct.pack("<I", i)
        return [b"".join(map(look, some)) for some in cut]


# The encoder that a Python worker used last, so that its tasks share it.
_last: list[Encoder] = []


def _encoded(vocabulary: Vocabulary, texts: pd.Series) -> Iterator[bytes]:
    if not _last or _last[0].vocabulary is not vocabulary:
        _last[:] = [Encoder(vocabulary)]
    encoder = _last[0]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from encoder.encode(texts[at: at + TEXTS_AT_ONCE].tolist())


def decode(vocabulary: Vocabulary, packed: bytes | None) -> str:
    """Text of packed ids; bytes that are no UTF-8 become U+FFFD."""
    ids = np.frombuffer(packed or b"", "<u4").tolist()
    return b"".join(map(vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class BytePairCodec:
    """Column functions that encode and decode with one vocabulary.

    The driver reads the vocabulary file and broadcasts its content (a few MB),
    so executors need no copy of the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.shared = spark.sparkContext.broadcast(load_vocabulary(path))

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text; an empty binary for a null or empty text."""
        shared = self.shared

        @F.pandas_udf("binary")
        def ids(texts: pd.Series) -> pd.Series:
            return pd.Series(list(_encoded(shared.value, texts)), dtype=object)

        return ids(text)

    def decode(self, packed: Column) -> Column:
        """Text of packed token ids."""
        shared = self.shared

        @F.pandas_udf("string")
        def text(ids: pd.Series) -> pd.Series:
            return pd.Series([decode(shared.value, x) for x in ids], dtype=object)

        return text(packed)

    def digests(self, text: Column) -> Column:
        """Encode and decode a text, and keep ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        With these a stored tokenised corpus can be checked without its texts.
        """
        shared = self.shared

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digest(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([(len(ids) // 4, sha256(ids).hexdigest(),
                                  sha256(decode(shared.value, ids).encode()).hexdigest())
                                 for ids in _encoded(shared.value, texts)],
                                columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return digest(text)


def token_count(packed: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(packed) / 4).cast("long")
