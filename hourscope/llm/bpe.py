"""Byte-level BPE: encode texts to token ids and decode them again.

Reads the vocabulary, merges and added tokens of a ``tokenizer.json`` file and
gives the ids that file defines.  Each piece of text starts as a doubly linked
list of byte symbols; a heap hands out the pair with the lowest merge rank,
leftmost first, and entries whose symbols have since been merged are skipped.
Words repeat, so each Python worker remembers the ids of recent ones.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourscope.llm.byte_tokens import in_parts
from hourscope.session import ship_library

#: How byte-level tokenizers cut text before merging: contractions, words, numbers, signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces remembered by a worker, twice about 12 MB: when they are full, those not met again since the last time go.
REMEMBERED = 50_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairCoder(dict):
    """Encoder and decoder; as a dict it maps pieces of text to their packed ids."""

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        value = {letter: b for b, letter in enumerate(letters)}
        self.start = [vocab[letter] for letter in letters]
        self.merges = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(value[c] for c in token) for token, i in vocab.items()}
        self.strings |= {i: token.encode() for token, i in self.added.items()}
        self.pieces = regex.compile(PIECES)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None

    def merge(self, symbols: list[int]) -> list[int]:
        end, merges = len(symbols), self.merges
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = []
        for at in range(end - 1):
            pair = symbols[at], symbols[at + 1]
            if pair in merges:
                heap.append((merges[pair][0], at, pair))
        heapq.heapify(heap)
        while heap:
            _, at, pair = heapq.heappop(heap)
            to = after[at]
            # Stale when either symbol is gone or has become another one since.
            if to >= end or symbols[at] != pair[0] or symbols[to] != pair[1]:
                continue
            symbols[at], symbols[to] = merges[pair][1], -1
            after[at] = following = after[to]
            if following < end:
                before[following] = at
                pair = symbols[at], symbols[following]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], at, pair))
            if (previous := before[at]) >= 0:
                pair = symbols[previous], symbols[at]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], previous, pair))
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            merged = self.merge([self.start[b] for b in piece.encode()])
            ids = struct.pack(f"<{len(merged)}I", *merged)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids packed as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.added:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.__getitem__, self.pieces.findall(part)))
        return b"".join(out)


def joined(strings: dict[int, bytes], ids: bytes) -> str:
    """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Tokenizer:
    """Column functions for one ``tokenizer.json``, read by the caller's process and broadcast (a few MB)."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        with open(path, encoding="utf-8") as file:
            coder = BytePairCoder(file.read())
        # All that decoding needs, so its workers don't hold the merges as well, nor those that encode the strings.
        self.strings = spark.sparkContext.broadcast(coder.strings)
        del coder.strings
        # Workers drop a broadcast coder, with the pieces it remembers, when they go on to other work.
        self.shared = spark.sparkContext.broadcast(coder)

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes an id; empty for null and empty texts."""
        shared = self.shared

        @F.pandas_udf("binary")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = shared.value
            for texts in batches:
                yield from in_parts(own.encode(t) if t else b"" for t in texts)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The text of ids made by :meth:`encode`."""
        strings = self.strings

        @F.pandas_udf("string")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for packed in batches:
                yield from in_parts(joined(strings.value, p) if p else "" for p in packed)

        return decode_ids(ids)


def token_count(ids: Column) -> Column:
    return (F.length(ids) / 4).cast("long")
