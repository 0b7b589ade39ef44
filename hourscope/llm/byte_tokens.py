"""Byte-level BPE from a file of ranks: encode texts to token ids and decode them again.

A ``.tiktoken`` file lists byte strings with their ranks, which are also their
ids.  Texts are cut into words, numbers, signs and white space.  A minimal
perfect hash gives the id of each piece that is in the vocabulary as a whole.
The others start as a linked list of bytes: a heap hands out the neighbours
whose joint bytes have the lowest rank, leftmost first, and entries that no
longer describe two neighbours are skipped.

Pieces are found and looked up for blocks of text at once.  Memory grows with
the longest run without white space, not with the longest text.
"""

from __future__ import annotations

import base64
import functools
import heapq
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourscope.llm.perfect_hash import PerfectHash
from hourscope.session import ship_library

#: Characters handled together.
BLOCK = 250_000

#: Merged pieces that a worker remembers, about 200 bytes each, and the longest of them in bytes.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 64

LETTER, NUMBER, SIGN, SPACE, SEAM = range(5)

#: Letters and digits of Unicode 16, for Python versions whose tables are older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]

WORD_END = regex.compile(r"(?<=\S)(?=\s)")


def character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or another sign."""
    of = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((of.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            kinds[first : last + 1] = kind
    kinds[[ord(c) for c in regex.findall(r"\s", "".join(map(chr, range(0x3001))))]] = SPACE
    return kinds


def piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces begin in a block of code points whose texts each end with a seam.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), a run of letters, of
    numbers or of signs with the blank before it, or white space.
    """
    size = len(codes)
    begins = np.ones(size + 3, bool)
    begins[1:size] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == SEAM)
    # White space leaves its last character to what follows: a blank joins it, another one stands alone.
    after = np.flatnonzero((kinds[1:] < SPACE) & (kinds[:-1] == SPACE)) + 1
    begins[after - 1] = True
    begins[after] = codes[after - 1] != ord(" ")
    marks = np.flatnonzero((codes == ord("'")) & begins[:size])
    first, second = codes[marks + 1], codes[np.minimum(marks + 2, size - 1)]
    two = np.isin(first, [ord(c) for c in "stmd"])
    three = (second == ord("e")) & np.isin(first, [ord("r"), ord("v")]) | (second == ord("l")) & (first == ord("l"))
    for chosen, length in ((marks[two], 2), (marks[three], 3)):
        begins[chosen + 1] = False
        begins[chosen + length] = True
    return np.flatnonzero(begins[:size])


class Merged(dict):
    """Results of ``merge`` by piece, worked out when first asked for and forgotten together when there are many."""

    def __init__(self, merge: Callable[[bytes], bytes]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.merge(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class ByteTokens:
    """Encoder and decoder for ``tokens``, the byte strings of the vocabulary, by ``ids``."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.tokens = list(ranks)
        self.ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.id_bits = int(self.ids.max()).bit_length()
        self.whole = PerfectHash(self.tokens)
        self.kinds = character_kinds()

    @functools.cached_property
    def ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens, self.ids.tolist()))

    @functools.cached_property
    def places_of(self) -> np.ndarray:
        """Start and length of each id's bytes among the letters of all tokens."""
        lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        found = np.zeros((2, int(self.ids.max()) + 1), np.int64)
        found[:, self.ids] = np.cumsum(lengths) - lengths, lengths
        return found

    @functools.cached_property
    def joined(self) -> dict[int, int]:
        """Rank of every token under each pair of tokens that it can be joined from (left id shifted, right id)."""
        ranks, found, shift = self.ranks, {}, self.id_bits
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << shift | right] = rank
        return found

    def merge(self, piece: bytes) -> bytes:
        """Packed ids of a piece that isn't in the vocabulary as a whole."""
        size, shift, join = len(piece), self.id_bits, self.joined.get
        # Arrays take a quarter of the memory, lists a little less time.
        numbers = list if size <= LONGEST_REMEMBERED else functools.partial(array, "q")
        ids = numbers(map(self.single.__getitem__, piece))
        before, after = numbers(range(-1, size - 1)), numbers(range(1, size + 1))
        # Rank of each symbol joined with the next one; -1 where there is none or the symbol is gone.
        rank = numbers(join(left << shift | right, -1) for left, right in zip(ids, ids[1:]))
        rank.append(-1)
        # A heap entry holds a rank and, in the lowest bits, a place in the piece.
        bits = size.bit_length()
        places = (1 << bits) - 1
        heap = [r << bits | at for at, r in enumerate(rank) if r >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            best, at = entry >> bits, entry & places
            if rank[at] != best:
                continue
            gone = after[at]
            ids[at] = best
            ids[gone] = rank[gone] = rank[at] = -1
            after[at] = following = after[gone]
            if following < size:
                before[following] = at
                rank[at] = new = join(best << shift | ids[following], -1)
                if new >= 0:
                    heapq.heappush(heap, new << bits | at)
            if (previous := before[at]) >= 0:
                rank[previous] = new = join(ids[previous] << shift | best, -1)
                if new >= 0:
                    heapq.heappush(heap, new << bits | previous)
        return array("I", [i for i in ids if i >= 0]).tobytes()

    @functools.cached_property
    def single(self) -> list[int]:
        return [self.ranks[bytes([b])] for b in range(256)]

    @functools.cached_property
    def merged(self) -> Merged:
        return Merged(self.merge)

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, all of them looked up together."""
        block = "\n".join(texts) + "\n"
        codes = np.frombuffer(block.encode("utf-32-le"), "<u4")
        seams = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        kinds = self.kinds[codes]
        kinds[seams] = SEAM
        starts = piece_starts(codes, kinds)
        ends = np.append(starts[1:], len(codes))
        real = kinds[starts] != SEAM
        starts, ends = starts[real], ends[real]
        last_piece = np.searchsorted(starts, seams)
        data = block.encode()
        if len(data) > len(codes):
            widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            places = np.append(0, np.cumsum(widths))
            starts, ends = places[starts], places[ends]

        places = self.whole.find(np.frombuffer(data, np.uint8), starts, ends - starts)
        missed = places < 0
        merged = [self.merged[data[start:end]] for start, end in zip(starts[missed].tolist(), ends[missed].tolist())]
        counts = np.ones(len(starts), np.int64)
        counts[missed] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = np.empty(int(counts.sum()), "<u4")
        by_merging = np.repeat(missed, counts)
        ids[~by_merging] = self.ids[places[~missed]]
        ids[by_merging] = np.frombuffer(b"".join(merged), "<u4")
        cuts = np.append(0, np.cumsum(counts))[last_piece].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text; long texts are cut where a word ends, which changes no piece."""
        block, finishes, size, ready = [], [], 0, []
        for text in texts:
            at = 0
            while at <= len(text):
                end = WORD_END.search(text, at + BLOCK) if len(text) - at > BLOCK else None
                end = end.start() if end else len(text)
                block.append(text[at:end])
                finishes.append(end == len(text))
                size += end - at + 1
                at = end if end < len(text) else end + 1
                if size >= BLOCK:
                    yield from self._finished(block, finishes, ready)
                    block, finishes, size = [], [], 0
        if block:
            yield from self._finished(block, finishes, ready)

    def _finished(self, block: list[str], finishes: list[bool], ready: list[bytes]) -> Iterator[bytes]:
        for ids, last in zip(self.encode_block(block), finishes):
            ready.append(ids)
            if last:
                yield b"".join(ready)
                ready.clear()

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed ids, gathered for a block of ids at once."""
        ids, out = np.frombuffer(packed, "<u4"), []
        for at in range(0, len(ids), BLOCK):
            starts, lengths = self.places_of[:, ids[at : at + BLOCK]]
            ends = np.cumsum(lengths)
            out.append(self.whole.letters[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)].tobytes())
        return b"".join(out)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def in_parts(values: Iterable[bytes | str]) -> Iterator[pd.Series]:
    """Series of a few MB at most, or of one value, so that a batch's results don't wait for each other in memory."""
    part, size = [], 0
    for value in values:
        part.append(value)
        size += len(value)
        if size >= 4 * BLOCK:
            yield pd.Series(part, dtype=object)
            part, size = [], 0
    if part:
        yield pd.Series(part, dtype=object)


class RankedTokenizer:
    """Column functions for one file of ranks, read by the caller's process and broadcast (a few MB)."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        self.shared = spark.sparkContext.broadcast(ByteTokens(read_ranks(path)))

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes an id; empty for null and empty texts."""
        shared = self.shared

        @F.pandas_udf("binary")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield from in_parts(shared.value.encode(t or "" for t in texts))

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes behind ids made by :meth:`encode`; empty for null."""
        shared = self.shared

        @F.pandas_udf("binary")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for packed in batches:
                yield from in_parts(shared.value.decode(p or b"") for p in packed)

        return decode_ids(ids)
