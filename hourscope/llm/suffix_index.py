"""Find and remove passages that an earlier document already has, with a growing family of suffix indexes.

Documents come in batches.  Each batch gets an array of suffixes in a fixed
order, is scanned together with the arrays of earlier batches for long matches,
and then joins them: arrays of equal size are merged, so n batches leave at most
log2(n) + 1 arrays and every suffix is merged as often at most.

An array doesn't hold every suffix.  Of all suffixes that start within reach of
a match of the least length, the one whose first bytes have the smallest hash is
kept, which is the same one wherever that text occurs.  A kept suffix stands for
the stretch of matches that chose it.  Suffixes are ordered by the hash of their
first bytes and then of their stretch: equal stretches of an earlier document
match as a whole.  Where only the first bytes are equal, the stretch is compared
match by match.

Most suffixes begin like no other document's.  These are found first, from
their first bytes alone, and don't enter the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourscope.llm.shingles import mixed, powers
from hourscope.session import ship_library
from hourscope.sources.workspace import empty_step, job_dir, new_run_id, write_step

#: Bytes of the shortest match, and of a suffix's start that decides its order.
LEAST_MATCH = 50
HEAD = 24
#: Low bits that hold a place in a text, up to 256 MB.
PLACE_BITS = 28

SUFFIXES = "head bigint, stretch bigint, id bigint, start int, stop int"


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def _hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to its stop."""
    back = powers(len(sums))[1]
    return mixed((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))


def kept_suffixes(data: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(head, stretch, start, stop) of a text's kept suffixes; stretches cover every match of ``least`` bytes."""
    if len(data) < least:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, np.int32))
    sums = _sums(data)
    at = np.arange(len(data) - HEAD + 1)
    heads = _hashes(sums, at, at + HEAD)
    low = np.uint64((1 << PLACE_BITS) - 1)
    # The smallest hash in reach, the leftmost of equal ones; its place comes along in the low bits.
    smallest, reach, wanted = (heads & ~low) | at.astype(np.uint64), 1, least - HEAD + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    chosen = (smallest & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    stop = np.concatenate((first[1:], [len(chosen)])) - 1 + least
    stretch = mixed(_hashes(sums, first, stop) + (chosen[first] - first).astype(np.uint64))
    return heads[chosen[first]].view(np.int64), stretch.view(np.int64), first.astype(np.int32), stop.astype(np.int32)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _suffixes(texts: DataFrame, least: int, schema: str) -> DataFrame:
    """The columns ``schema`` of the kept suffixes of (id, text), or only of those that begin at ``starts``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [kept_suffixes(text_bytes(t), least) for t in part["text"]]
                if "starts" in part:
                    wanted = [np.isin(f[2], s) for f, s in zip(found, part["starts"], strict=True)]
                    found = [[c[w] for c in f] for f, w in zip(found, wanted, strict=True)]
                head, stretch, start, stop = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = np.repeat(part["id"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"head": head, "stretch": stretch, "id": ids, "start": start, "stop": stop})[names]

    return texts.mapInPandas(suffixes, schema)


def shared_starts(texts: DataFrame, least: int) -> DataFrame:
    """Rows (id, starts): where the kept suffixes begin whose first bytes another id's suffix has, too."""
    head = W.partitionBy("head")
    rows = _suffixes(texts, least, "head bigint, id bigint, start int")
    shared = rows.withColumns({"least": F.min("id").over(head), "most": F.max("id").over(head)}).filter("least < most")
    return shared.groupBy("id").agg(F.collect_list("start").alias("starts"))


def suffix_array(texts: DataFrame, starts: DataFrame, least: int) -> DataFrame:
    """Kept suffixes of (id, text) that begin at ``starts``, rows as from :func:`shared_starts`."""
    return _suffixes(texts.join(starts, "id"), least, SUFFIXES)


def merge_scan(new: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Rows (id, start, stop, whole, new): stretches to remove, and those to compare match by match.

    Only the first document of each stretch is compared further: the others have it ``whole`` from that one.
    """
    rows = new.withColumn("new", F.lit(True))
    for level in levels:
        rows = rows.unionByName(level.withColumn("new", F.lit(False)))
    head, same = W.partitionBy("head"), W.partitionBy("head", "stretch")
    scanned = rows.withColumn("first", F.min("id").over(same)).withColumns({
        "least": F.min("stretch").over(head), "most": F.max("stretch").over(head), "fresh": F.max("new").over(head),
    })
    whole = F.col("first") < F.col("id")
    wanted = F.when(whole, F.col("new")).otherwise(F.col("fresh") & (F.col("least") < F.col("most")))
    return scanned.filter(wanted).select("id", "start", "stop", whole.alias("whole"))


def _matches(data: np.ndarray, spans: Sequence[dict], least: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of every ``least`` bytes within the spans."""
    first = np.array([s["start"] for s in spans])
    counts = np.array([s["stop"] for s in spans]) - least + 1 - first
    at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    # Rows may share an id, and a span be of the longer text.
    at = at[at + least <= len(data)]
    return _hashes(_sums(data), at, at + least).view(np.int64), at.astype(np.int32)


def compare_matches(partly: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Rows (id, start, stop) of single matches, in stretches (id, start, stop), that a smaller id has too."""

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                found = [_matches(text_bytes(t), spans, least) for t, spans in zip(part["text"], part["spans"], strict=True)]
                match, start = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = np.repeat(part["id"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"match": match, "id": ids, "start": start})

    spans = partly.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    found = texts.join(spans, "id").mapInPandas(matches, "match bigint, id bigint, start int")
    earlier = F.min("id").over(W.partitionBy("match"))
    return found.withColumn("first", earlier).filter("first < id").select("id", "start", (F.col("start") + least).alias("stop"))


def repeated_spans(texts: DataFrame, least: int, batches: int) -> DataFrame:
    """Overlapping spans (id, start, stop) of (id, text) that a smaller id has too."""
    folder = job_dir(texts.sparkSession, f"passages/{new_run_id()}")
    starts = write_step(shared_starts(texts, least), f"{folder}/starts")
    suffixes = write_step(suffix_array(texts, starts, least), f"{folder}/suffixes")
    cuts = texts.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)] or [1.0], 10_000)).first()[0] or []
    cuts = sorted({*cuts})[: batches - 1]
    levels: list[tuple[int, DataFrame]] = []
    scans = []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True)):
        new = suffixes
        new = new if low is None else new.filter(F.col("id") > low)
        new = new if high is None else new.filter(F.col("id") <= high)
        scans.append(write_step(merge_scan(new, [level for _, level in levels]), f"{folder}/scan{i}"))
        if i < len(cuts):
            size = 1
            while levels and levels[-1][0] == size:
                new = new.union(levels.pop()[1])
                size *= 2
            firsts = new.groupBy("head", "stretch").agg(F.min(F.struct("id", "start", "stop")).alias("at"))
            levels.append((size, write_step(firsts.select("head", "stretch", "at.*"), f"{folder}/level{i}")))
    for step in ("starts", "suffixes", *[f"level{i}" for i in range(len(cuts))]):
        empty_step(texts.sparkSession, f"{folder}/{step}")
    scanned = reduce(DataFrame.union, scans)
    # A stretch can wait for its comparison in several batches.
    partly = scanned.filter(~F.col("whole")).drop("whole").distinct()
    matches = write_step(compare_matches(partly, texts, least), f"{folder}/matches")
    return scanned.filter("whole").drop("whole").union(matches)


def drop_repeated_passages(docs: DataFrame, least: int = LEAST_MATCH, batches: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_bytes, kept, spans): UTF-8 texts without the bytes of long matches with a smaller id.

    A byte goes if a string of ``least`` bytes that covers it starts in a
    document with a smaller id, too.  Matches are judged on the texts as they
    came in.  ``spans`` are the removed runs as (start, stop).  A null text is
    empty; a row with a null id keeps its text.  Ids should be unique.
    """
    if not HEAD <= least:
        raise ValueError(f"least must be {HEAD} or more")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"], strict=True):
                data = text_bytes(text)
                steps = np.zeros(len(data) + 1, np.int32)
                if starts is not None:
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, stops, -1)
                gone = np.concatenate(([False], np.cumsum(steps[:-1]) > 0, [False]))
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                spans = [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
                rows.append((len(data), data[~gone[1:-1]].tobytes(), spans))
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), **dict(zip(("n_bytes", "kept", "spans"), zip(*rows, strict=True), strict=True))})

    spans = repeated_spans(texts.filter("id is not null"), least, batches)
    by_id = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("at"))
    joined = texts.join(by_id, "id", "left").select("id", "text", F.col("at.start").alias("starts"), F.col("at.stop").alias("stops"))
    return joined.mapInPandas(cut, "id bigint, n_bytes bigint, kept binary, spans array<struct<start:int,stop:int>>")
