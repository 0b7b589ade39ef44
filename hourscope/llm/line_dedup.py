"""Remove lines that nearly repeat an earlier line of any document.

Two lines are near when few words have to be inserted, deleted or replaced to
turn one into the other: at most ``edits``, and at most one for every ``SHARE``
words of the shorter line.

The shorter line, of two that may differ by n edits, is cut into n + 1 segments
of words; n edits leave one of them whole.  Each line is indexed by its segments,
and probes the index for every length within reach, with the runs of words at
the few places to which edits before and behind can have moved a segment.  Lines
of about the same length have segments of the same length, so that most of these
runs serve for several lengths.  Pairs that meet are compared by a bit-parallel edit
distance that follows only the diagonals within reach.

A line goes if any earlier line is near.  Lines that share a segment with many
others are first compared with the earliest of these, their hub.  Those that it
doesn't settle are compared only with lines that differ from the hub in part as
they do.  Equal lines count as one throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourscope.llm.batches import few_at_once
from hourscope.llm.picking import BROADCAST_IDS, pick
from hourscope.llm.shingles import mixed, powers
from hourscope.session import ship_library
from hourscope.sources.workspace import checkpoint_dir

EDITS = 3
#: Words of the shorter line for each edit.
SHARE = 5
#: More lines than this with the same segment are a crowd.
CROWD = 8
#: Lines whose keys are worked out together.
LINES_AT_ONCE = 2000


def edits_allowed(words: int, edits: int) -> int:
    """Edits by which a line of ``words`` words may differ from one at least as long."""
    return min(edits, words // SHARE)


def within_edits(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether the edit distance of two strings, or two lists of words, is at most ``edits``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    # Lines under one key mostly share a long beginning, which costs nothing.
    same, step = 0, 1 << len(b).bit_length()
    while step := step >> 1:
        if a[same : same + step] == b[same : same + step] and same + step <= len(b):
            same += step
    a, b = a[same:], b[same:]
    if len(a) <= edits:
        return True
    # Bit r stands for row j - edits + r of column j, so the band moves down by one row each column.
    band = 2 * edits + 1
    full, last = (1 << band) - 1, 1 << (band - 1)
    up, down, distance = full ^ ((1 << edits) - 1), 0, edits
    places = dict.fromkeys(b, 0)
    for i, char in enumerate(a):
        if char in places:
            places[char] |= 1 << i
    for j, char in enumerate(b, 1):
        start = j - edits - 1
        same = (places[char] >> start if start > 0 else places[char] << -start) & full
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = (down | ~(diagonal | up)) & full, diagonal & up
        if j <= len(a) - edits:
            distance += not diagonal & last
        else:
            row = 1 << (len(a) - 1 - start)
            distance += bool(right_up & row) - bool(right_down & row)
        # No column that is left can lower the distance by more than one.
        if distance > edits + len(b) - j:
            return False
        diagonal = (diagonal & full) >> 1
        up, down = (right_down | ~(diagonal | right_up)) & full, diagonal & right_up
    return distance <= edits


def segments(words: int, count: int) -> list[tuple[int, int]]:
    """(start, length) of ``count`` segments, equal in length and alike for lines of about as many words.

    The first half of them is counted from the line's start and the others from
    its end, so that a probing line finds most at the same places whatever the
    length of the other line.  Words left over lie in the middle.
    """
    length = words // count
    return [(i * length if 2 * i < count else words - (count - i) * length, length) for i in range(count)]


@lru_cache(maxsize=10_000)
def index_runs(words: int, edits: int) -> np.ndarray:
    """Rows (start, length, kind) of a line's own segments; none if it may not differ from a longer line."""
    allowed = edits_allowed(words, edits)
    own = segments(words, allowed + 1) if allowed else []
    return np.array([(*segment, allowed * 64 + i) for i, segment in enumerate(own)], np.int64).reshape(-1, 3)


@lru_cache(maxsize=10_000)
def probe_runs(words: int, edits: int) -> np.ndarray:
    """Rows (start, length, kind) of the runs that can be a segment of a near line of the same length or shorter."""
    found = set()
    for whole in range(max(0, words - edits), words + 1):
        longer = words - whole
        for i, (start, length, kind) in enumerate(index_runs(whole, edits).tolist()):
            # Of the edits, i fall before the first whole segment, and the others behind it.
            behind = edits_allowed(whole, edits) - i
            first = max(0, start - i, start + longer - behind)
            last = min(words - length, start + i, start + longer + behind)
            found |= {(place, length, kind) for place in range(first, last + 1)}
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def run_keys(lines: list[list[str]], runs_of: Callable[[int, int], np.ndarray], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each run that ``runs_of`` names in each line, and the place of its line in ``lines``."""
    counts = [len(words) for words in lines]
    runs = [runs_of(count, edits) for count in counts]
    owner = np.repeat(np.arange(len(lines)), [len(r) for r in runs])
    if not len(owner):
        return np.zeros(0, np.int64), owner
    start, length, kind = np.concatenate(runs).T
    data = np.frombuffer(" ".join(chain.from_iterable(lines)).encode("utf-8", "replace"), np.uint8)
    ends = np.append(np.flatnonzero(data == ord(" ")), len(data))
    starts = np.append(0, ends[:-1] + 1)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    first = (np.cumsum(counts) - counts)[owner] + start
    hashes = (sums[ends[first + length - 1]] - sums[starts[first]]) * down[starts[first]]
    return mixed(mixed(hashes) + kind.astype(np.uint64)).view(np.int64), owner


def index_keys(words: list[str], edits: int) -> list[int]:
    """Keys under which a line is indexed."""
    return run_keys([words], index_runs, edits)[0].tolist()


def probe_keys(words: list[str], edits: int) -> list[int]:
    """Keys under which near lines of the same length or shorter are indexed, at least one for each."""
    return run_keys([words], probe_runs, edits)[0].tolist()


def _keyed(lines: DataFrame, runs_of: Callable[[int, int], np.ndarray], edits: int) -> DataFrame:
    """Rows (key, line) for all keys of all lines."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), LINES_AT_ONCE):
                part = batch.iloc[start : start + LINES_AT_ONCE]
                found, owner = run_keys([text.split() for text in part["text"]], runs_of, edits)
                yield pd.DataFrame({"key": found, "line": part["line"].to_numpy()[owner]})

    return lines.select("line", "text").mapInPandas(keys, "key bigint, line bigint")


def marks(words: list[str], hub: list[str], edits: int) -> tuple[list[int], int]:
    """Keys of the differences between a line and the hub of its crowd, and their number.

    A difference is a pair of neighbouring words that only one of the two has.
    An edit makes two new pairs at most and breaks two, so lines near each other
    share one of the first 2 * ``edits`` + 1 new pairs in a fixed order.  Where
    both have fewer than that they share one of the first 4 * ``edits`` + 1
    differences, or have no more than 4 * ``edits`` between them.
    """
    own, other = set(zip(words, words[1:])), set(zip(hub, hub[1:]))
    new = sorted(xxh64_intdigest(" ".join(pair)) for pair in own - other)
    found = new[: 2 * edits + 1]
    if len(new) <= 2 * edits:
        every = new + [xxh64_intdigest(" ".join(pair), 1) for pair in other - own]
        found = found + sorted(key ^ 1 for key in every)[: 4 * edits + 1]
    return np.array(found, np.uint64).view(np.int64).tolist(), len(own ^ other)


def _with_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the texts ``text_a`` and ``text_b`` of the lines ``a`` and ``b``."""
    ids = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct().checkpoint()
    texts = pick(lines.select("line", "text"), ids, "line").checkpoint()
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("line").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs


def _near(a: list[str], b: list[str], edits: int) -> bool:
    return within_edits(a, b, edits_allowed(min(len(a), len(b)), edits))


def _near_pairs(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are near."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_near(x.split(), y.split(), edits) for x, y in zip(a, b, strict=True)], dtype=bool)

    return _with_texts(pairs, lines).filter(near("text_a", "text_b")).select("a", "b")


def _compared_with_hubs(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Rows (hub, line, near, marks, size) for pairs of a hub ``a`` and a line ``b``."""

    @F.pandas_udf("near boolean, marks array<bigint>, size int")
    def compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows = []
        for hub, line in zip(a, b, strict=True):
            hub, line = hub.split(), line.split()
            rows.append((_near(hub, line, edits), *marks(line, hub, edits)))
        return pd.DataFrame(rows, columns=["near", "marks", "size"])

    found = _with_texts(pairs, lines).select(F.col("a").alias("hub"), F.col("b").alias("line"), compared("text_a", "text_b").alias("found"))
    return found.select("hub", "line", "found.*")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_lines(lines: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """Those of the ``lines`` (line, text), all different, that are near one with an earlier place (line, first)."""
    placed = places.select("line", "first")
    index = _keyed(lines, index_runs, edits).checkpoint()
    crowds = index.groupBy("key").count().filter(F.col("count") > CROWD).select("key").checkpoint()
    # One row without a line stands for each crowd.
    asked = pick(index, crowds, "key", "left_anti").select("key", F.col("line").alias("indexed")).union(
        crowds.select("key", F.lit(None).cast("bigint"))
    )
    met = _keyed(lines, probe_runs, edits).join(asked, "key").filter("indexed is null or indexed != line").checkpoint()

    # A line also probes for its own segments, so these are all lines of each crowd.
    members = met.filter("indexed is null").join(placed, "line")
    hubs = members.groupBy("key").agg(F.min_by("line", "first").alias("a"))
    with_hub = members.join(hubs, "key").filter("a != line").select("a", F.col("line").alias("b")).distinct().checkpoint()
    compared = _compared_with_hubs(with_hub, lines, edits).checkpoint()
    settled = compared.filter("near").select("line").distinct().checkpoint()

    # The others can still be near a line of their crowd that differs from the hub in the same way.
    members = compared.join(placed, "line").join(settled.withColumn("done", F.lit(True)), "line", "left")
    marked = members.select("hub", "line", "first", "done", F.explode("marks").alias("mark"))
    slight = members.filter(F.col("size") <= 4 * edits).select("hub", "line", "first", "done", "size")
    later = (F.col("one.first") < F.col("other.first")) & F.col("other.done").isNull()
    alike = marked.alias("one").join(marked.alias("other"), ["hub", "mark"]).filter(later)
    both_slight = slight.alias("one").join(slight.alias("other"), "hub").filter(later & (F.col("one.size") + F.col("other.size") <= 4 * edits))

    apart = met.filter("indexed is not null").select(*_ordered(F.col("indexed"), F.col("line")))
    one, other = F.col("one.line"), F.col("other.line")
    rest = apart.union(alike.select(*_ordered(one, other))).union(both_slight.select(*_ordered(one, other))).distinct().checkpoint()
    near = _near_pairs(rest, lines, edits)
    for side in "ab":
        near = near.join(placed.select(F.col("line").alias(side), F.col("first").alias(f"first_{side}")), side)
    return settled.union(near.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")))).distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines near an earlier one from the text; add ``n_lines`` and ``n_removed``.

    Earlier means a smaller id, or further up in the same text.  Lines are
    judged as they came in: one that is near a removed line goes too.  Lines of
    fewer than ``SHARE`` words go only if they equal an earlier one, and blank
    lines always stay.  Null texts stay null with 0 lines.  Ids should be
    unique: rows that share one lose the same places.  Rows with a null id stay
    as they are.  Other columns are kept, whatever their names.
    """
    checkpoint_dir(docs.sparkSession)
    ship_library(docs.sparkSession)
    split = F.split(F.col(text_col), "\n", -1)
    every = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(split).alias("place", "text"))
    lines = every.filter(F.col("text").rlike(r"\S")).select(F.struct("id", "place").alias("at"), F.xxhash64("text").alias("line"), "text")

    places = lines.groupBy("line").agg(F.min("at").alias("first"), F.count("*").alias("times")).checkpoint()
    several = places.filter("times > 1").select("line", "first")
    again = lines.select("line", "at").join(several, "line").filter("at > first").select("at").checkpoint()
    near = near_lines(pick(lines, again, "at", "left_anti"), places, edits)
    gone = again.union(places.join(near, "line").select("first"))
    return _without(docs, gone.groupBy("at.id").agg(F.collect_set("at.place").alias("places")).checkpoint(), split, id_col, text_col)


def _without(docs: DataFrame, gone: DataFrame, split: Column, id_col: str, text_col: str) -> DataFrame:
    """Texts without the lines at the ``places`` that ``gone`` (id, places) names."""

    def rest(text: str | None, places: list[int] | None) -> str | None:
        drop = set(places or ())
        return text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    @F.arrow_udf("string")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, removed in batches:
            for texts, places in zip(few_at_once(batch), few_at_once(removed), strict=True):
                yield pa.array(map(rest, texts, places), pa.string())

    old = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    few = (gone.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_IDS
    whole = docs.select(F.col(id_col).alias("id"), F.struct(*old).alias("doc"), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"))
    joined = whole.join(F.broadcast(gone) if few else gone, "id", "left")
    text = F.col("doc").getField(text_col)
    # Only texts that lose lines go through Python.
    changed = F.coalesce(kept(F.when(F.col("places").isNotNull(), text), F.col("places")), text)
    return joined.select(
        *(changed.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in old),
        F.when(text.isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"), F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
    )
