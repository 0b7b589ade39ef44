"""Jaccard similarity join of documents on word shingles, giving linked groups.

Documents with equal shingle sets are one node.  The shingles of all sets are
put into one order: rare ones first, by hash, then frequent ones.  Two similar
sets have one of the first shingles of each (the prefix) in common, because
whatever is missing there counts against them.

Rare shingles are indexed singly.  A prefix reaches the frequent ones only when
nearly all of a text is common material.  For such sets it is extended until two
similar sets have more shingles in common there than there are buckets of
hashes; two of these then share a bucket, so combinations of two frequent
shingles from the same bucket are indexed instead.

Sets under one key are first compared with the smallest of them, and then only
with those that this has not already put into the same group.  A group of many
near copies thus costs a comparison for each member, not for each pair.  Before whole
sets are compared, a few bytes for each tell most pairs that can't be similar.

Many copies of one text may each be too unlike the smallest, and share all its
keys.  Under such a key the sets are indexed again, by what sets them apart from
the smallest: two similar sets of which one isn't similar to it have part of
that in common, while copies changed in different places don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourscope.llm.batches import ROWS, few_at_once
from hourscope.llm.components import connected_components
from hourscope.llm.picking import pick
from hourscope.llm.shingles import mixed, shingle_set
from hourscope.session import ship_library
from hourscope.sources.workspace import checkpoint_dir

#: A shingle that more sets than this have among their first ones is frequent ...
FREQUENT = 64
#: ... but at most so many are told apart and broadcast, 8 bytes each.
MOST_FREQUENT = 1_000_000
#: A crowd of sets that a comparison with its smallest hardly divides is compared in pairs, up to this size.
PAIRED = 16 * FREQUENT

HASHES = pa.list_(pa.int64())
DESCRIPTION = pa.struct({"n": pa.int32(), "h1": pa.int64(), "h2": pa.int64(), "parity": pa.binary(), "shingles": HASHES})


def set_column(text: Column, words: int) -> Column:
    """The sorted distinct hashes of a text's shingles."""

    @F.arrow_udf("array<bigint>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in few_at_once(batch):
                yield pa.array([shingle_set(t, words) for t in texts], HASHES)

    return hashes(text)


def parities(shingles: np.ndarray) -> bytes:
    """A bit for each bucket of hashes, set when it holds an odd number; about as many buckets as shingles."""
    buckets = 1 << max(6, len(shingles).bit_length())
    return np.packbits(np.bincount(shingles & (buckets - 1), minlength=buckets) & 1, bitorder="little").tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """A number of shingles that two sets differ in at least: buckets whose parity differs."""
    x, y = (np.frombuffer(p, np.uint8) for p in sorted((a, b), key=len))
    # Half as many buckets have the parity of the two halves together.
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose parities don't rule out that they are similar."""

    @F.pandas_udf("boolean")
    def possible(x: pd.Series, y: pd.Series, sizes: pd.Series) -> pd.Series:
        most = (sizes * (100 - percent) // (100 + percent)).tolist()
        return pd.Series([least_apart(a, b) <= m for a, b, m in zip(x, y, most, strict=True)], dtype=bool)

    one = nodes.select(F.col("id").alias("a"), F.col("n").alias("_n"), F.col("parity").alias("_p"))
    other = nodes.select(F.col("id").alias("b"), F.col("n").alias("_m"), F.col("parity").alias("_q"))
    return pairs.join(one, "a").join(other, "b").filter(possible("_p", "_q", F.col("_n") + F.col("_m"))).select("a", "b").checkpoint()


def described(text: Column, words: int, percent: int) -> Column:
    """Struct of the number of shingles, two hashes that tell sets apart, the parities and the first shingles."""

    @F.arrow_udf("n int, h1 bigint, h2 bigint, parity binary, shingles array<bigint>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in few_at_once(batch):
                rows = []
                for text in texts:
                    own = shingle_set(text, words)
                    sums = [int(mixed(own.view(np.uint64) + np.uint64(i)).sum().view(np.int64)) for i in (1, 2)]
                    first = own[: prefix_length(len(own), percent) * 3 // 2 + 4].copy()
                    rows.append((len(own), *sums, parities(own), first))
                yield pa.array(rows, DESCRIPTION)

    return describe(text)


def prefix_length(n, percent: int):
    """Of ``n`` shingles, how many must be looked at to meet one that a similar set has."""
    return n - (n * percent + 99) // 100 + 1


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of ids whose shingle sets are similar enough; ``texts`` has (id, text)."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().checkpoint()
    sets = pick(texts, ids).select("id", set_column(F.col("text"), words).alias("shingles")).checkpoint()
    shared, sizes = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", shared.alias("shared"), sizes.alias("sizes"))
        .filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
        .checkpoint()
    )


def index_keys(shingles: np.ndarray, n: int, frequent: np.ndarray, percent: int) -> list[int] | None:
    """Keys of one set of ``n`` shingles, given the first of them or all; None when more are needed.

    Any two similar sets have a key in common.  ``shingles`` and ``frequent`` are sorted.
    """
    length = prefix_length(n, percent)
    common = np.isin(shingles, frequent, assume_unique=True)
    rare = shingles[~common]
    if len(rare) >= length:
        return rare[:length].tolist()
    if len(shingles) < n:
        return None
    keys = rare.tolist()
    # A similar set may be so much larger that it has the next number of buckets.
    for bits in {prefix_length(m, percent).bit_length() - 1 for m in (n, n * 100 // percent)}:
        buckets: dict[int, list[int]] = {}
        for shingle in shingles[common][: length + (1 << bits) - len(rare)].tolist():
            buckets.setdefault(shingle & ((1 << bits) - 1), []).append(shingle)
        keys += [hash((bits, *two)) for own in buckets.values() for two in combinations(own, 2)]
    return keys


def _add_keys(nodes: DataFrame, texts: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """Rows (id, n, keys); texts are read again only for sets whose first shingles are mostly frequent."""
    shared = nodes.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("array<bigint>")
    def from_first(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sizes, shingles in batches:
            for at in range(0, len(sizes), ROWS):
                sets = zip(sizes[at : at + ROWS], shingles[at : at + ROWS], strict=True)
                yield pd.Series([index_keys(s, n, shared.value, percent) for n, s in sets], dtype=object)

    @F.arrow_udf("array<bigint>")
    def from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in few_at_once(batch):
                sets = (shingle_set(t, words) for t in texts)
                yield pa.array([index_keys(s, len(s), shared.value, percent) for s in sets], HASHES)

    first = nodes.select("id", "n", from_first("n", "shingles").alias("keys")).checkpoint()
    deep = first.filter("keys is null").select("id", "n").checkpoint()
    chosen = pick(texts, deep.select("id")).select("id", from_text("text").alias("keys")).join(deep, "id")
    return first.filter("keys is not null").unionByName(chosen)


def _keyed_sets(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (key, id, n) for every key that several sets have."""
    counts = nodes.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    total = nodes.agg(F.sum(F.size("shingles"))).first()[0] or 0
    often = counts.filter(F.col("count") > max(FREQUENT, total // MOST_FREQUENT)).select("shingle")
    frequent = np.sort(often.toPandas()["shingle"].to_numpy(np.int64))
    keyed = _add_keys(nodes, texts, frequent, words, percent)
    several = F.count("*").over(W.partitionBy("key"))
    return (
        keyed.select(F.explode("keys").alias("key"), "id", "n").withColumn("sets", several)
        .filter("sets > 1").select("key", "id", "n").checkpoint()
    )


def _could_match(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def similar_links(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among ``nodes``."""
    keyed = _keyed_sets(nodes, texts, words, percent)
    hubs = keyed.groupBy("key").agg(F.min(F.struct("id", "n")).alias("hub"))
    first = keyed.join(hubs, "key").filter((F.col("hub.id") < F.col("id")) & _could_match(F.col("hub.n"), F.col("n"), percent))
    compared = first.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct().checkpoint()
    links = similar_pairs(possible_pairs(compared, nodes, percent), texts, words, percent)

    groups = connected_components(links).withColumnRenamed("node", "id")
    placed = keyed.join(groups, "id", "left").select(
        "key", "id", "n", F.coalesce("root", "id").alias("root"), F.lit(True).alias("own"), F.lit(False).alias("linked"),
        F.lit(None).cast("bigint").alias("crowd"),
    )
    level, pairs = _open_keys(placed), compared.limit(0)
    hubs = _shared_hubs
    while not level.isEmpty():
        pairs = pairs.union(_pairs_under_keys(level.filter(~F.col("crowded")), percent))
        crowded = level.filter("crowded").checkpoint()
        if crowded.isEmpty():
            break
        apart = _differences_from_hubs(crowded, hubs(crowded), texts, words, percent)
        links = links.union(apart.filter("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")))
        # The shortest set under a key has no key on the next level, so every group gets smaller.
        level, hubs = _open_keys(_difference_keys(apart)), _shortest
    rest = pairs.distinct().join(compared, ["a", "b"], "left_anti").checkpoint()
    return links.union(similar_pairs(possible_pairs(rest, nodes, percent), texts, words, percent))


def _open_keys(keyed: DataFrame) -> DataFrame:
    """Rows under keys that several groups have; ``crowded`` marks keys with too many sets to compare them in pairs.

    ``crowd`` is the number of sets that were compared with the same hub.  If more than half of them still share a key,
    another hub would leave nearly as many together, so they are compared in pairs unless they are very many.
    """
    alone = ~F.col("linked")
    state = keyed.groupBy("key").agg(
        F.min("root").alias("least"), F.max("root").alias("most"),
        F.count_if("linked").alias("near"), F.count_if(alone).alias("far"), F.count_if(alone & F.col("own")).alias("far_own"),
        F.count("*").alias("sets"), F.max("crowd").alias("crowd"),
    ).filter((F.col("least") < F.col("most")) & ((F.col("near") > 0) | (F.col("far_own") > 1)))
    many = (F.least("near", "far") > FREQUENT) | (F.col("far_own") > FREQUENT)
    divided = F.col("crowd").isNull() | (2 * F.col("sets") <= F.col("crowd"))
    crowded = many & (divided | (F.col("sets") > PAIRED))
    return keyed.join(state.select("key", crowded.alias("crowded")), "key").checkpoint()


def _pairs_under_keys(keyed: DataFrame, percent: int) -> DataFrame:
    one, other = keyed.alias("one"), keyed.alias("other")
    wanted = (F.col("one.linked") != F.col("other.linked")) | (~F.col("one.linked") & F.col("one.own") & F.col("other.own"))
    return (
        one.join(other, F.col("one.key") == F.col("other.key"))
        .filter((F.col("one.id") < F.col("other.id")) & (F.col("one.root") != F.col("other.root")) & wanted)
        .filter(_could_match(F.col("one.n"), F.col("other.n"), percent))
        .select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))
    )


def differences(hub: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, np.ndarray, np.ndarray]:
    """Whether two sets are similar, and the shingles that only one of them has, in two parts.

    Take two similar sets that are not both similar to ``hub``, with the
    differences D and E from it.  D and E share half of (size of D + size of E - their sets' distance)
    shingles.  If E's set isn't similar to the hub, that is more than half of D,
    corrected for the change in size, so one of them is in D's first part.  The
    second part is only looked up by sets similar to the hub, and left out for these.
    """
    added, removed = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    apart = len(added) + len(removed)
    linked = 100 * (len(own) - len(added)) >= percent * (len(hub) + len(added))
    shared = (apart * (100 + percent) - (100 - percent) * (len(added) - len(removed))) // (2 * (100 + percent))
    # What a copy adds is rarer than what it lacks, so it comes first.
    every = np.concatenate((added, removed))
    return linked, every[: apart - shared], every[:0] if linked else every[apart - shared :]


def _smallest(keyed: DataFrame) -> DataFrame:
    """Rows (key, hub): the smallest id under each key."""
    return keyed.groupBy("key").agg(F.min("id").alias("hub"))


def _shortest(keyed: DataFrame) -> DataFrame:
    """Rows (key, hub): the set with fewest shingles under each key, so that others differ by what they have, not by what they lack."""
    return keyed.groupBy("key").agg(F.min(F.struct("n", "id")).alias("least")).select("key", F.col("least.id").alias("hub"))


def _shared_hubs(keyed: DataFrame) -> DataFrame:
    """Rows (key, hub): the smallest id that shares a key with one under the key.

    Copies of one text meet under many keys, and few of them lack the smallest
    copy by more than one step, so each copy is compared with one hub, not with many.
    """
    near = keyed.join(_smallest(keyed), "key").groupBy("id").agg(F.min("hub").alias("hub"))
    return keyed.join(near, "id").groupBy("key").agg(F.min("hub").alias("hub"))


def _differences_from_hubs(keyed: DataFrame, hubs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (hub, id, n, root, linked, first, second): each set's differences from the hubs of its keys."""

    @F.pandas_udf("linked boolean, first array<bigint>, second array<bigint>")
    def differ(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hubs, sets in batches:
            for at in range(0, len(hubs), ROWS):
                pairs = zip(hubs[at : at + ROWS], sets[at : at + ROWS], strict=True)
                yield pd.DataFrame([differences(h, s, percent) for h, s in pairs], columns=["linked", "first", "second"])

    members = keyed.join(hubs, "key").filter("id != hub").select("hub", "id", "n", "root").distinct().checkpoint()
    ids = members.select("id").union(members.select("hub")).distinct().checkpoint()
    sets = pick(texts, ids).select("id", set_column(F.col("text"), words).alias("shingles")).checkpoint()
    both = members.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    return both.select("hub", "id", "n", "root", differ("of_hub", "shingles").alias("d")).select("hub", "id", "n", "root", "d.*").checkpoint()


def _difference_keys(apart: DataFrame) -> DataFrame:
    def keys(apart: DataFrame, part: str, own: bool) -> DataFrame:
        rows = apart.select("hub", "id", "n", "root", "linked", "crowd", F.explode(part).alias("shingle"))
        return rows.select(F.xxhash64("hub", "shingle").alias("key"), "id", "n", "root", F.lit(own).alias("own"), "linked", "crowd")

    apart = apart.join(apart.groupBy("hub").agg(F.count("*").alias("crowd")), "hub")
    looked_up = apart.join(apart.filter("linked").select("hub").distinct(), "hub", "left_semi")
    return keys(apart, "first", True).union(keys(looked_up, "second", False))


def similarity_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component) for each document.

    Two documents are linked when their sets of shingles of ``words`` words
    have a Jaccard similarity of ``percent`` / 100 or more; ``component`` is
    the smallest id that links lead to.  A text with fewer words is one
    shingle; one without words, or null, has none and is linked with nothing.
    Ids should be unique; rows with a null id form no links.
    ``percent`` is 80 to 100.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be 80 to 100, not {percent}")
    checkpoint_dir(docs.sparkSession)
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members = texts.select("id", described(F.col("text"), words, percent).alias("set")).select("id", "set.*").checkpoint()
    filled = members.filter("n > 0 and id is not null")
    nodes = filled.groupBy("n", "h1", "h2").agg(F.min("id").alias("node")).checkpoint()
    single = pick(filled, nodes.select(F.col("node").alias("id")))
    links = similar_links(single.select("id", "n", "parity", "shingles"), texts, words, percent)
    groups = connected_components(links)
    placed = nodes.join(groups, "node", "left").select("n", "h1", "h2", F.coalesce("root", "node").alias("component"))
    return members.join(placed, ["n", "h1", "h2"], "left").select(
        "id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )
