"""Mix sources of documents to target weights, measured in words.

The target of a source is its share by weight of the words wanted, but never
more than ``max_epochs`` times what it has.  What a capped source cannot take
goes to the others in proportion to their weights, which may cap more of them,
until no target is above its cap.  That fixed point is a water level: every
target is ``min(cap, level * weight)``.  Sources are capped in the order of
``cap / weight``, so running sums over that order find the level at once.

A target of 1.4 times a source means every document once and a seeded choice
of documents again.  The choice takes documents in the order of a hash until
the words are reached, so a rerun takes the same ones, whatever the
partitioning, and each source lands within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourscope.llm.words import word_count
from hourscope.sources.workspace import checkpoint_dir

#: Bits of the hash that name the ranges whose words are summed before single documents are looked at.
RANGE_BITS = 12

#: Up to so many sources are broadcast to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources of ``sizes`` the weights in turn, by code point, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, place % len(weights)))


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one for each source.

    ``share`` times all words are wanted.  The windows hold one row a source.
    """
    every = W.partitionBy()
    by_cap = W.orderBy("place")
    earlier = by_cap.rowsBetween(W.unboundedPreceding, -1)
    since = by_cap.rowsBetween(W.currentRow, W.unboundedFollowing)
    levels = (
        sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("place", F.row_number().over(W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())))
        # The level if exactly the sources before this one are capped.
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(since))
        .withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("place", "level"))).over(every)["level"])
    )
    target = F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _last_taken(drawn: DataFrame, extra: DataFrame) -> DataFrame:
    """For each source, the last hash of the documents that are taken once more.

    ``extra`` has the words wanted from that round as ``again``.  Ranges of the
    hash are summed first; only the range in which the words are reached is
    looked at by document, so no task holds a whole source.
    """
    span = F.shiftright("draw", 63 - RANGE_BITS)
    along = W.partitionBy("source").orderBy("span")
    reached = (
        drawn.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(along) - F.col("words"))
        .join(extra.select(F.col("source").alias("_source"), "again"), F.col("source").eqNullSafe(F.col("_source")))
        .filter((F.col("start") <= F.col("again")) & (F.col("start") + F.col("words") > F.col("again")))
        .select("_source", F.col("span").alias("_span"), "start", "again")
    )
    within = drawn.join(
        F.broadcast(reached) if extra.count() <= BROADCAST_SOURCES else reached,
        F.col("source").eqNullSafe(F.col("_source")) & (span == F.col("_span")),
    )
    end = F.col("start") + F.sum("size").over(W.partitionBy("source").orderBy("draw"))
    single = within.groupBy("source", "draw", "start", "again").agg(F.sum("size").alias("size")).withColumn("end", end)
    # The words end before or after the document that crosses the mark, whichever is nearer.
    stops = F.least(
        F.struct(F.abs(F.col("end") - F.col("size") - F.col("again")).alias("off"), (F.col("draw") - 1).alias("last")),
        F.struct(F.abs(F.col("end") - F.col("again")).alias("off"), F.col("draw").alias("last")),
    )
    return single.groupBy("source").agg(F.min(stops)["last"].alias("last"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``copies`` is how many times the mix takes the document.  Null texts have
    size 0; a null source is a source of its own, the last.  Rows equal in id
    are taken alike, as are rows without an id that are equal in text.
    Columns of ``docs`` with the new names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    new = ("size", "source_size", "target", "copies")
    without_id = F.when(F.col(id_col).isNull(), F.col(text_col))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), without_id), 1)
    sized = docs.withColumns({"_draw": draw, "_size": word_count(F.col(text_col)), "_source": F.col(source_col)})
    # Counting words reads every text, so the plan works on three short columns kept from one pass.
    drawn = sized.select(F.col("_source").alias("source"), F.col("_draw").alias("draw"), F.col("_size").alias("size")).checkpoint()
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), share, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    extra = (
        targets.withColumn("whole", whole)
        .withColumn("again", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    last = _last_taken(drawn, extra).withColumnRenamed("source", "_last_source")
    plan = extra.join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left").select(
        F.col("source").alias("_plan_source"), "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("_last")
    ).checkpoint()
    few = plan.count() <= BROADCAST_SOURCES
    old = [c for c in docs.columns if c not in new]
    return (
        sized.drop(*new)
        .join(F.broadcast(plan) if few else plan, F.col("_source").eqNullSafe(F.col("_plan_source")), "left")
        .select(
            *old, F.col("_size").alias("size"), "source_size", "target",
            (F.col("whole") + (F.col("_draw") <= F.col("_last")).cast("int")).alias("copies"),
        )
    )
