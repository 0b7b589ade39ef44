"""The following row of each row in a table's order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _starts_up_to(key: Column, starts: Column, n: int) -> Column:
    """How many of the ``n`` sorted ``starts`` are at most ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(n, 1).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(starts, found + step - 1) <= key, found + step).otherwise(found)
    )


def with_next(rows: DataFrame, columns: list[str], order_col: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the following row by ``order_col``, an integer key.

    The last row is followed by the first.  Rows are dealt to ranges of the key
    of about equal size, four for each shuffle partition unless ``ranges`` is
    given, and the first row of each range is also sent to the range before
    it, so no task needs another one's rows.  Only the first key of each range
    comes to the driver.  Rows equal in key follow each other in the order of
    ``columns``.  Rows with a null key come first of all, but the last row is
    followed by the first one with a key.
    """
    ranges = ranges or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col)
    longs = lambda values: F.array(*[F.lit(v) for v in values]).cast("array<bigint>")
    found = rows.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 20 * ranges)).first()[0]
    cuts = sorted({*(found or [])})
    # The cuts are approximate; the first key at or after each is exact.
    by_cut = rows.filter(key.isNotNull()).groupBy(_starts_up_to(key, longs(cuts), len(cuts))).agg(F.min(key).alias("start"))
    starts = sorted(r["start"] for r in by_cut.collect())

    at = F.greatest(_starts_up_to(key, longs(starts), len(starts)), F.lit(1))
    before = F.when(F.col("_at") > 1, F.col("_at") - 1).otherwise(F.lit(len(starts)))
    own, lent = F.struct(F.col("_at").alias("range"), F.lit(0).alias("lent")), F.struct(before.alias("range"), F.lit(1).alias("lent"))
    first = F.get(longs(starts), F.col("_at") - 1) == key
    dealt = rows.withColumn("_at", at).withColumn("_to", F.explode(F.when(first, F.array(own, lent)).otherwise(F.array(own))))
    along = W.partitionBy("_to.range").orderBy("_to.lent", key.asc_nulls_first(), *columns)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(along) for c in columns})
        .filter(F.col("_to.lent") == 0)
        .drop("_at", "_to")
    )
