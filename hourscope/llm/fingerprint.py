"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch has a fixed size, can be merged with the sketches of
other parts, and estimates how many distinct shingles there are and how far two
texts resemble or contain each other.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourscope.llm.words import shingle_hashes, word_list

#: Hashes kept; the standard error of a likeness is at most 0.5 / sqrt(SIZE).
SIZE = 128


def add_sketch(df: DataFrame, text_col: str, to: str, size: int = SIZE, words: int = 5) -> DataFrame:
    """Add the sketch of a text column as a sorted array of hashes, empty without words."""
    hashes = F.array_distinct(F.sort_array(shingle_hashes(word_list(F.col(text_col)), words)))
    return df.withColumn(to, F.slice(hashes, 1, size))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    reach = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.coalesce(F.try_divide(shared, F.size(both)), F.lit(1.0))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 when ``a`` is empty."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def hex_text(sketch: Column) -> Column:
    """The sketch as one string, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
