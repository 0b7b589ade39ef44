"""Words and word shingles as column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """Words in order; one empty string for a null text or one without words."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), GAP)


def shingle_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash for each run of ``length`` words, or for all words when there are fewer."""

    def hashes(listed: Column) -> Column:
        last = F.greatest(F.size(listed) - F.lit(length - 1), F.lit(1))
        runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(listed, i, F.lit(length))))
        return F.when(F.get(listed, F.lit(0)) != "", runs).otherwise(F.array().cast("array<bigint>"))

    # As the variable of an outer function the words are worked out once, not again for each run.
    return F.get(F.transform(F.array(words), hashes), F.lit(0))
