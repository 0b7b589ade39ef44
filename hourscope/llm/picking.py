"""Pick the rows of a large table that a list of ids names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many ids (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def pick(rows: DataFrame, ids: DataFrame, on: str = "id", how: str = "left_semi") -> DataFrame:
    """Rows whose ``on`` is among ``ids``, a table of that one column; with ``left_anti``, those whose isn't."""
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, on, how)
