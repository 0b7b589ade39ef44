"""Arrow batches as Python values, a few rows at a time.

Spark hands a Python worker thousands of rows at once.  As Python strings they
take the memory of the batch once more, and a worker that has held them keeps
much of that for as long as it lives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that a worker holds as Python values at a time.
ROWS = 500


def few_at_once(values: pa.Array, rows: int = ROWS) -> Iterator[list]:
    """The values in order, in lists of at most ``rows``."""
    for start in range(0, len(values), rows):
        yield values.slice(start, rows).to_pylist()
