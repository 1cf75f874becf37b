"""How finely to deal out large tables.

The session's shuffle partitions are a fixed number, so with them a task's share, and the
memory it sorts and groups in, grows with the tables. Steps that hold whole histories ask
for parts of a bounded number of rows instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Snapshot rows take up to half a kilobyte each, and a step may hold a few copies of its part.
ROWS_PER_PART = 250_000


def parts_for(df: DataFrame) -> int:
    """The number of parts that leaves each about `ROWS_PER_PART` rows of `df`, and at least
    one for every core. Counting the rows of a stored table reads only its file footers."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_PART))
