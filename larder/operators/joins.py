"""Joins of a large fact table against a keyed dimension.

The dimension is broadcast only after its row count has been measured against a bound; above the
bound the join shuffles on the key, and adaptive execution splits partitions made large by a hot
key (`spark.sql.adaptive.skewJoin.enabled`), replicating the one matching dimension row instead of
sending the whole hot group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a dimension holding at most one row per key."""
    if dim.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(dim), list(keys), how)
    return facts.join(dim, list(keys), how)
