"""Keep-one-row-per-key operators built on aggregation rather than windows.

`min_by` / `max_by` are partial aggregates: each task keeps one candidate row per key before the
shuffle, so a key that holds a third of all rows costs one row of shuffle per task instead of one
task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str, agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    packed = agg(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """One row per key (nulls equal): the row with the smallest `order` value.

    Rows that tie on `order` must be copies of each other, as landed arrival order guarantees.
    """
    return _pick(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key (nulls equal): the row with the greatest `order` value."""
    return _pick(df, keys, order, F.max_by)
