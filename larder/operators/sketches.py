"""Bounded-memory sketches: heavy hitters (Misra-Gries) computed partition by partition.

Each task keeps at most `k` counters while it streams its Arrow batches; batch counts are merged
into the counters and, when more than `k` remain, the (k+1)-th largest count is subtracted from all
of them (the mergeable Misra-Gries summary). A counter then under-counts its item by at most
n_task / (k + 1), so the sum of all task summaries under-counts by at most N / (k + 1) and never
over-counts. Summaries are combined with an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.sources.lake import settled

SUMMARY_SCHEMA = StructType([
    StructField("item", StringType(), True),
    StructField("count", LongType(), False),
    StructField("is_total", LongType(), False),
])


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch["item"]
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64"), "is_total": 0})
        total = pd.DataFrame({"item": [None], "count": [seen], "is_total": [1]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(items: DataFrame, column: str, min_share: float, k: int = 2000) -> DataFrame:
    """Items whose share of non-null rows may reach `min_share`, with estimated counts.

    Every item with true share >= min_share is returned (estimates are within N / (k + 1) below the
    truth, and the cut-off is lowered by that bound); `est_rows` never exceeds the true count.
    """
    values = items.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("item"))
    # The merged summaries (at most k rows per task) are checkpointed to the shared checkpoint
    # folder, so the data is read once although both the total and the candidates use them.
    sums = settled(values.mapInPandas(_summaries(k), SUMMARY_SCHEMA).groupBy("is_total", "item").agg(F.sum("count").alias("est")))
    total = sums.where(F.col("is_total") == 1).select(F.col("est").alias("n"))
    counted = sums.where(F.col("is_total") == 0).select(F.col("item").alias(column), "est")
    slack = 1.0 / (k + 1)
    # `total` is the single row holding N; it is attached to every candidate by a constant key.
    joined = counted.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.where(F.col("est") >= (F.lit(min_share) - F.lit(slack)) * F.col("n")).select(
        column, F.col("est").cast("double").alias("est_rows")
    )
