"""As-of joins: for each row, the last value that another table had at that time.

Time is cut into buckets. Of the other table, each key and bucket keeps its values in order of time, and the last
value before the bucket is carried forward. A row then meets exactly one such entry, found by key and bucket, so
the rows that are joined grow with the table and not with its product with the history; a key that holds a large
part of all rows is spread over its buckets. Only the entries, one for each key and bucket in use, are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(time: str, days: int) -> Column:
    return F.floor(F.unix_date(F.col(time).cast("date")) / days)


def asof_join(rows: DataFrame, history: DataFrame, keys: Sequence[str], time: str, as_of: str, days: int = 7) -> DataFrame:
    """`rows` with the columns of the last row of `history` whose `as_of` is not later than `time`.

    Both tables have the columns `keys`; of the rest of `history`, no name may stand in `rows`. Rows without an
    earlier one in `history`, or with a null in `keys` or `time`, get nulls. If several rows of `history` share keys
    and time, the one that is greatest column by column counts. `days` is the length of a bucket.
    """
    columns = [as_of, *(c for c in history.columns if c not in (*keys, as_of))]
    value = F.struct(*columns)
    known = history.where(F.col(as_of).isNotNull()).withColumn("_bucket", _bucket(as_of, days))
    held = known.groupBy(*keys, "_bucket").agg(F.sort_array(F.collect_set(value)).alias("_held"))
    dated = rows.withColumn("_bucket", _bucket(time, days))
    asked = dated.select(*keys, "_bucket").distinct().where("_bucket IS NOT NULL")
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    entries = asked.join(held, [*keys, "_bucket"], "full").withColumn("_carried", F.last(F.get("_held", F.size("_held") - 1), ignorenulls=True).over(before))
    reached = F.filter("_held", lambda entry: entry[as_of] <= F.col(time))
    found = F.coalesce(F.get(reached, F.size(reached) - 1), F.col("_carried"))
    return dated.join(entries, [*keys, "_bucket"], "left").withColumn("_found", found).select(*[F.col(c) for c in rows.columns], "_found.*")
