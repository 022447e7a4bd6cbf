"""Row-by-row differences of two tables that should be equal, such as a published table and its source.

Both tables are first reduced to one checksum for each of a fixed number of key buckets. Only rows of buckets whose
checksums differ are sent over the network and compared value by value, so a good copy costs two scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key buckets with a checksum of their own; so many rows are broadcast at most.
BUCKETS = 65_536


def _hash(columns: Sequence[str]) -> Column:
    """Hash of some values; Spark's own passes over nulls, so that their places are hashed as well."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def _unequal_buckets(source: DataFrame, copy: DataFrame, bucket: Column, columns: Sequence[str]) -> DataFrame:
    def sums(rows: DataFrame, name: str) -> DataFrame:
        total = F.sum(_hash(columns).cast("decimal(38,0)"))
        return rows.groupBy(bucket.alias("_bucket")).agg(F.struct(total, F.count("*")).alias(name))

    both = sums(source, "_source").join(sums(copy, "_copy"), "_bucket", "full")
    return both.where(~F.col("_source").eqNullSafe(F.col("_copy"))).select("_bucket")


def table_differences(source: DataFrame, copy: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One row for each key that differs: the key, `difference` and `changed_columns`.

    `difference` is 'missing' if only the source has the key, 'extra' if only the copy has it, and 'changed' if their
    values differ. Nulls are equal to each other and to nothing else, also in keys. Where a key repeats with the same values,
    the side with more of these rows decides between 'missing' and 'extra'. Columns in `ignore` are not compared.
    """
    columns = [c for c in source.columns if c not in ignore]
    values = [c for c in columns if c not in key]
    bucket = F.pmod(_hash(key), F.lit(BUCKETS))
    unequal = F.broadcast(_unequal_buckets(source, copy, bucket, columns))

    def side(rows: DataFrame, is_copy: bool) -> DataFrame:
        picked = rows.select(*columns, bucket.alias("_bucket")).join(unequal, "_bucket", "left_semi")
        return picked.select(*key, F.struct(*values).alias("_row"), F.lit(is_copy).alias("_is_copy"))

    of_copy = F.col("_is_copy")
    met = side(source, False).unionByName(side(copy, True)).groupBy(*key).agg(
        F.count_if(~of_copy).alias("_sources"), F.count_if(of_copy).alias("_copies"),
        F.max(F.when(~of_copy, F.col("_row"))).alias("_source"), F.max(F.when(of_copy, F.col("_row"))).alias("_copy"),
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_source.{c}").eqNullSafe(F.col(f"_copy.{c}")), F.lit(c)) for c in values]))
    difference = (
        F.when(F.col("_copies") == 0, "missing").when(F.col("_sources") == 0, "extra").when(F.size("_changed") > 0, "changed")
        .when(F.col("_copies") < F.col("_sources"), "missing").when(F.col("_copies") > F.col("_sources"), "extra")
    )
    found = met.withColumn("_changed", changed).withColumn("difference", difference).where("difference IS NOT NULL")
    names = F.when(F.col("difference") == "changed", F.array_join("_changed", ", ")).otherwise("")
    return found.select(*key, "difference", names.alias("changed_columns"))
