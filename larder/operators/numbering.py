"""Numbers for the rows of a table of any size, in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.lake import settled


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """`df` with a column `name` that counts its rows from 1 in the order of the columns `order`.

    Each task numbers one range of the order; only the number of rows in each range is put in one place.
    """
    ranged = settled(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    ahead = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(ahead, F.lit(0)).alias("_ahead"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(ranges, "_range").withColumn(name, F.col("_ahead") + place).drop("_range", "_ahead")
