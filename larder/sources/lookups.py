"""Tables stored once for look-ups by any of several columns.

Rows are laid along a Z-order curve through the hashes of these columns, so that the rows of one value lie in about
the square root of all files. An index says which files have rows of each value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000
LEAST_FILES = 128
_BITS = 16


def _curve(columns: Sequence[str]) -> Column:
    """Place on the curve: the bits of the columns' hashes, taken in turn."""
    bits = []
    for turn, c in enumerate(reversed(columns)):
        hashed = F.xxhash64(c)
        bits += [F.shiftleft(F.shiftright(hashed, i).bitwiseAND(F.lit(1)), i * len(columns) + turn) for i in range(_BITS)]
    return sum(bits[1:], bits[0])


def store(df: DataFrame, columns: Sequence[str], table_dir: str) -> None:
    """Write `df` below `table_dir` for look-ups by up to three `columns`, all of them text."""
    spark = df.sparkSession
    files = max(LEAST_FILES, df.count() // ROWS_PER_FILE)
    # rows of one place on the curve may fill several files, so they are dealt out by all of their values
    laid = df.repartitionByRange(files, _curve(columns), F.xxhash64(*df.columns))
    laid.write.parquet(f"{table_dir}/rows")
    stored = spark.read.parquet(f"{table_dir}/rows").select(*columns, F.col("_metadata.file_name").alias("file"))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    index = stored.select("file", values).where("value IS NOT NULL").groupBy("column_name", "value", "file").agg(F.count("*").alias("rows"))
    index.repartitionByRange("column_name", "value", "file").sortWithinPartitions("column_name", "value").write.parquet(f"{table_dir}/index")


def look_up(spark: SparkSession, table_dir: str, column: str, value: str) -> DataFrame:
    """All rows with this value, repeats included, from the files that have any."""
    index = spark.read.parquet(f"{table_dir}/index").where((F.col("column_name") == column) & (F.col("value") == value))
    files = [f"{table_dir}/rows/{r.file}" for r in index.select("file").collect()]
    schema = spark.read.parquet(f"{table_dir}/rows").schema
    return spark.read.schema(schema).parquet(*files).where(F.col(column) == value) if files else spark.createDataFrame([], schema)


def costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every look-up that finds something: its rows, the files that it opens, and how many files there are."""
    found = spark.read.parquet(f"{table_dir}/index").groupBy("column_name", "value").agg(F.sum("rows").alias("rows"), F.count("file").alias("files_opened"))
    total = spark.read.parquet(f"{table_dir}/rows").select(F.col("_metadata.file_name").alias("file")).distinct().count()
    return found.withColumn("files_total", F.lit(total).cast("long"))
