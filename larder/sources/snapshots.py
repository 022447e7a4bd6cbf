"""Immutable snapshots: one folder per run, tables written once, a manifest written last.

Layout under a layer folder (for example `<lake>/silver`):

    <run_id>/<table>/part-*.parquet     one Parquet folder per table, written with errorifexists
    <run_id>/_manifest/part-*.json      (run_id, table, rows) for every table of the run

A run is complete only when its manifest exists, so a reader never sees a half-written run and a
stopped job leaves nothing a later reader will pick up. "Latest" is the greatest run id.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST = "_manifest"
MANIFEST_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("table", StringType(), False),
    StructField("rows", LongType(), False),
])


def table_dir(layer_dir: str, run_id: str, table: str) -> str:
    return f"{layer_dir}/{run_id}/{table}"


def write_table(df: DataFrame, layer_dir: str, run_id: str, table: str) -> int:
    """Write one table of a run (never over an existing folder) and return its row count.

    The count is observed during the write, so the table is computed once.
    """
    obs = Observation(f"rows_{table}_{run_id}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
        table_dir(layer_dir, run_id, table)
    )
    return int(obs.get["rows"])


def mark_complete(spark: SparkSession, layer_dir: str, run_id: str, rows: Mapping[str, int]) -> None:
    """Write the manifest that makes a run visible to readers; call after every table is written."""
    manifest = spark.createDataFrame(
        [(run_id, table, int(n)) for table, n in rows.items()], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{layer_dir}/{run_id}/{MANIFEST}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that nothing has taken yet."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(target)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(place.getParent())
    if fs.exists(place) or not fs.rename(hadoop.Path(source), place):
        raise OSError(f"Could not move {source} to {target}")


def mark_runs_complete(spark: SparkSession, staged_dir: str, layer_dir: str, rows: Mapping[str, Mapping[str, int]]) -> None:
    """Write the manifests of several runs; `rows` gives the row count of each run id for every table."""
    listed = [(run_id, table, int(n)) for table, counts in rows.items() for run_id, n in counts.items()]
    manifest = spark.createDataFrame(listed, MANIFEST_SCHEMA).withColumn("run", F.col("run_id"))
    manifest.coalesce(1).write.partitionBy("run").json(f"{staged_dir}/{MANIFEST}")
    for run_id in dict.fromkeys(run_id for run_id, _, _ in listed):
        _move(spark, f"{staged_dir}/{MANIFEST}/run={run_id}", f"{layer_dir}/{run_id}/{MANIFEST}")


def write_runs(df: DataFrame, staged_dir: str, layer_dir: str, table: str, run_ids: Mapping[str, str]) -> dict[str, int]:
    """Write one table of several runs in one go; returns the row count of each run id.

    `run_ids` gives the run id for each value of `run_stamp` in `df`. Files are written aside below
    `staged_dir`, then each run's folder is moved to its place. A run without rows gets an empty table.
    """
    spark = df.sparkSession
    counts = dict.fromkeys(run_ids.values(), 0)
    df.hint("rebalance", "run_stamp").write.partitionBy("run_stamp").parquet(f"{staged_dir}/{table}")
    written = spark.read.schema(df.schema).parquet(f"{staged_dir}/{table}").groupBy("run_stamp").count().collect()
    for stamp, rows in written:
        _move(spark, f"{staged_dir}/{table}/run_stamp={stamp}", table_dir(layer_dir, run_ids[stamp], table))
        counts[run_ids[stamp]] = rows
    for run_id in set(run_ids.values()) - {run_ids[stamp] for stamp, _ in written}:
        spark.createDataFrame([], df.drop("run_stamp").schema).write.parquet(table_dir(layer_dir, run_id, table))
    return counts


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """True when a path glob matches anything, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def manifests(spark: SparkSession, layer_dir: str) -> DataFrame:
    """All manifest rows of complete runs in a layer (empty when there are none)."""
    pattern = f"{layer_dir}/*/{MANIFEST}"
    if not glob_exists(spark, pattern):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(pattern)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def latest_complete_run(spark: SparkSession, layer_dir: str, tables: Iterable[str] = ()) -> str:
    """Greatest run id whose manifest lists all of `tables`; FileNotFoundError when there is none."""
    runs = manifests(spark, layer_dir).groupBy("run_id").agg(F.collect_set("table").alias("tables"))
    for name in tables:
        runs = runs.where(F.array_contains("tables", name))
    row = runs.agg(F.max("run_id").alias("run_id")).first()
    if row is None or row["run_id"] is None:
        raise FileNotFoundError(f"No complete snapshot under {layer_dir}")
    return row["run_id"]


def read_table(spark: SparkSession, layer_dir: str, run_id: str, table: str) -> DataFrame:
    return spark.read.parquet(table_dir(layer_dir, run_id, table))


def read_latest(spark: SparkSession, layer_dir: str, table: str) -> DataFrame:
    """Table of the newest complete run of a layer."""
    return read_table(spark, layer_dir, latest_complete_run(spark, layer_dir), table)


def run_rows(spark: SparkSession, layer_dir: str, run_id: str) -> DataFrame:
    """Manifest rows of one complete run."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{layer_dir}/{run_id}/{MANIFEST}")
