"""Bronze landing job: land all three record tables as per-run JSON Lines snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import bronze, records
from larder.sources.lake import lake_root


def land_all(spark: SparkSession, sf_dir: str, bronze_dir: str) -> DataFrame:
    """Land every record table; one row per (dataset, run_stamp) present."""
    parts = []
    for table, dataset in records.DATASET_OF_TABLE.items():
        landed = bronze.land(spark, records.read_table(spark, sf_dir, table), f"{bronze_dir}/{dataset}")
        parts.append(landed.select(F.lit(dataset).alias("dataset"), "run_stamp", "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_landing(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    return land_all(spark, sf_dir, f"{lake_root(spark, lake)}/bronze")
