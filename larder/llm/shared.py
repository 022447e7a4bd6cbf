"""Small steps that the corpus jobs share: cutting lineage and naming input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.lake import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, so that a lost executor repeats no earlier step."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
