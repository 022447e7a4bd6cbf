"""Publishing to the session catalog: schemas, replaced tables and views.

Tables are external (their data lives under the lake folder) and are replaced on each publish, so
a second publish never doubles rows. Names are upper-cased for warehouses that expect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.types import BooleanType, TimestampNTZType, TimestampType


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")


def upper_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def text_compatible(df: DataFrame) -> DataFrame:
    """Times become 'YYYY-MM-DD HH:MM:SS[.ffffff]' text and flags 'True'/'False'; nulls stay null."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            c = c.cast("string")
        elif isinstance(field.dataType, BooleanType):
            c = F.initcap(c.cast("string"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def replace_table(df: DataFrame, schema: str, table: str, path: str) -> int:
    """Create or replace `schema.table` with the rows of df; returns rows loaded (observed in the write)."""
    obs = Observation(f"published_{schema}_{table}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("path", path)
        .saveAsTable(f"{schema}.{table}")
    )
    return int(obs.get["rows"])


def replace_view(spark: SparkSession, schema: str, view: str, select_sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {select_sql}")


def offer_files(spark: SparkSession, name: str, schema: StructType, folder: str) -> None:
    """Offer the Parquet files of a folder, also those to come, under a table name; a former table leaves its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)
