"""Landed record tables: explicit all-text schemas and readers.

Every payload field is read as text and typed later by the cleaning jobs, so one bad value never
discards a record. `ingest_seq` is the arrival order assigned at landing; it decides which row is
"first" wherever a job keeps one of several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text_schema(names: list[str]) -> StructType:
    fields = [StructField(n, StringType(), True) for n in names]
    fields.append(StructField("run_stamp", StringType(), True))
    fields.append(StructField("ingest_seq", LongType(), True))
    return StructType(fields)


PRODUCT_FIELDS = [
    "code", "product_name", "brands", "quantity", "packaging", "categories",
    "categories_tags", "countries_tags", "labels_tags",
]
SHIPMENT_FIELDS = [
    "shipment_id", "product_code", "product_name", "brand", "quantity_units",
    "origin_warehouse", "dest_warehouse", "supplier", "status", "ship_date",
    "expected_delivery", "unit_weight_kg", "freight_cost_usd", "category", "packaging",
    "extracted_at",
]
INVENTORY_FIELDS = [
    "snapshot_date", "warehouse", "product_code", "product_name", "brand", "category",
    "stock_units", "reorder_point", "unit_cost_usd", "supplier", "extracted_at",
]

PRODUCT_RECORDS = _text_schema(PRODUCT_FIELDS)
SHIPMENT_RECORDS = _text_schema(SHIPMENT_FIELDS)
INVENTORY_RECORDS = _text_schema(INVENTORY_FIELDS)

PRODUCT_PAGES = StructType([
    StructField("page_id", LongType(), True),
    StructField("run_stamp", StringType(), True),
    StructField("category_query", StringType(), True),
    StructField("page_no", IntegerType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("body", StringType(), True),
])

SCHEMAS = {
    "product_records": PRODUCT_RECORDS,
    "shipment_records": SHIPMENT_RECORDS,
    "inventory_records": INVENTORY_RECORDS,
    "product_pages": PRODUCT_PAGES,
}

# Dataset name used in Bronze, Silver and reports for each record table.
DATASET_OF_TABLE = {
    "product_records": "products",
    "shipment_records": "shipments",
    "inventory_records": "inventory",
}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed table with its explicit schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


def product_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_records")


def shipment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shipment_records")


def inventory_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inventory_records")


def product_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_pages")
