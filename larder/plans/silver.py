"""Silver layer: type, fill and de-duplicate landed records.

* products: drop records without a code or name, keep the first arrival per code, fill and strip
  the text attributes and flatten the tag lists.
* shipments: parse dates and numbers leniently, derive whole transit days, validate status, fill
  missing sites and suppliers, drop self-shipments. Shipments are never de-duplicated because
  shipment ids repeat across extraction batches.
* inventory: parse and value stock, flag reorders, keep the first line per
  (warehouse, product, snapshot date).

The `clean_*` functions are pure DataFrame-to-DataFrame plans; the functions named after a table
run the plan over a landed table folder and write a new Silver snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import floor_days_between, parse_local_datetime
from larder.functions.numbers import parse_money, parse_whole, round_half_even
from larder.functions.text import fill_then_strip, flatten_tags
from larder.operators.dedup import keep_first
from larder.sources import records

# Shipment statuses kept as they are; anything else (other case, padding, null) becomes 'Unknown'.
VALID_STATUSES = ("In Transit", "Delivered", "Pending", "Delayed", "Processing")
UNKNOWN = "Unknown"
UNCATEGORIZED = "Uncategorized"

PRODUCT_COLUMNS = [
    "product_code", "product_name", "brand", "quantity", "packaging",
    "categories_tags", "countries_tags", "labels_tags", "silver_loaded_at",
]
SHIPMENT_COLUMNS = [
    "shipment_id", "product_code", "product_name", "brand", "quantity_units",
    "origin_warehouse", "dest_warehouse", "supplier", "status", "ship_date",
    "expected_delivery", "unit_weight_kg", "freight_cost_usd", "category", "packaging",
    "extracted_at", "transit_days", "silver_loaded_at",
]
INVENTORY_COLUMNS = [
    "snapshot_date", "warehouse", "product_code", "product_name", "brand", "category",
    "stock_units", "reorder_point", "unit_cost_usd", "supplier", "extracted_at",
    "total_inventory_value", "needs_reorder", "silver_loaded_at",
]
INVENTORY_KEY = ["warehouse", "product_code", "snapshot_date"]


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def has_required_fields(code: str = "code", name: str = "product_name") -> Column:
    """A product record needs a non-null, non-empty code and name (blank names pass)."""
    return _present(code) & _present(name)


def clean_product_attributes(df: DataFrame) -> list[Column]:
    """Name, brand, quantity and packaging: null -> 'Unknown', then stripped."""
    return [
        fill_then_strip(F.col("product_name"), UNKNOWN).alias("product_name"),
        fill_then_strip(F.col("brands"), UNKNOWN).alias("brand"),
        fill_then_strip(F.col("quantity"), UNKNOWN).alias("quantity"),
        fill_then_strip(F.col("packaging"), UNKNOWN).alias("packaging"),
    ]


def clean_products(product_records: DataFrame, loaded_at: str, per: Sequence[str] = ()) -> DataFrame:
    """One row per product code: the first arrival of every code that has a name.

    Rows that differ in the columns `per`, such as the run, are cleaned apart from each other.
    """
    candidates = product_records.where(has_required_fields()).select(
        "code", "product_name", "brands", "quantity", "packaging",
        "categories_tags", "countries_tags", "labels_tags", "ingest_seq", *per,
    )
    first = keep_first(candidates, ["code", *per])
    return first.select(
        F.col("code").alias("product_code"),
        *clean_product_attributes(first),
        flatten_tags(F.col("categories_tags")).alias("categories_tags"),
        flatten_tags(F.col("countries_tags")).alias("countries_tags"),
        flatten_tags(F.col("labels_tags")).alias("labels_tags"),
        F.lit(loaded_at).alias("silver_loaded_at"),
        *per,
    )


def type_shipments(shipment_records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed and filled shipment rows, before the self-shipment filter.

    Keeps `run_stamp` and `ingest_seq` so audits can point back at the landed row, and the columns `keep`.
    """
    ship = parse_local_datetime(F.col("ship_date"))
    expected = parse_local_datetime(F.col("expected_delivery"))
    return shipment_records.select(
        "shipment_id", "product_code", "product_name", "brand",
        parse_whole(F.col("quantity_units")).alias("quantity_units"),
        F.coalesce(F.col("origin_warehouse"), F.lit(UNKNOWN)).alias("origin_warehouse"),
        F.coalesce(F.col("dest_warehouse"), F.lit(UNKNOWN)).alias("dest_warehouse"),
        F.coalesce(F.col("supplier"), F.lit(UNKNOWN)).alias("supplier"),
        F.when(F.col("status").isin(*VALID_STATUSES), F.col("status")).otherwise(F.lit(UNKNOWN)).alias("status"),
        ship.alias("ship_date"),
        expected.alias("expected_delivery"),
        parse_money(F.col("unit_weight_kg")).alias("unit_weight_kg"),
        parse_money(F.col("freight_cost_usd")).alias("freight_cost_usd"),
        fill_then_strip(F.col("category"), UNCATEGORIZED).alias("category"),
        "packaging", "extracted_at",
        floor_days_between(ship, expected).alias("transit_days"),
        "run_stamp", "ingest_seq", *keep,
    )


def not_self_shipment() -> Column:
    return F.col("origin_warehouse") != F.col("dest_warehouse")


def clean_shipments(shipment_records: DataFrame, loaded_at: str, keep_audit: bool = False) -> DataFrame:
    """Typed shipments without self-shipments; one row per remaining landed row."""
    typed = type_shipments(shipment_records).where(not_self_shipment())
    extra = ["run_stamp", "ingest_seq"] if keep_audit else []
    return typed.withColumn("silver_loaded_at", F.lit(loaded_at)).select(*SHIPMENT_COLUMNS, *extra)


def type_inventory(inventory_records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed and filled stock lines, before de-duplication, with the columns `keep`."""
    stock = parse_whole(F.col("stock_units"))
    point = parse_whole(F.col("reorder_point"))
    cost = parse_money(F.col("unit_cost_usd"))
    return inventory_records.select(
        parse_local_datetime(F.col("snapshot_date")).alias("snapshot_date"),
        F.coalesce(F.col("warehouse"), F.lit(UNKNOWN)).alias("warehouse"),
        "product_code", "product_name", "brand",
        fill_then_strip(F.col("category"), UNCATEGORIZED).alias("category"),
        stock.alias("stock_units"),
        point.alias("reorder_point"),
        cost.alias("unit_cost_usd"),
        F.coalesce(F.col("supplier"), F.lit(UNKNOWN)).alias("supplier"),
        "extracted_at",
        round_half_even(stock * cost, 2).alias("total_inventory_value"),
        (stock <= point).alias("needs_reorder"),
        "run_stamp", "ingest_seq", *keep,
    )


def clean_inventory(inventory_records: DataFrame, loaded_at: str, columns: Sequence[str] = INVENTORY_COLUMNS, per: Sequence[str] = ()) -> DataFrame:
    """One stock line per (warehouse, product_code, snapshot_date), nulls equal: the first arrival.

    A report that names its `columns` reads and shuffles no others but the key. Lines that differ in the
    columns `per`, such as the run, are cleaned apart from each other.
    """
    needed = dict.fromkeys([*INVENTORY_KEY, *per, *(c for c in columns if c != "silver_loaded_at"), "ingest_seq"])
    first = keep_first(type_inventory(inventory_records).select(*needed), [*INVENTORY_KEY, *per])
    return first.withColumn("silver_loaded_at", F.lit(loaded_at)).select(*columns, *per)


def row_accounting(product_records: DataFrame, shipment_records: DataFrame, inventory_records: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes, one row per rule in the order the rules apply."""
    schema_cols = ["dataset", "rule", "rows_before", "rows_removed"]
    prod = product_records.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_required_fields()).alias("kept"),
        F.count_distinct(F.when(has_required_fields(), F.col("code"))).alias("codes"),
    )
    products = prod.select(
        F.inline(F.array(
            F.struct(F.lit("products").alias("dataset"), F.lit("required_fields").alias("rule"),
                     F.col("n").alias("rows_before"), (F.col("n") - F.col("kept")).alias("rows_removed")),
            F.struct(F.lit("products").alias("dataset"), F.lit("duplicate_code").alias("rule"),
                     F.col("kept").alias("rows_before"), (F.col("kept") - F.col("codes")).alias("rows_removed")),
        ))
    )
    typed = type_shipments(shipment_records)
    shipments = typed.agg(
        F.lit("shipments").alias("dataset"), F.lit("self_shipment").alias("rule"),
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~not_self_shipment()).alias("rows_removed"),
    )
    inv_typed = type_inventory(inventory_records)
    inventory = inv_typed.agg(
        F.lit("inventory").alias("dataset"), F.lit("duplicate_key").alias("rule"),
        F.count(F.lit(1)).alias("rows_before"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*INVENTORY_KEY))).alias("rows_removed"),
    )
    return products.select(*schema_cols).unionByName(shipments).unionByName(inventory)


# --- jobs over a landed table folder -------------------------------------------------------------

def products_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean product records and land them as a new Silver snapshot."""
    from larder.plans.pipeline import run_single_silver

    return run_single_silver(spark, sf_dir, "products")


def shipments_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean shipment records and land them as a new Silver snapshot."""
    from larder.plans.pipeline import run_single_silver

    return run_single_silver(spark, sf_dir, "shipments")


def inventory_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean stock lines and land them as a new Silver snapshot."""
    from larder.plans.pipeline import run_single_silver

    return run_single_silver(spark, sf_dir, "inventory")


def silver_row_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of rows removed by each Silver cleaning rule."""
    return row_accounting(
        records.product_records(spark, sf_dir),
        records.shipment_records(spark, sf_dir),
        records.inventory_records(spark, sf_dir),
    )


# --- reference SQL (DuckDB) used by the tests to cross-check the plans above -------------------
# White space is the Unicode separators plus the ASCII/C1 controls that Python treats as space.
_WS = r"[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x{85}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_number(expr: str) -> str:
    s = _sql_strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_NUM}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _sql_whole(expr: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_sql_number(expr)}) AS BIGINT), 0)"


def _sql_money(expr: str) -> str:
    return f"(round_even({_sql_number(expr)} * 100, 0) / 100)"


def _sql_ts(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_DT}') THEN TRY_CAST({expr} AS TIMESTAMP) END)"


def _sql_tags(expr: str) -> str:
    return (
        f"coalesce(CASE WHEN json_valid({expr}) AND json_type({expr}::JSON) = 'ARRAY' "
        f"THEN array_to_string(TRY_CAST({expr}::JSON AS VARCHAR[]), ', ') END, {expr}, '')"
    )


PRODUCTS_SILVER_SQL = f"""
SELECT code AS product_code,
       {_sql_strip("coalesce(product_name, 'Unknown')")} AS product_name,
       {_sql_strip("coalesce(brands, 'Unknown')")} AS brand,
       {_sql_strip("coalesce(quantity, 'Unknown')")} AS quantity,
       {_sql_strip("coalesce(packaging, 'Unknown')")} AS packaging,
       {_sql_tags("categories_tags")} AS categories_tags,
       {_sql_tags("countries_tags")} AS countries_tags,
       {_sql_tags("labels_tags")} AS labels_tags
FROM product_records
WHERE code IS NOT NULL AND code <> '' AND product_name IS NOT NULL AND product_name <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ingest_seq) = 1
"""

SHIPMENTS_TYPED_SQL = f"""
SELECT shipment_id, product_code, product_name, brand,
       {_sql_whole("quantity_units")} AS quantity_units,
       coalesce(origin_warehouse, 'Unknown') AS origin_warehouse,
       coalesce(dest_warehouse, 'Unknown') AS dest_warehouse,
       coalesce(supplier, 'Unknown') AS supplier,
       CASE WHEN status IN ('In Transit', 'Delivered', 'Pending', 'Delayed', 'Processing')
            THEN status ELSE 'Unknown' END AS status,
       {_sql_ts("ship_date")} AS ship_date,
       {_sql_ts("expected_delivery")} AS expected_delivery,
       {_sql_money("unit_weight_kg")} AS unit_weight_kg,
       {_sql_money("freight_cost_usd")} AS freight_cost_usd,
       {_sql_strip("coalesce(category, 'Uncategorized')")} AS category,
       packaging, extracted_at,
       CAST(floor(date_diff('microsecond', {_sql_ts("ship_date")}, {_sql_ts("expected_delivery")})
                  / 86400000000) AS BIGINT) AS transit_days,
       run_stamp, ingest_seq
FROM shipment_records
"""

SHIPMENTS_SILVER_SQL = f"""
SELECT * EXCLUDE (run_stamp, ingest_seq)
FROM ({SHIPMENTS_TYPED_SQL}) AS typed
WHERE origin_warehouse <> dest_warehouse
"""

INVENTORY_TYPED_SQL = f"""
SELECT {_sql_ts("snapshot_date")} AS snapshot_date,
       coalesce(warehouse, 'Unknown') AS warehouse,
       product_code, product_name, brand,
       {_sql_strip("coalesce(category, 'Uncategorized')")} AS category,
       {_sql_whole("stock_units")} AS stock_units,
       {_sql_whole("reorder_point")} AS reorder_point,
       {_sql_money("unit_cost_usd")} AS unit_cost_usd,
       coalesce(supplier, 'Unknown') AS supplier,
       extracted_at,
       round_even({_sql_whole("stock_units")} * {_sql_money("unit_cost_usd")} * 100, 0) / 100
           AS total_inventory_value,
       {_sql_whole("stock_units")} <= {_sql_whole("reorder_point")} AS needs_reorder,
       run_stamp, ingest_seq
FROM inventory_records
"""

INVENTORY_SILVER_SQL = f"""
SELECT * EXCLUDE (run_stamp, ingest_seq)
FROM ({INVENTORY_TYPED_SQL}) AS typed
QUALIFY row_number() OVER (PARTITION BY warehouse, product_code, snapshot_date ORDER BY ingest_seq) = 1
"""
