"""Refresh jobs: landed records -> Silver snapshot -> Gold snapshot -> catalog -> views and mart.

Each stage writes immutable snapshot folders and marks a run complete only after all of its
tables are written (see `larder.sources.snapshots`). A stopped run therefore leaves nothing that a
later reader picks up, and re-running the refresh ends in the same published state as one clean
run: published tables are replaced, never appended to.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.plans import gold as gold_plans
from larder.plans import marts
from larder.plans.silver import clean_inventory, clean_products, clean_shipments
from larder.sources import catalog, records, snapshots
from larder.sources.lake import lake_root, new_run_id, now_iso

SILVER_TABLES = ("products", "shipments", "inventory")
#: Tables that a run of each layer must have to be complete.
LAYERS = {"silver": SILVER_TABLES, "gold": tuple(gold_plans.GOLD_TABLES)}
#: Stock columns behind the Gold tables.
KPI_COLUMNS = ("warehouse", "category", "product_code", "stock_units", "total_inventory_value", "needs_reorder", "unit_cost_usd")
SOURCE_TABLE = {"products": "product_records", "shipments": "shipment_records", "inventory": "inventory_records"}

# Published objects: (schema, object name, layer, snapshot table).
PUBLISHED_TABLES = (
    ("SILVER", "PRODUCTS", "silver", "products"),
    ("SILVER", "SHIPMENTS", "silver", "shipments"),
    ("SILVER", "INVENTORY", "silver", "inventory"),
    ("GOLD", "SUPPLIER_PERFORMANCE", "gold", "supplier_performance"),
    ("GOLD", "WAREHOUSE_INVENTORY_HEALTH", "gold", "warehouse_inventory_health"),
    ("GOLD", "ROUTE_ANALYSIS", "gold", "route_analysis"),
    ("GOLD", "CATEGORY_SUMMARY", "gold", "category_summary"),
)


def _silver_plan(name: str, source: DataFrame, loaded_at: str) -> DataFrame:
    if name == "products":
        return clean_products(source, loaded_at)
    if name == "shipments":
        return clean_shipments(source, loaded_at)
    return clean_inventory(source, loaded_at)


def silver_job(
    spark: SparkSession,
    sf_dir: str,
    lake: str,
    tables: Iterable[str] = SILVER_TABLES,
    run_id: str | None = None,
    loaded_at: str | None = None,
) -> tuple[str, dict[str, int], dict[str, int]]:
    """Clean the landed tables into one new Silver run; returns (run_id, rows_in, rows_out)."""
    run_id = run_id or new_run_id()
    loaded_at = loaded_at or now_iso()
    layer = f"{lake}/silver"
    rows_in: dict[str, int] = {}
    rows_out: dict[str, int] = {}
    for name in tables:
        source = records.read_table(spark, sf_dir, SOURCE_TABLE[name])
        seen = Observation(f"landed_{name}_{run_id}")
        observed = source.observe(seen, F.count(F.lit(1)).alias("rows"))
        rows_out[name] = snapshots.write_table(_silver_plan(name, observed, loaded_at), layer, run_id, name)
        rows_in[name] = int(seen.get["rows"])
    snapshots.mark_complete(spark, layer, run_id, rows_out)
    return run_id, rows_in, rows_out


def gold_job(
    spark: SparkSession,
    lake: str,
    tables: Iterable[str] = gold_plans.GOLD_TABLES,
    run_id: str | None = None,
    loaded_at: str | None = None,
    silver_run: str | None = None,
) -> tuple[str, dict[str, int]]:
    """Build Gold tables from one Silver run, by default the newest complete one, into one new Gold run."""
    silver = f"{lake}/silver"
    silver_run = silver_run or snapshots.latest_complete_run(spark, silver, SILVER_TABLES)
    shipments = snapshots.read_table(spark, silver, silver_run, "shipments")
    inventory = snapshots.read_table(spark, silver, silver_run, "inventory")
    run_id = run_id or new_run_id()
    loaded_at = loaded_at or now_iso()
    built = gold_plans.build_gold(shipments, inventory, loaded_at)
    rows = {name: snapshots.write_table(built[name], f"{lake}/gold", run_id, name) for name in tables}
    snapshots.mark_complete(spark, f"{lake}/gold", run_id, rows)
    return run_id, rows


def publish_table(spark: SparkSession, lake: str, schema: str, table: str, rows: DataFrame, run_id: str) -> int:
    """Replace one catalog table, with upper-case column names; returns its row count."""
    catalog.ensure_schema(spark, schema, f"{lake}/catalog/{schema.lower()}.db")
    return catalog.replace_table(catalog.upper_case_columns(rows), schema, table, f"{lake}/catalog/{schema.lower()}/{table.lower()}/{run_id}")


def publish(spark: SparkSession, lake: str, text_form: bool = False, run_id: str | None = None) -> list[tuple[str, str, int]]:
    """Replace the seven catalog tables from run `run_id`, by default the newest complete run of each layer."""
    runs = {layer: run_id or snapshots.latest_complete_run(spark, f"{lake}/{layer}", tables) for layer, tables in LAYERS.items()}
    loaded = []
    for schema, table, layer, name in PUBLISHED_TABLES:
        df = snapshots.read_table(spark, f"{lake}/{layer}", runs[layer], name)
        df = catalog.text_compatible(df) if text_form else df
        loaded.append((schema, table, publish_table(spark, lake, schema, table, df, runs[layer])))
    return loaded


STG_SHIPMENTS_SQL = """
SELECT shipment_id, product_code, product_name, brand, supplier, status, origin_warehouse,
       dest_warehouse, quantity_units, freight_cost_usd, unit_weight_kg, transit_days,
       try_cast(ship_date AS DATE) AS ship_date,
       try_cast(expected_delivery AS DATE) AS expected_delivery_date,
       category, silver_loaded_at
FROM SILVER.SHIPMENTS
WHERE shipment_id IS NOT NULL AND freight_cost_usd > 0
"""

STG_INVENTORY_SQL = """
SELECT warehouse, product_code, product_name, brand, category, supplier, stock_units,
       reorder_point, unit_cost_usd, total_inventory_value,
       try_cast(needs_reorder AS BOOLEAN) AS needs_reorder,
       try_cast(snapshot_date AS DATE) AS snapshot_date
FROM SILVER.INVENTORY
WHERE product_code IS NOT NULL
"""


STAGING_VIEWS = {"STG_SHIPMENTS": STG_SHIPMENTS_SQL, "STG_INVENTORY": STG_INVENTORY_SQL}


def build_models(spark: SparkSession, lake: str, run_id: str, refreshed_at: _dt.datetime | None = None) -> list[tuple[str, str, str, int]]:
    """Staging views over the published Silver tables and the scorecard mart table in GOLD."""
    for view, select in STAGING_VIEWS.items():
        catalog.replace_view(spark, "SILVER", view, select)
    mart = marts.scorecard(spark.table("SILVER.SHIPMENTS"), refreshed_at)
    mart_rows = publish_table(spark, lake, "GOLD", "MART_SUPPLIER_SCORECARD", mart, run_id)
    return [
        ("SILVER", "STG_SHIPMENTS", "view", spark.table("SILVER.STG_SHIPMENTS").count()),
        ("SILVER", "STG_INVENTORY", "view", spark.table("SILVER.STG_INVENTORY").count()),
        ("GOLD", "MART_SUPPLIER_SCORECARD", "table", mart_rows),
    ]


OBJECT_SCHEMA = StructType([
    StructField("schema_name", StringType(), False),
    StructField("object_name", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("rows", LongType(), False),
])


def refresh_all(spark: SparkSession, sf_dir: str, lake: str, refreshed_at: _dt.datetime | None = None) -> DataFrame:
    """Silver, then Gold, then publish, then views and mart; one row per produced object."""
    run_id = new_run_id()
    stamp = now_iso()
    silver_job(spark, sf_dir, lake, run_id=run_id, loaded_at=stamp)
    gold_job(spark, lake, run_id=run_id, loaded_at=stamp, silver_run=run_id)
    published = publish(spark, lake, run_id=run_id)
    objects = [(s, t, "table", n) for s, t, n in published]
    objects += build_models(spark, lake, run_id, refreshed_at)
    return spark.createDataFrame(objects, OBJECT_SCHEMA)


# --- jobs over a landed table folder -------------------------------------------------------------

def run_single_silver(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Silver table as its own complete run in a fresh lake folder, read back from the snapshot."""
    lake = lake_root(spark)
    run_id, _, _ = silver_job(spark, sf_dir, lake, tables=[name])
    return snapshots.read_table(spark, f"{lake}/silver", run_id, name)


def run_single_gold(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Gold table planned straight from the landed records, written as its own Gold snapshot."""
    lake = lake_root(spark)
    stamp = now_iso()
    shipments = clean_shipments(records.shipment_records(spark, sf_dir), stamp)
    inventory = clean_inventory(records.inventory_records(spark, sf_dir), stamp, KPI_COLUMNS)
    run_id = new_run_id()
    rows = snapshots.write_table(gold_plans.gold_table(name, shipments, inventory, stamp), f"{lake}/gold", run_id, name)
    snapshots.mark_complete(spark, f"{lake}/gold", run_id, {name: rows})
    return snapshots.read_table(spark, f"{lake}/gold", run_id, name)


def publish_staging_view(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Clean and publish one Silver table, put its staging view over it, and read the view."""
    lake, view = lake_root(spark), f"STG_{name.upper()}"
    run_id, _, _ = silver_job(spark, sf_dir, lake, tables=[name])
    publish_table(spark, lake, "SILVER", name.upper(), snapshots.read_table(spark, f"{lake}/silver", run_id, name), run_id)
    catalog.replace_view(spark, "SILVER", view, STAGING_VIEWS[view])
    return spark.table(f"SILVER.{view}")


def publish_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the supplier scorecard as a Gold catalog table and read it, best delivery rate first."""
    mart = marts.supplier_scorecard_entry(spark, sf_dir)
    publish_table(spark, lake_root(spark), "GOLD", "MART_SUPPLIER_SCORECARD", mart, new_run_id())
    return spark.table("GOLD.MART_SUPPLIER_SCORECARD").toDF(*mart.columns).orderBy(F.desc("delivery_rate_pct"), "supplier")


REFRESH_SCHEMA = StructType([
    StructField("dataset", StringType(), False),
    StructField("rows_in", LongType(), False),
    StructField("rows_out", LongType(), False),
    StructField("rows_removed", LongType(), False),
])


def silver_refresh(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Clean all three record tables into one complete Silver snapshot; rows in, out and removed."""
    lake = lake_root(spark, lake)
    _, rows_in, rows_out = silver_job(spark, sf_dir, lake)
    rows = [(n, rows_in[n], rows_out[n], rows_in[n] - rows_out[n]) for n in SILVER_TABLES]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


GOLD_REFRESH_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows", LongType(), False),
])


def gold_refresh(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Build the four Gold tables from the newest complete Silver snapshot of `lake`; fails if it has none.

    Without `lake`, a new one is begun with a Silver snapshot of the landed records.
    """
    silver_run = None
    if not lake:
        lake = lake_root(spark)
        silver_run = silver_job(spark, sf_dir, lake)[0]
    _, rows = gold_job(spark, lake, silver_run=silver_run)
    return spark.createDataFrame(list(rows.items()), GOLD_REFRESH_SCHEMA)


PUBLISH_SCHEMA = StructType([
    StructField("schema_name", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows_loaded", LongType(), False),
])


def warehouse_publish(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Publish the newest complete Silver and Gold snapshots as seven catalog tables."""
    lake = lake_root(spark, lake)
    for layer, tables in LAYERS.items():
        try:
            snapshots.latest_complete_run(spark, f"{lake}/{layer}", tables)
        except FileNotFoundError:
            if layer == "silver":
                silver_job(spark, sf_dir, lake)
            else:
                gold_job(spark, lake)
    return spark.createDataFrame(publish(spark, lake), PUBLISH_SCHEMA)


def publish_text_compatible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver inventory in the text-compatible publish form: upper-case names, times and flags as text."""
    inventory = clean_inventory(records.inventory_records(spark, sf_dir), now_iso())
    return catalog.upper_case_columns(catalog.text_compatible(inventory))


def full_refresh(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Whole refresh from landed records to published tables, staging views and the mart."""
    return refresh_all(spark, sf_dir, lake_root(spark, lake))
