"""SQL-model layer: staging views over published Silver tables and the supplier scorecard mart.

The staging models keep identified, positively priced shipments and stock lines with a product
code, and turn times into calendar dates. They accept Silver tables in native form and in the
text-compatible publish form (times and flags as text).

The scorecard grades each supplier on its delivery rate. Unlike the Gold tables it counts every
row (null ids included), keeps an all-null freight sum null, and rounds exact ratios half away
from zero, as a SQL warehouse's ROUND does.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.grading import supplier_grade
from larder.functions.numbers import (
    cents_to_amount,
    mean_cents_half_away,
    mean_half_away,
    ratio_pct_half_away,
    sum_cents,
)
from larder.sources import records

STG_SHIPMENT_COLUMNS = [
    "shipment_id", "product_code", "product_name", "brand", "supplier", "status",
    "origin_warehouse", "dest_warehouse", "quantity_units", "freight_cost_usd", "unit_weight_kg",
    "transit_days",
]
STG_INVENTORY_COLUMNS = [
    "warehouse", "product_code", "product_name", "brand", "category", "supplier", "stock_units",
    "reorder_point", "unit_cost_usd", "total_inventory_value",
]
SCORECARD_COLUMNS = [
    "supplier", "supplier_grade", "total_shipments", "total_units_shipped", "delivered", "delayed",
    "delivery_rate_pct", "delay_rate_pct", "avg_transit_days", "avg_freight_cost_usd",
    "total_freight_spend", "mart_refreshed_at",
]


def staged_shipments(silver_shipments: DataFrame) -> DataFrame:
    """Identified shipments with freight > 0 (null freight dropped) and calendar dates."""
    return silver_shipments.where(
        F.col("shipment_id").isNotNull() & (F.col("freight_cost_usd") > 0)
    ).select(
        *STG_SHIPMENT_COLUMNS,
        F.col("ship_date").try_cast("date").alias("ship_date"),
        F.col("expected_delivery").try_cast("date").alias("expected_delivery_date"),
        "category", "silver_loaded_at",
    )


def staged_inventory(silver_inventory: DataFrame) -> DataFrame:
    """Stock lines that have a product code, with a calendar snapshot date."""
    return silver_inventory.where(F.col("product_code").isNotNull()).select(
        *STG_INVENTORY_COLUMNS,
        F.col("needs_reorder").try_cast("boolean").alias("needs_reorder"),
        F.col("snapshot_date").try_cast("date").alias("snapshot_date"),
    )


def scorecard_aggregates(silver_shipments: DataFrame) -> DataFrame:
    """Per-supplier counts and integer sums the scorecard is derived from (mergeable across batches)."""
    return silver_shipments.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.try_sum("quantity_units").alias("total_units_shipped"),
        F.count_if(F.col("status") == "Delivered").alias("delivered"),
        F.count_if(F.col("status") == "Delayed").alias("delayed"),
        F.sum("transit_days").alias("_transit_sum"),
        F.count("transit_days").alias("_transit_n"),
        sum_cents(F.col("freight_cost_usd")).alias("_cents"),
        F.count("freight_cost_usd").alias("_priced"),
    )


def scorecard_from_aggregates(agg: DataFrame, refreshed_at: _dt.datetime | None = None) -> DataFrame:
    """Rates, means, grade and refresh time from per-supplier aggregates (unordered)."""
    stamp = F.current_timestamp() if refreshed_at is None else F.lit(refreshed_at).cast("timestamp")
    rate = ratio_pct_half_away(F.col("delivered"), F.col("total_shipments"))
    return agg.withColumn("delivery_rate_pct", rate).select(
        "supplier",
        supplier_grade(F.col("delivery_rate_pct")).alias("supplier_grade"),
        "total_shipments", "total_units_shipped", "delivered", "delayed", "delivery_rate_pct",
        ratio_pct_half_away(F.col("delayed"), F.col("total_shipments")).alias("delay_rate_pct"),
        mean_half_away(F.col("_transit_sum"), F.col("_transit_n"), 1).alias("avg_transit_days"),
        mean_cents_half_away(F.col("_cents"), F.col("_priced")).alias("avg_freight_cost_usd"),
        cents_to_amount(F.col("_cents")).alias("total_freight_spend"),
        stamp.alias("mart_refreshed_at"),
    )


def scorecard(silver_shipments: DataFrame, refreshed_at: _dt.datetime | None = None) -> DataFrame:
    """Graded supplier scorecard, best delivery rate first (ties by supplier name)."""
    derived = scorecard_from_aggregates(scorecard_aggregates(silver_shipments), refreshed_at)
    return derived.orderBy(F.desc("delivery_rate_pct"), F.asc("supplier"))


# --- jobs over a landed table folder -------------------------------------------------------------

def _silver_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    from larder.plans.silver import clean_shipments
    from larder.sources.lake import now_iso

    return clean_shipments(records.shipment_records(spark, sf_dir), now_iso())


def stg_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the staging view of shipments and read it."""
    from larder.plans.pipeline import publish_staging_view

    return publish_staging_view(spark, sf_dir, "shipments")


def stg_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the staging view of stock lines and read it."""
    from larder.plans.pipeline import publish_staging_view

    return publish_staging_view(spark, sf_dir, "inventory")


def mart_supplier_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the scorecard as a Gold table and read it."""
    from larder.plans.pipeline import publish_scorecard

    return publish_scorecard(spark, sf_dir)


def supplier_scorecard_entry(
    spark: SparkSession, sf_dir: str, refreshed_at: _dt.datetime | None = None
) -> DataFrame:
    """Landed shipment records straight to the graded scorecard in one call.

    Pass `refreshed_at` to make repeated calls return identical rows.
    """
    return scorecard(_silver_shipments(spark, sf_dir), refreshed_at)


# --- reference SQL (DuckDB) used by the tests to cross-check the plans above -------------------
def _with_silver(body: str) -> str:
    from larder.plans.silver import INVENTORY_SILVER_SQL, SHIPMENTS_SILVER_SQL

    return f"WITH shipments_silver AS ({SHIPMENTS_SILVER_SQL}), inventory_silver AS ({INVENTORY_SILVER_SQL})\n{body}"


STG_SHIPMENTS_REFERENCE_SQL = _with_silver("""
SELECT shipment_id, product_code, product_name, brand, supplier, status, origin_warehouse,
       dest_warehouse, quantity_units, freight_cost_usd, unit_weight_kg, transit_days,
       CAST(ship_date AS DATE) AS ship_date, CAST(expected_delivery AS DATE) AS expected_delivery_date,
       category
FROM shipments_silver WHERE shipment_id IS NOT NULL AND freight_cost_usd > 0
""")

STG_INVENTORY_REFERENCE_SQL = _with_silver("""
SELECT warehouse, product_code, product_name, brand, category, supplier, stock_units, reorder_point,
       unit_cost_usd, total_inventory_value, needs_reorder, CAST(snapshot_date AS DATE) AS snapshot_date
FROM inventory_silver WHERE product_code IS NOT NULL
""")

# Exact decimal ratios rounded half away from zero (DuckDB's ROUND on DECIMAL).
SCORECARD_SQL = _with_silver("""
SELECT supplier,
       CASE WHEN rate >= 80 THEN 'A - Excellent' WHEN rate >= 60 THEN 'B - Good'
            WHEN rate >= 40 THEN 'C - Average' ELSE 'D - Poor' END AS supplier_grade,
       total_shipments, total_units_shipped, delivered, delayed,
       CAST(rate AS DOUBLE) AS delivery_rate_pct,
       CAST(round(CAST(delayed AS DECIMAL(38, 0)) * 100 / total_shipments, 1) AS DOUBLE) AS delay_rate_pct,
       CAST(round(CAST(transit_sum AS DECIMAL(38, 0)) / nullif(transit_n, 0), 1) AS DOUBLE) AS avg_transit_days,
       CAST(round(CAST(cents AS DECIMAL(38, 0)) / nullif(priced, 0), 0) AS DOUBLE) / 100 AS avg_freight_cost_usd,
       cents / 100.0 AS total_freight_spend
FROM (SELECT supplier,
             CAST(count(*) AS BIGINT) AS total_shipments,
             CAST(sum(quantity_units) AS BIGINT) AS total_units_shipped,
             CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered,
             CAST(count(*) FILTER (WHERE status = 'Delayed') AS BIGINT) AS delayed,
             round(CAST(count(*) FILTER (WHERE status = 'Delivered') AS DECIMAL(38, 0)) * 100 / count(*), 1) AS rate,
             sum(transit_days) AS transit_sum, count(transit_days) AS transit_n,
             sum(CAST(round(freight_cost_usd * 100) AS BIGINT)) AS cents, count(freight_cost_usd) AS priced
      FROM shipments_silver GROUP BY supplier) agg
""")
