"""Gold layer: KPI tables aggregated from Silver shipments and inventory.

Every aggregate is a single hash aggregation with map-side partial aggregation, so hot suppliers
or products are combined inside each task before the shuffle. Money is summed as integer cents
(exact and independent of partitioning), and a total that its column can't hold is null; rates and other means are rounded half-even as pandas
rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import (
    cents_to_amount,
    mean_cents_half_even,
    pct_half_even,
    round_half_even,
    sum_cents,
)
from larder.functions.text import route_label
from larder.sources.lake import settled

SUPPLIER_PERFORMANCE_COLUMNS = [
    "supplier", "total_shipments", "delivered_count", "delayed_count", "avg_transit_days",
    "avg_freight_cost_usd", "total_freight_cost", "total_units_shipped", "delivery_rate_pct",
    "gold_loaded_at",
]


def shipment_sums(grouped: GroupedData) -> DataFrame:
    """Sums of grouped shipments from which every shipment KPI follows."""
    return grouped.agg(
        F.count("shipment_id").alias("_shipments"),
        F.count_if(F.col("status") == "Delivered").alias("_delivered"),
        F.count_if(F.col("status") == "Delayed").alias("_delayed"),
        round_half_even(F.avg("transit_days"), 1).alias("_days"),
        sum_cents(F.col("freight_cost_usd")).alias("_cents"),
        F.count("freight_cost_usd").alias("_priced"),
        F.try_sum("quantity_units").alias("_units"),
    )


def inventory_sums(grouped: GroupedData) -> DataFrame:
    """Sums of grouped stock lines from which every stock KPI follows."""
    return grouped.agg(
        F.count_distinct("product_code").alias("_skus"),
        F.try_sum("stock_units").alias("_stock"),
        sum_cents(F.col("total_inventory_value"), none=0).alias("_value"),
        F.count_if(F.col("needs_reorder")).alias("_due"),
        round_half_even(F.avg("stock_units"), 1).alias("_per_line"),
        sum_cents(F.col("unit_cost_usd")).alias("_cents"),
        F.count("unit_cost_usd").alias("_priced"),
    )


def _freight() -> Column:
    """Total freight; 0 where no shipment has a price."""
    return cents_to_amount(F.when(F.col("_priced") == 0, F.lit(0)).otherwise(F.col("_cents")))


def _mean() -> Column:
    return mean_cents_half_even(F.col("_cents"), F.col("_priced"))


def _supplier_kpis(sums: DataFrame, loaded_at: str | Column, per: Sequence[str] = ()) -> DataFrame:
    return sums.select(
        *per,
        "supplier", F.col("_shipments").alias("total_shipments"), F.col("_delivered").alias("delivered_count"),
        F.col("_delayed").alias("delayed_count"), F.col("_days").alias("avg_transit_days"),
        _mean().alias("avg_freight_cost_usd"), _freight().alias("total_freight_cost"),
        F.col("_units").alias("total_units_shipped"),
        pct_half_even(F.col("_delivered"), F.col("_shipments")).alias("delivery_rate_pct"),
        F.lit(loaded_at).alias("gold_loaded_at"),
    )


def _route_kpis(sums: DataFrame, loaded_at: str | Column, per: Sequence[str] = ()) -> DataFrame:
    return sums.select(
        *per,
        "origin_warehouse", "dest_warehouse", F.col("_shipments").alias("shipment_count"), F.col("_units").alias("total_units"),
        _mean().alias("avg_freight_cost"), _freight().alias("total_freight_cost"),
        F.col("_days").alias("avg_transit_days"), F.col("_delayed").alias("delayed_shipments"),
        route_label(F.col("origin_warehouse"), F.col("dest_warehouse")).alias("route"),
        F.lit(loaded_at).alias("gold_loaded_at"),
    )


def _warehouse_kpis(sums: DataFrame, loaded_at: str | Column, per: Sequence[str] = ()) -> DataFrame:
    return sums.select(
        *per,
        "warehouse", F.col("_skus").alias("total_skus"), F.col("_stock").alias("total_stock_units"),
        cents_to_amount(F.col("_value")).alias("total_inventory_value"), F.col("_due").alias("skus_needing_reorder"),
        F.col("_per_line").alias("avg_stock_per_sku"), _mean().alias("avg_unit_cost"),
        pct_half_even(F.col("_due"), F.col("_skus")).alias("reorder_alert_pct"),
        F.lit(loaded_at).alias("gold_loaded_at"),
    )


def _category_kpis(shipped: DataFrame, stocked: DataFrame, loaded_at: str | Column, per: Sequence[str] = ()) -> DataFrame:
    """The join sees one row per category and side."""
    ship = shipped.select(
        *per, "category", F.col("_shipments").alias("total_shipments"), F.col("_units").alias("total_units_shipped"),
        _freight().alias("total_freight_cost"), F.col("_days").alias("avg_transit_days"),
    )
    inv = stocked.select(*per, "category", cents_to_amount(F.col("_value")).alias("total_stock_value"), F.col("_skus").alias("total_skus"), F.col("_due").alias("skus_needing_reorder"))
    return ship.join(inv, [*per, "category"], "full").select(
        *per, "category", "total_shipments", "total_units_shipped", "total_freight_cost", "avg_transit_days",
        "total_stock_value", "total_skus", "skus_needing_reorder",
        F.lit(loaded_at).alias("gold_loaded_at"),
    )


def supplier_performance_table(shipments: DataFrame, loaded_at: str) -> DataFrame:
    """Reliability, transit time, freight and volume per supplier."""
    return _supplier_kpis(shipment_sums(shipments.groupBy("supplier")), loaded_at)


def warehouse_inventory_health_table(inventory: DataFrame, loaded_at: str) -> DataFrame:
    """Stock, stock value and reorder alerts per warehouse over all snapshot dates."""
    return _warehouse_kpis(inventory_sums(inventory.groupBy("warehouse")), loaded_at)


def route_analysis_table(shipments: DataFrame, loaded_at: str) -> DataFrame:
    """Volume, freight, transit time and delays per directed lane."""
    return _route_kpis(shipment_sums(shipments.groupBy("origin_warehouse", "dest_warehouse")), loaded_at)


def category_summary_table(shipments: DataFrame, inventory: DataFrame, loaded_at: str) -> DataFrame:
    """Shipment and stock KPIs side by side per category; one-sided categories keep nulls."""
    return _category_kpis(shipment_sums(shipments.groupBy("category")), inventory_sums(inventory.groupBy("category")), loaded_at)


GOLD_TABLES = ("supplier_performance", "warehouse_inventory_health", "route_analysis", "category_summary")


def gold_table(name: str, shipments: DataFrame, inventory: DataFrame, loaded_at: str) -> DataFrame:
    """One Gold table, which reads only the side and the columns that it needs."""
    if name == "category_summary":
        return category_summary_table(shipments, inventory, loaded_at)
    if name == "warehouse_inventory_health":
        return warehouse_inventory_health_table(inventory, loaded_at)
    return {"supplier_performance": supplier_performance_table, "route_analysis": route_analysis_table}[name](shipments, loaded_at)


def tables_from_sums(ships: DataFrame, stock: DataFrame, loaded_at: str | Column, per: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four Gold tables from the sums of every group; columns of other groupings are null."""
    return {
        "supplier_performance": _supplier_kpis(ships.where("supplier IS NOT NULL"), loaded_at, per),
        "warehouse_inventory_health": _warehouse_kpis(stock.where("warehouse IS NOT NULL"), loaded_at, per),
        "route_analysis": _route_kpis(ships.where("origin_warehouse IS NOT NULL"), loaded_at, per),
        "category_summary": _category_kpis(ships.where("category IS NOT NULL"), stock.where("category IS NOT NULL"), loaded_at, per),
    }


def build_gold(shipments: DataFrame, inventory: DataFrame, loaded_at: str, per: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four Gold tables from one read of Silver shipments and one of Silver inventory.

    All groupings are summed in one pass and stored, a row per group; the tables are projections of these.
    Silver fills every grouping column, so a null there means that the row belongs to another grouping. With
    columns `per`, such as the run, each of their values gets KPIs of its own.
    """

    def sets(*groups: list[str]) -> tuple[list[list[str]], list[str]]:
        return [[*per, *g] for g in groups], [*per, *(c for g in groups for c in g)]

    groupings, columns = sets(["supplier"], ["origin_warehouse", "dest_warehouse"], ["category"])
    ships = settled(shipment_sums(shipments.groupingSets(groupings, *columns)))
    groupings, columns = sets(["warehouse"], ["category"])
    stock = settled(inventory_sums(inventory.groupingSets(groupings, *columns)))
    return tables_from_sums(ships, stock, loaded_at, per)


# --- jobs over a landed table folder -------------------------------------------------------------

def supplier_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    from larder.plans.pipeline import run_single_gold

    return run_single_gold(spark, sf_dir, "supplier_performance")


def warehouse_inventory_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    from larder.plans.pipeline import run_single_gold

    return run_single_gold(spark, sf_dir, "warehouse_inventory_health")


def route_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    from larder.plans.pipeline import run_single_gold

    return run_single_gold(spark, sf_dir, "route_analysis")


def category_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    from larder.plans.pipeline import run_single_gold

    return run_single_gold(spark, sf_dir, "category_summary")


# --- reference SQL (DuckDB) used by the tests to cross-check the plans above -------------------
def _with_silver(body: str) -> str:
    from larder.plans.silver import INVENTORY_SILVER_SQL, SHIPMENTS_SILVER_SQL

    return f"WITH shipments_silver AS ({SHIPMENTS_SILVER_SQL}), inventory_silver AS ({INVENTORY_SILVER_SQL})\n{body}"


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def _half_even_div(p: str, q: str) -> str:
    return f"CAST(round_even(CAST({p} AS DECIMAL(38, 6)) / {q}, 0) AS BIGINT)"


SUPPLIER_PERFORMANCE_SQL = _with_silver(f"""
SELECT supplier,
       CAST(count(shipment_id) AS BIGINT) AS total_shipments,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered_count,
       CAST(count(*) FILTER (WHERE status = 'Delayed') AS BIGINT) AS delayed_count,
       round_even(avg(transit_days) * 10, 0) / 10 AS avg_transit_days,
       {_half_even_div(f"sum({_cents('freight_cost_usd')})", "count(freight_cost_usd)")} / 100.0 AS avg_freight_cost_usd,
       coalesce(sum({_cents('freight_cost_usd')}), 0) / 100.0 AS total_freight_cost,
       CAST(sum(quantity_units) AS BIGINT) AS total_units_shipped,
       round_even(count(*) FILTER (WHERE status = 'Delivered') / nullif(count(shipment_id), 0) * 100 * 10, 0) / 10
           AS delivery_rate_pct
FROM shipments_silver GROUP BY supplier
""")

WAREHOUSE_INVENTORY_HEALTH_SQL = _with_silver(f"""
SELECT warehouse,
       CAST(count(DISTINCT product_code) AS BIGINT) AS total_skus,
       CAST(sum(stock_units) AS BIGINT) AS total_stock_units,
       coalesce(sum({_cents('total_inventory_value')}), 0) / 100.0 AS total_inventory_value,
       CAST(count(*) FILTER (WHERE needs_reorder) AS BIGINT) AS skus_needing_reorder,
       round_even(avg(stock_units) * 10, 0) / 10 AS avg_stock_per_sku,
       {_half_even_div(f"sum({_cents('unit_cost_usd')})", "count(unit_cost_usd)")} / 100.0 AS avg_unit_cost,
       round_even(count(*) FILTER (WHERE needs_reorder) / nullif(count(DISTINCT product_code), 0) * 100 * 10, 0) / 10
           AS reorder_alert_pct
FROM inventory_silver GROUP BY warehouse
""")

ROUTE_ANALYSIS_SQL = _with_silver(f"""
SELECT origin_warehouse, dest_warehouse,
       CAST(count(shipment_id) AS BIGINT) AS shipment_count,
       CAST(sum(quantity_units) AS BIGINT) AS total_units,
       {_half_even_div(f"sum({_cents('freight_cost_usd')})", "count(freight_cost_usd)")} / 100.0 AS avg_freight_cost,
       coalesce(sum({_cents('freight_cost_usd')}), 0) / 100.0 AS total_freight_cost,
       round_even(avg(transit_days) * 10, 0) / 10 AS avg_transit_days,
       CAST(count(*) FILTER (WHERE status = 'Delayed') AS BIGINT) AS delayed_shipments,
       origin_warehouse || ' -> ' || dest_warehouse AS route
FROM shipments_silver GROUP BY origin_warehouse, dest_warehouse
""")

CATEGORY_SUMMARY_SQL = _with_silver(f"""
SELECT coalesce(s.category, i.category) AS category,
       s.total_shipments, s.total_units_shipped, s.total_freight_cost, s.avg_transit_days,
       i.total_stock_value, i.total_skus, i.skus_needing_reorder
FROM (SELECT category,
             CAST(count(shipment_id) AS BIGINT) AS total_shipments,
             CAST(sum(quantity_units) AS BIGINT) AS total_units_shipped,
             coalesce(sum({_cents('freight_cost_usd')}), 0) / 100.0 AS total_freight_cost,
             round_even(avg(transit_days) * 10, 0) / 10 AS avg_transit_days
      FROM shipments_silver GROUP BY category) s
FULL OUTER JOIN
     (SELECT category,
             coalesce(sum({_cents('total_inventory_value')}), 0) / 100.0 AS total_stock_value,
             CAST(count(DISTINCT product_code) AS BIGINT) AS total_skus,
             CAST(count(*) FILTER (WHERE needs_reorder) AS BIGINT) AS skus_needing_reorder
      FROM inventory_silver GROUP BY category) i
ON s.category = i.category
""")
