"""Shipment analytics over Silver shipments: lanes, suppliers, days and open orders.

All reports aggregate first (map-side partial aggregation absorbs hot suppliers and products)
and only then rank, pivot, roll up or window over the small aggregated result. Money is summed in
exact integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import floor_days_between, parse_local_datetime, run_stamp_time
from larder.functions.grading import supplier_grade
from larder.functions.numbers import (
    cents_to_amount,
    pct_half_even,
    ratio_pct_half_away,
    round_half_even,
    sum_cents,
    to_cents,
)
from larder.functions.text import route_label
from larder.plans.gold import route_analysis_table
from larder.plans.silver import UNKNOWN, VALID_STATUSES, clean_shipments
from larder.sources import records
from larder.sources.lake import now_iso

OPEN_STATUSES = ("In Transit", "Pending", "Processing", "Delayed")
LATE_AFTER_DAYS = 35


def _cents_total(col: str = "freight_cost_usd", name: str = "freight"):
    return cents_to_amount(sum_cents(F.col(col), none=0)).alias(name)


def _ranked_top(df: DataFrame, order, n: int, columns: list[str]) -> DataFrame:
    """First n rows in `order` with rank 1..n; the global top-n is taken per partition, then merged."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *columns
    )


def top_routes(route_table: DataFrame, n: int = 10) -> DataFrame:
    """The n lanes with the greatest total freight (ties by origin, then destination)."""
    order = [F.desc("total_freight_cost"), F.asc("origin_warehouse"), F.asc("dest_warehouse")]
    cols = ["origin_warehouse", "dest_warehouse", "route", "total_freight_cost", "shipment_count", "avg_freight_cost"]
    return _ranked_top(route_table, order, n, cols)


def most_delayed(shipments: DataFrame, n: int = 10) -> DataFrame:
    """The n lanes with the most delayed shipments and their delay share."""
    lanes = shipments.groupBy("origin_warehouse", "dest_warehouse").agg(
        F.count_if(F.col("status") == "Delayed").alias("delayed_shipments"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("delay_share_pct", pct_half_even(F.col("delayed_shipments"), F.col("rows")))
    order = [F.desc("delayed_shipments"), F.asc("origin_warehouse"), F.asc("dest_warehouse")]
    return _ranked_top(lanes, order, n, ["origin_warehouse", "dest_warehouse", "delayed_shipments", "rows", "delay_share_pct"])


def supplier_rank(shipments: DataFrame) -> DataFrame:
    """Dense rank of suppliers by rounded delivery rate within each category (aggregated first)."""
    per = shipments.groupBy("category", "supplier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status") == "Delivered").alias("delivered"),
    ).withColumn("delivery_rate_pct", pct_half_even(F.col("delivered"), F.col("shipments")))
    w = Window.partitionBy("category").orderBy(F.desc("delivery_rate_pct"))
    return per.withColumn("rank_in_category", F.dense_rank().over(w).cast("int"))


def monthly_scorecard(shipments: DataFrame) -> DataFrame:
    """Delivery rate and grade per supplier and month of shipping."""
    per = shipments.where(F.col("ship_date").isNotNull()).groupBy(
        "supplier", F.trunc(F.col("ship_date").cast("date"), "month").alias("ship_month")
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status") == "Delivered").alias("delivered"),
        F.count_if(F.col("status") == "Delayed").alias("delayed"),
    )
    rate = ratio_pct_half_away(F.col("delivered"), F.col("shipments"))
    return per.withColumn("delivery_rate_pct", rate).withColumn(
        "supplier_grade", supplier_grade(F.col("delivery_rate_pct"))
    )


def daily_volume(shipments: DataFrame) -> DataFrame:
    """Shipments, units, freight and deliveries per calendar ship day."""
    return shipments.where(F.col("ship_date").isNotNull()).groupBy(
        F.col("ship_date").cast("date").alias("ship_day")
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.try_sum("quantity_units").alias("units"),
        _cents_total(),
        F.count_if(F.col("status") == "Delivered").alias("delivered"),
    )


def rolling_supplier_freight(shipments: DataFrame, days: int = 7) -> DataFrame:
    """Daily freight per supplier and trailing `days`-day totals (missing days count as zero).

    Rows are reduced to one per supplier and day before the window, so each window partition holds
    at most one row per calendar day of a supplier, however many shipments it has.
    """
    daily = shipments.where(F.col("ship_date").isNotNull()).groupBy(
        "supplier", F.col("ship_date").cast("date").alias("ship_day")
    ).agg(
        sum_cents(F.col("freight_cost_usd"), none=0).alias("_cents"),
        F.count(F.lit(1)).alias("_rows"),
    )
    w = (
        Window.partitionBy("supplier")
        .orderBy(F.unix_date(F.col("ship_day")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "supplier", "ship_day",
        cents_to_amount(F.col("_cents")).alias("day_freight"),
        cents_to_amount(F.sum("_cents").over(w)).alias("freight_7d"),
        F.sum("_rows").over(w).alias("shipments_7d"),
    )


def warehouse_flows(shipments: DataFrame) -> DataFrame:
    """Outbound and inbound shipments and units per site, in one aggregation.

    Each shipment is emitted once as its origin's outbound and once as its destination's inbound,
    so there is a single shuffle on the site instead of two aggregations and a join.
    """
    sides = shipments.select(
        F.inline(F.array(
            F.struct(F.col("origin_warehouse").alias("warehouse"), F.lit(1).alias("out"), F.col("quantity_units").alias("units")),
            F.struct(F.col("dest_warehouse").alias("warehouse"), F.lit(0).alias("out"), F.col("quantity_units").alias("units")),
        ))
    )
    return sides.groupBy("warehouse").agg(
        F.count_if(F.col("out") == 1).alias("outbound_shipments"),
        F.coalesce(F.sum(F.when(F.col("out") == 1, F.col("units"))), F.lit(0)).alias("outbound_units"),
        F.count_if(F.col("out") == 0).alias("inbound_shipments"),
        F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("units"))), F.lit(0)).alias("inbound_units"),
    ).withColumn("net_units", F.col("inbound_units") - F.col("outbound_units"))


def overdue(shipments: DataFrame) -> DataFrame:
    """Open shipments whose expected delivery had passed when the record was extracted."""
    extracted = parse_local_datetime(F.col("extracted_at"))
    return shipments.where(
        F.col("status").isin(*OPEN_STATUSES)
        & F.col("expected_delivery").isNotNull()
        & extracted.isNotNull()
        & (F.col("expected_delivery") < extracted)
    ).select(
        "shipment_id", "supplier",
        route_label(F.col("origin_warehouse"), F.col("dest_warehouse")).alias("route"),
        "status", "expected_delivery",
        floor_days_between(F.col("expected_delivery"), extracted).alias("days_overdue"),
    )


# Status columns of the pivot: output column and status value.
STATUS_COLUMNS = (
    ("in_transit", "In Transit"), ("delivered", "Delivered"), ("pending", "Pending"),
    ("delayed", "Delayed"), ("processing", "Processing"), ("unknown", UNKNOWN),
)


def status_pivot(shipments: DataFrame) -> DataFrame:
    """Shipments per supplier in each status, one column per status (explicit pivot values)."""
    values = [v for _, v in STATUS_COLUMNS]
    assert set(values[:-1]) == set(VALID_STATUSES)
    pivoted = shipments.groupBy("supplier").pivot("status", values).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(name) for name, v in STATUS_COLUMNS]
    total = sum((F.coalesce(F.col(f"`{v}`"), F.lit(0)) for v in values), F.lit(0)).cast("long")
    return pivoted.select("supplier", *cols, total.alias("total"))


def origin_rollup(shipments: DataFrame) -> DataFrame:
    """Detail rows per (supplier, origin), supplier subtotals and a grand total (ROLLUP)."""
    rolled = shipments.rollup("supplier", "origin_warehouse").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("shipments"),
        F.try_sum("quantity_units").alias("units"),
        _cents_total(),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("supplier_origin"))
        .when(F.col("_gid") == 1, F.lit("supplier"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "supplier", "origin_warehouse", "shipments", "units", "freight")


def freight_per_kg(shipments: DataFrame) -> DataFrame:
    """Freight per kilogram on each lane, from priced, weighed shipments with positive units.

    Kilograms and freight are summed exactly (weights and money carry 2 places).
    """
    kept = shipments.where(
        (F.col("freight_cost_usd") > 0) & (F.col("unit_weight_kg") > 0) & (F.col("quantity_units") > 0)
    )
    per = kept.groupBy("origin_warehouse", "dest_warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity_units") * to_cents(F.col("unit_weight_kg"))).alias("_kg100"),
        sum_cents(F.col("freight_cost_usd")).alias("_cents"),
    )
    return per.select(
        "origin_warehouse", "dest_warehouse", "rows",
        cents_to_amount(F.col("_kg100")).alias("kg"),
        cents_to_amount(F.col("_cents")).alias("freight"),
        round_half_even(F.col("_cents").cast("double") / F.col("_kg100").cast("double"), 4).alias("usd_per_kg"),
    )


def late_arrivals(shipments_with_stamp: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lag from ship date to the extraction run per run: rows, late rows, max and lower median lag.

    The lower median is `percentile_disc(0.5)`, which keeps a count per distinct lag value (days),
    not the rows themselves.
    """
    run_time = run_stamp_time(F.col("run_stamp"))
    lagged = shipments_with_stamp.where(F.col("ship_date").isNotNull()).select(
        "run_stamp",
        floor_days_between(F.col("ship_date"), run_time).alias("lag_days"),
        (F.col("ship_date") < run_time - F.make_interval(days=F.lit(late_after_days))).alias("late"),
    )
    return lagged.groupBy("run_stamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("long").alias("median_lag_days"),
    )


# --- jobs over a landed table folder -------------------------------------------------------------

def _silver(spark: SparkSession, sf_dir: str, keep_audit: bool = False) -> DataFrame:
    return clean_shipments(records.shipment_records(spark, sf_dir), now_iso(), keep_audit=keep_audit)


def top_routes_by_freight(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_routes(route_analysis_table(_silver(spark, sf_dir), now_iso()))


def most_delayed_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return most_delayed(_silver(spark, sf_dir))


def supplier_rank_in_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return supplier_rank(_silver(spark, sf_dir))


def supplier_monthly_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_scorecard(_silver(spark, sf_dir))


def daily_shipment_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_volume(_silver(spark, sf_dir))


def supplier_freight_rolling_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rolling_supplier_freight(_silver(spark, sf_dir))


def warehouse_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse_flows(_silver(spark, sf_dir))


def overdue_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return overdue(_silver(spark, sf_dir))


def supplier_status_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_pivot(_silver(spark, sf_dir))


def supplier_origin_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return origin_rollup(_silver(spark, sf_dir))


def freight_per_kg_by_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    return freight_per_kg(_silver(spark, sf_dir))


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_arrivals(_silver(spark, sf_dir, keep_audit=True))


def heavy_products(shipments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product codes holding at least `min_share` of coded shipment rows, in one bounded-memory pass."""
    from larder.operators.sketches import heavy_hitters

    return heavy_hitters(shipments.select("product_code"), "product_code", min_share)


def transit_percentiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of transit days per lane (rank error <= n / accuracy)."""
    timed = shipments.where(F.col("transit_days").isNotNull())
    per = timed.groupBy("origin_warehouse", "dest_warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("transit_days", [0.5, 0.9], accuracy).alias("_p"),
    )
    return per.select(
        "origin_warehouse", "dest_warehouse", "rows",
        F.col("_p")[0].cast("long").alias("p50_transit_days"),
        F.col("_p")[1].cast("long").alias("p90_transit_days"),
    )


def approx_heavy_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return heavy_products(_silver(spark, sf_dir))


def approx_transit_percentiles_by_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transit_percentiles(_silver(spark, sf_dir))


# --- reference SQL (DuckDB) used by the tests to cross-check the plans above -------------------
def _with_silver(body: str) -> str:
    from larder.plans.silver import SHIPMENTS_SILVER_SQL

    return f"WITH shipments_silver AS ({SHIPMENTS_SILVER_SQL})\n{body}"


DAILY_SHIPMENT_VOLUME_SQL = _with_silver("""
SELECT CAST(ship_date AS DATE) AS ship_day,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(quantity_units) AS BIGINT) AS units,
       coalesce(sum(CAST(round(freight_cost_usd * 100) AS BIGINT)), 0) / 100.0 AS freight,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered
FROM shipments_silver WHERE ship_date IS NOT NULL GROUP BY 1
""")

WAREHOUSE_FLOW_SQL = _with_silver("""
SELECT warehouse,
       CAST(coalesce(o.n, 0) AS BIGINT) AS outbound_shipments, CAST(coalesce(o.u, 0) AS BIGINT) AS outbound_units,
       CAST(coalesce(i.n, 0) AS BIGINT) AS inbound_shipments, CAST(coalesce(i.u, 0) AS BIGINT) AS inbound_units,
       CAST(coalesce(i.u, 0) - coalesce(o.u, 0) AS BIGINT) AS net_units
FROM (SELECT origin_warehouse AS warehouse, count(*) AS n, sum(quantity_units) AS u FROM shipments_silver GROUP BY 1) o
FULL OUTER JOIN (SELECT dest_warehouse AS warehouse, count(*) AS n, sum(quantity_units) AS u FROM shipments_silver GROUP BY 1) i
USING (warehouse)
""")

SUPPLIER_STATUS_PIVOT_SQL = _with_silver("""
SELECT supplier,
       CAST(count(*) FILTER (WHERE status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE status = 'Delayed') AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE status = 'Processing') AS BIGINT) AS processing,
       CAST(count(*) FILTER (WHERE status = 'Unknown') AS BIGINT) AS unknown,
       CAST(count(*) AS BIGINT) AS total
FROM shipments_silver GROUP BY supplier
""")
