"""Planning reports: lead times, stock turnover, stock classes, transfers and shipments beyond stock.

Stock lines and shipments meet only after one side is reduced to a row per site, or per site, product and
snapshot date, so a hot product costs many small matches, not one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import cents_to_amount, div_half_even, mean_cents_half_even, sum_cents, to_cents
from larder.operators.asof import asof_join
from larder.plans.inventory import inventory_latest_position
from larder.plans.silver import UNKNOWN, clean_inventory, clean_shipments
from larder.sources import records
from larder.sources.lake import now_iso, settled


def lead_times(shipments: DataFrame) -> DataFrame:
    """Shipments, mean and 90th-percentile transit days per supplier and month of shipping.

    The percentile is exact: Spark keeps a count for each distinct number of days, not the rows.
    """
    timed = shipments.where(F.col("ship_date").isNotNull() & F.col("transit_days").isNotNull())
    per = timed.groupBy("supplier", F.trunc(F.col("ship_date").cast("date"), "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("transit_days").alias("_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY transit_days)").cast("long").alias("p90_transit_days"),
    )
    mean = div_half_even(F.col("_days") * 10, F.col("shipments")).cast("double") / 10
    return per.select("supplier", "ship_month", "shipments", mean.alias("avg_transit_days"), "p90_transit_days")


def turnover(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """Outbound units over average stock per warehouse; each snapshot date's total stock weighs the same."""
    daily = inventory.where(F.col("snapshot_date").isNotNull()).groupBy(
        "warehouse", F.col("snapshot_date").cast("date").alias("day")
    ).agg(F.sum("stock_units").alias("units"))
    held = daily.groupBy("warehouse").agg(F.count("day").alias("snapshots"), (F.sum("units") / F.count("day")).alias("avg_stock_units"))
    sent = shipments.groupBy(F.col("origin_warehouse").alias("warehouse")).agg(F.sum("quantity_units").alias("outbound_units"))
    return held.join(sent, "warehouse", "left").select(
        "warehouse", "snapshots", "avg_stock_units",
        F.coalesce("outbound_units", F.lit(0)).alias("outbound_units"),
        F.when(F.col("avg_stock_units") > 0, F.coalesce("outbound_units", F.lit(0)) / F.col("avg_stock_units")).alias("turnover"),
    )


def beyond_stock(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Shipments of more units than their origin had at its last snapshot before they left.

    `shipments` has the landed row's `ingest_seq`.
    """
    counts = inventory.where(F.col("product_code").isNotNull() & (F.col("warehouse") != UNKNOWN)).select(
        F.col("warehouse").alias("origin_warehouse"), "product_code", "snapshot_date", "stock_units"
    )
    sent = shipments.where("ship_date IS NOT NULL AND product_code IS NOT NULL").select("ingest_seq", "origin_warehouse", "product_code", "ship_date", "quantity_units")
    counted = asof_join(sent, counts, ["origin_warehouse", "product_code"], "ship_date", "snapshot_date")
    return counted.where("quantity_units > stock_units").withColumn("missing_units", F.col("quantity_units") - F.col("stock_units"))


def goods_values(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every shipment with its goods' value at the product's last known unit cost.

    The cost of a day is the mean over all stock lines of the product on its last snapshot date up to the shipment,
    in exact cents. `shipments` has the landed row's `ingest_seq`. Shipments without an earlier cost, product or date
    have no value.
    """
    priced = inventory.where("product_code IS NOT NULL AND snapshot_date IS NOT NULL AND unit_cost_usd IS NOT NULL")
    costs = priced.groupBy("product_code", F.col("snapshot_date").alias("cost_date")).agg(
        mean_cents_half_even(sum_cents(F.col("unit_cost_usd")), F.count("unit_cost_usd")).alias("unit_cost_usd")
    )
    sent = shipments.select("ingest_seq", "product_code", "ship_date", "quantity_units", "freight_cost_usd")
    return asof_join(sent, costs, ["product_code"], "ship_date", "cost_date").withColumn("goods_value_usd", F.col("quantity_units") * F.col("unit_cost_usd"))


def stock_classes(positions: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Products ranked by stock value; class A up to share `a` of all value, B up to `b`, then C.

    The running total is taken in two steps: within ranges of the order, each in a task of its own, and over
    the ranges' totals.
    """
    order = [F.desc("_cents"), F.asc("product_code")]
    value = positions.groupBy("product_code").agg(F.coalesce(F.sum(to_cents(F.col("total_inventory_value"))), F.lit(0)).alias("_cents"))
    ranged = settled(value.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_worth": F.greatest("_cents", F.lit(0))}))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("_n"), F.sum("_worth").alias("_sum")).select(
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_ahead"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_worth_ahead"),
        F.sum("_sum").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    ahead = F.col("_worth_ahead") + F.coalesce(F.sum("_worth").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.when(F.col("_total") > 0, ahead.cast("double") / F.col("_total").cast("double"))
    return ranged.join(ranges, "_range").select(
        "product_code", cents_to_amount(F.col("_cents")).alias("stock_value"),
        (F.col("_rows_ahead") + F.row_number().over(within)).alias("value_rank"), share.alias("share_before"),
    ).withColumn("abc_class", F.when(F.col("share_before") < a, "A").when(F.col("share_before") < b, "B").otherwise("C"))


def transfers(positions: DataFrame) -> DataFrame:
    """Units to move between warehouses so that spare stock covers shortages of the same product.

    Needs of a product, laid end to end in the order of their sites, are served by its spare units laid out
    in the same way: two sites trade as many units as their stretches share.
    """
    known = positions.where(F.col("warehouse") != UNKNOWN).withColumn("_spare", F.col("stock_units") - F.col("reorder_point"))

    def stretches(rows: DataFrame, units: str, site: str, start: str, end: str) -> DataFrame:
        upto = Window.partitionBy("product_code").orderBy("warehouse").rowsBetween(Window.unboundedPreceding, 0)
        laid = rows.select("product_code", F.col("warehouse").alias(site), F.expr(units).alias("_units"), F.sum(F.expr(units)).over(upto).alias(end))
        return laid.select("product_code", site, (F.col(end) - F.col("_units")).alias(start), end)

    needs = stretches(known.where("_spare < 0"), "-_spare", "to_warehouse", "_a", "_b")
    spares = stretches(known.where("_spare > 0"), "_spare", "from_warehouse", "_c", "_d")
    moved = needs.join(spares, "product_code").withColumn("units", F.least("_b", "_d") - F.greatest("_a", "_c"))
    return moved.where("units > 0").select("product_code", "from_warehouse", "to_warehouse", "units")


# --- jobs over a landed table folder -------------------------------------------------------------

def _shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_shipments(records.shipment_records(spark, sf_dir), now_iso(), keep_audit=True)


def _inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_inventory(records.inventory_records(spark, sf_dir), now_iso())


def supplier_lead_time_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lead_times(_shipments(spark, sf_dir))


def warehouse_stock_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    return turnover(_inventory(spark, sf_dir), _shipments(spark, sf_dir))


def shipments_exceeding_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    return beyond_stock(_shipments(spark, sf_dir), _inventory(spark, sf_dir))


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stock_classes(inventory_latest_position(spark, sf_dir))


def stock_transfer_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transfers(inventory_latest_position(spark, sf_dir))


def shipment_goods_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return goods_values(_shipments(spark, sf_dir), _inventory(spark, sf_dir))
