"""Hand-built edge cases with values worked out by hand from the cleaning and KPI rules.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import gold, marts, silver
from larder.sources.records import INVENTORY_RECORDS, PRODUCT_RECORDS, SHIPMENT_RECORDS

STAMP = "2026-07-01T00:00:00"


def _ship(seq, sid, origin, dest, supplier, status, ship, expected, units, freight, category):
    return (sid, "P1", "Name", "Brand", units, origin, dest, supplier, status, ship, expected,
            "1.0", freight, category, "Box", "2026-01-05T00:00:00", "20260105_000000", seq)


@pytest.fixture(scope="module")
def shipments(spark):
    rows = [
        _ship(1, "SHP-1", "A", "B", "S1", "Delivered", "2026-01-01T23:00:00", "2026-01-03T22:00:00", "12.7", "100.125", " snacks "),
        _ship(2, "SHP-1", "A", "B", "S1", "delivered", "2026-01-01T23:00:00", "2026-01-01T22:00:00", "abc", "0", None),
        _ship(3, None, "B", "A", "S1", "Delivered", "2026-01-01T00:00:00", "2026-01-04T00:00:00", "5", "50", "snacks"),
        _ship(4, "SHP-4", "A", "A", "S1", "Pending", "2026-01-01T00:00:00", "2026-01-04T00:00:00", "1", "10", "snacks"),
        _ship(5, "SHP-5", None, None, "S1", "Pending", "2026-01-01T00:00:00", "2026-01-04T00:00:00", "1", "10", "snacks"),
        _ship(6, "SHP-6", None, "B", None, "Delayed", "bad", "2026-01-04T00:00:00", "7", "n/a", ""),
    ]
    raw = spark.createDataFrame(rows, SHIPMENT_RECORDS)
    return silver.clean_shipments(raw, STAMP).cache()


@pytest.fixture(scope="module")
def inventory(spark):
    def inv(seq, date, wh, code, stock, point, cost, category):
        return (date, wh, code, "N", "B", category, stock, point, cost, "S1", "x", "20260105_000000", seq)

    rows = [
        inv(1, "2026-01-01", "A", "X1", "50", "50", "2.51", "snacks"),
        inv(2, "2026-01-01T00:00:00.000000", "A", "X1", "900", "50", "2.51", "snacks"),
        inv(3, "2026-01-02", "A", "X1", "x", None, "1.015", "snacks"),
        inv(4, "2026-01-01", None, None, "10", "5", "n/a", "dairy"),
    ]
    raw = spark.createDataFrame(rows, INVENTORY_RECORDS)
    return silver.clean_inventory(raw, STAMP).cache()


def test_shipments_cleaning(shipments):
    rows = sorted(shipments.collect(), key=lambda r: (r["shipment_id"] or "", r["status"]))
    assert len(rows) == 4
    by = {(r["shipment_id"], r["status"]): r for r in rows}
    r1 = by[("SHP-1", "Delivered")]
    assert (r1["transit_days"], r1["quantity_units"], r1["freight_cost_usd"], r1["category"]) == (1, 12, 100.12, "snacks")
    r2 = by[("SHP-1", "Unknown")]
    assert (r2["transit_days"], r2["quantity_units"], r2["freight_cost_usd"], r2["category"]) == (-1, 0, 0.0, "Uncategorized")
    r3 = by[(None, "Delivered")]
    assert (r3["transit_days"], r3["quantity_units"], r3["freight_cost_usd"]) == (3, 5, 50.0)
    r6 = by[("SHP-6", "Delayed")]
    assert (r6["transit_days"], r6["quantity_units"], r6["freight_cost_usd"], r6["supplier"], r6["origin_warehouse"]) == (
        None, 7, None, "Unknown", "Unknown")


def test_staging_keeps_only_identified_priced(shipments):
    assert [r["shipment_id"] for r in marts.staged_shipments(shipments).collect()] == ["SHP-1"]


def test_inventory_cleaning(inventory):
    rows = sorted(inventory.collect(), key=lambda r: (r["warehouse"], str(r["snapshot_date"])))
    assert [(r["warehouse"], r["stock_units"], r["unit_cost_usd"], r["total_inventory_value"], r["needs_reorder"])
            for r in rows] == [
        ("A", 50, 2.51, 125.5, True),
        ("A", 0, 1.01, 0.0, True),
        ("Unknown", 10, None, None, False),
    ]
    assert marts.staged_inventory(inventory).count() == 2


def test_supplier_performance(shipments):
    rows = {r["supplier"]: r for r in gold.supplier_performance_table(shipments, STAMP).collect()}
    s1 = rows["S1"]
    assert (s1["total_shipments"], s1["delivered_count"], s1["delayed_count"], s1["avg_transit_days"],
            s1["avg_freight_cost_usd"], s1["total_freight_cost"], s1["total_units_shipped"],
            s1["delivery_rate_pct"]) == (2, 2, 0, 1.0, 50.04, 150.12, 17, 100.0)
    u = rows["Unknown"]
    assert (u["total_shipments"], u["delayed_count"], u["avg_transit_days"], u["avg_freight_cost_usd"],
            u["total_freight_cost"], u["delivery_rate_pct"]) == (1, 1, None, None, 0.0, 0.0)


def test_warehouse_health(inventory):
    rows = {r["warehouse"]: r for r in gold.warehouse_inventory_health_table(inventory, STAMP).collect()}
    a = rows["A"]
    assert (a["total_skus"], a["total_stock_units"], a["total_inventory_value"], a["skus_needing_reorder"],
            a["avg_stock_per_sku"], a["avg_unit_cost"], a["reorder_alert_pct"]) == (1, 50, 125.5, 2, 25.0, 1.76, 200.0)
    u = rows["Unknown"]
    assert (u["total_skus"], u["total_inventory_value"], u["avg_unit_cost"], u["reorder_alert_pct"]) == (0, 0.0, None, None)


def test_routes(shipments):
    rows = {(r["origin_warehouse"], r["dest_warehouse"]): r for r in gold.route_analysis_table(shipments, STAMP).collect()}
    assert (rows[("A", "B")]["avg_freight_cost"], rows[("A", "B")]["total_freight_cost"], rows[("A", "B")]["avg_transit_days"]) == (50.06, 100.12, 0.0)
    assert rows[("B", "A")]["shipment_count"] == 0
    assert rows[("Unknown", "B")]["route"] == "Unknown -> B"


def test_category_outer_join(shipments, inventory):
    rows = {r["category"]: r for r in gold.category_summary_table(shipments, inventory, STAMP).collect()}
    assert set(rows) == {"", "Uncategorized", "dairy", "snacks"}
    assert rows["dairy"]["total_shipments"] is None and rows["dairy"]["total_stock_value"] == 0.0
    assert rows[""]["total_skus"] is None and rows[""]["total_freight_cost"] == 0.0
    s = rows["snacks"]
    assert (s["total_shipments"], s["total_units_shipped"], s["total_freight_cost"], s["avg_transit_days"],
            s["total_stock_value"], s["total_skus"], s["skus_needing_reorder"]) == (1, 17, 150.12, 2.0, 125.5, 1, 2)


def test_scorecard(shipments):
    rows = marts.scorecard(shipments, dt.datetime(2026, 7, 1)).collect()
    assert [r["supplier"] for r in rows] == ["S1", "Unknown"]
    s1, u = rows
    assert (s1["supplier_grade"], s1["total_shipments"], s1["delivery_rate_pct"], s1["avg_transit_days"],
            s1["avg_freight_cost_usd"], s1["total_freight_spend"]) == ("B - Good", 3, 66.7, 1.0, 50.04, 150.12)
    assert (u["supplier_grade"], u["delay_rate_pct"], u["total_freight_spend"]) == ("D - Poor", 100.0, None)


@pytest.mark.parametrize("delivered,total,sql_rate,grade", [(1999, 2500, 80.0, "A - Excellent"), (1, 16, 6.3, "D - Poor"), (23, 80, 28.8, "D - Poor")])
def test_rate_rounding(spark, delivered, total, sql_rate, grade):
    from larder.functions.grading import supplier_grade
    from larder.functions.numbers import pct_half_even, ratio_pct_half_away

    row = spark.range(1).select(
        ratio_pct_half_away(F.lit(delivered).cast("long"), F.lit(total).cast("long")).alias("sql"),
        pct_half_even(F.lit(delivered), F.lit(total)).alias("pandas"),
    ).withColumn("grade", supplier_grade(F.col("sql"))).first()
    assert row["sql"] == sql_rate and row["grade"] == grade
    if (delivered, total) == (1, 16):
        assert row["pandas"] == 6.2


def test_number_parsing(spark):
    from larder.functions.numbers import parse_money, parse_whole

    values = ["NaN", "inf", "1d", "1,000", " 42 ", "1e2", "-3", "12.7", "", None, "0.125", "1.015", " 7　"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["w"], r["m"]) for r in df.select(parse_whole(F.col("v")).alias("w"), parse_money(F.col("v")).alias("m")).collect()]
    assert got == [(0, None), (0, None), (0, None), (0, None), (42, 42.0), (100, 100.0), (-3, -3.0),
                   (12, 12.7), (0, None), (0, None), (0, 0.12), (1, 1.01), (7, 7.0)]


def test_products_first_arrival_and_tags(spark):
    def prod(seq, code, name, brands, cats=None, countries=None, labels=None):
        return (code, name, brands, None, None, None, cats, countries, labels, "r", seq)

    rows = [
        prod(2, "007", "Tea", "B", '["a","b"]', "[]", "x"),
        prod(1, "007", "Tea", None, '["a","b"]', "[]", "x"),
        prod(3, "008", None, "B"),
        prod(4, "009", "", "B"),
        prod(5, "010", "\t ", "B", None, None, None),
        prod(6, "", "Name", "B"),
    ]
    out = silver.clean_products(spark.createDataFrame(rows, PRODUCT_RECORDS), STAMP).collect()
    by = {r["product_code"]: r for r in out}
    assert set(by) == {"007", "010"}
    assert by["007"]["brand"] == "Unknown"
    assert (by["007"]["categories_tags"], by["007"]["countries_tags"], by["007"]["labels_tags"]) == ("a, b", "", "x")
    assert by["010"]["product_name"] == "" and by["010"]["labels_tags"] == ""
