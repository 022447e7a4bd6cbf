"""Silver, Gold and scorecard plans against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from larder.plans import gold, marts, silver
from larder.sources import records

STAMP = "2026-07-01T00:00:00"


def _silver(spark, base):
    ships = silver.clean_shipments(records.shipment_records(spark, base), STAMP)
    inv = silver.clean_inventory(records.inventory_records(spark, base), STAMP)
    return ships, inv


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_products_silver(spark, base):
    df = silver.clean_products(records.product_records(spark, base), STAMP)
    assert_same(df, duck(silver.PRODUCTS_SILVER_SQL, base))


def test_shipments_silver(spark, base):
    ships, _ = _silver(spark, base)
    assert_same(ships, duck(silver.SHIPMENTS_SILVER_SQL, base))


def test_inventory_silver(spark, base):
    _, inv = _silver(spark, base)
    assert_same(inv, duck(silver.INVENTORY_SILVER_SQL, base))


def test_supplier_performance(spark, base):
    ships, _ = _silver(spark, base)
    assert_same(gold.supplier_performance_table(ships, STAMP), duck(gold.SUPPLIER_PERFORMANCE_SQL, base))


def test_warehouse_inventory_health(spark, base):
    _, inv = _silver(spark, base)
    assert_same(gold.warehouse_inventory_health_table(inv, STAMP), duck(gold.WAREHOUSE_INVENTORY_HEALTH_SQL, base))


def test_route_analysis(spark, base):
    ships, _ = _silver(spark, base)
    assert_same(gold.route_analysis_table(ships, STAMP), duck(gold.ROUTE_ANALYSIS_SQL, base))


def test_category_summary(spark, base):
    ships, inv = _silver(spark, base)
    assert_same(gold.category_summary_table(ships, inv, STAMP), duck(gold.CATEGORY_SUMMARY_SQL, base))


def test_staging_views(spark, base):
    ships, inv = _silver(spark, base)
    assert_same(marts.staged_shipments(ships), duck(marts.STG_SHIPMENTS_REFERENCE_SQL, base))
    assert_same(marts.staged_inventory(inv), duck(marts.STG_INVENTORY_REFERENCE_SQL, base))


def test_scorecard(spark, base):
    ships, _ = _silver(spark, base)
    assert_same(marts.scorecard(ships), duck(marts.SCORECARD_SQL, base))


def test_scorecard_order(spark, sf001):
    ships, _ = _silver(spark, sf001)
    rates = [r["delivery_rate_pct"] for r in marts.scorecard(ships).collect()]
    assert rates == sorted(rates, reverse=True)
