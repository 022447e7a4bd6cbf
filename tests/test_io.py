"""Snapshots, Bronze round trips, publishing and the refresh jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from larder.plans import gold, marts, pipeline
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import catalog, records, snapshots


def _lake() -> str:
    return tempfile.mkdtemp(prefix="larder-lake-")


def test_latest_snapshot_skips_incomplete_and_missing_raises(spark):
    lake = _lake()
    layer = f"{lake}/silver"
    with pytest.raises(FileNotFoundError):
        snapshots.latest_complete_run(spark, layer)
    df = spark.range(3)
    snapshots.write_table(df, layer, "20260101_000000_a", "t")
    snapshots.mark_complete(spark, layer, "20260101_000000_a", {"t": 3})
    snapshots.write_table(spark.range(5), layer, "20260301_000000_c", "t")  # never marked complete
    snapshots.write_table(spark.range(4), layer, "20260201_000000_b", "t")
    snapshots.mark_complete(spark, layer, "20260201_000000_b", {"t": 4})
    assert snapshots.latest_complete_run(spark, layer) == "20260201_000000_b"
    assert snapshots.read_latest(spark, layer, "t").count() == 4


def test_snapshot_never_overwritten(spark):
    layer = f"{_lake()}/gold"
    snapshots.write_table(spark.range(2), layer, "r1", "t")
    with pytest.raises(Exception):
        snapshots.write_table(spark.range(2), layer, "r1", "t")


def test_gold_needs_a_whole_silver_run(spark, sf0001):
    lake = _lake()
    with pytest.raises(FileNotFoundError):
        pipeline.gold_refresh(spark, sf0001, lake=lake)
    run_id, _, _ = pipeline.silver_job(spark, sf0001, lake)
    pipeline.silver_job(spark, sf0001, lake, tables=["products"])
    pipeline.gold_refresh(spark, sf0001, lake=lake)
    assert snapshots.latest_complete_run(spark, f"{lake}/silver", pipeline.SILVER_TABLES) == run_id
    assert pipeline.warehouse_publish(spark, sf0001, lake=lake).count() == 7


def test_refresh_and_publish_twice(spark, sf0001):
    lake = _lake()
    first = {(r["schema_name"], r["object_name"]): r["rows"] for r in pipeline.full_refresh(spark, sf0001, lake=lake).collect()}
    assert len(first) == 10
    second = {(r["schema_name"], r["object_name"]): r["rows"] for r in pipeline.full_refresh(spark, sf0001, lake=lake).collect()}
    assert first == second
    assert spark.table("SILVER.SHIPMENTS").count() == first[("SILVER", "SHIPMENTS")]
    assert spark.table("GOLD.MART_SUPPLIER_SCORECARD").count() == first[("GOLD", "MART_SUPPLIER_SCORECARD")]
    assert "SUPPLIER" in spark.table("GOLD.SUPPLIER_PERFORMANCE").columns
    refresh = {r["dataset"]: r for r in pipeline.silver_refresh(spark, sf0001, lake=lake).collect()}
    assert refresh["shipments"]["rows_out"] == first[("SILVER", "SHIPMENTS")]
    assert refresh["products"]["rows_in"] - refresh["products"]["rows_removed"] == refresh["products"]["rows_out"]


def test_models_are_published_by_their_own_jobs(spark, sf0001):
    ships = clean_shipments(records.shipment_records(spark, sf0001), "t")
    stock = clean_inventory(records.inventory_records(spark, sf0001), "t")
    for job, name, want in (
        (marts.stg_shipments, "SILVER.STG_SHIPMENTS", marts.staged_shipments(ships)),
        (marts.stg_inventory, "SILVER.STG_INVENTORY", marts.staged_inventory(stock)),
        (marts.mart_supplier_scorecard, "GOLD.MART_SUPPLIER_SCORECARD", marts.scorecard(ships)),
    ):
        got = job(spark, sf0001)
        assert got.dtypes == want.dtypes
        kept = [c for c in want.columns if c not in ("silver_loaded_at", "mart_refreshed_at")]
        for rows in (got, spark.table(name)):
            assert rows.select(*kept).exceptAll(want.select(*kept)).count() == want.select(*kept).exceptAll(rows.select(*kept)).count() == 0
    rates = [r["delivery_rate_pct"] for r in got.collect()]
    assert rates == sorted(rates, reverse=True)


def test_gold_tables_of_one_pass_equal_single_ones(spark, sf0001):
    ships = clean_shipments(records.shipment_records(spark, sf0001), "t")
    stock = clean_inventory(records.inventory_records(spark, sf0001), "t")
    for name, got in gold.build_gold(ships, stock, "t").items():
        want = gold.gold_table(name, ships, stock, "t")
        assert got.dtypes == want.dtypes and want.count() > 0
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_text_compatible_form_gives_same_staging_rows(spark, sf001):
    inv = clean_inventory(records.inventory_records(spark, sf001), "t")
    native = marts.staged_inventory(inv)
    text = catalog.upper_case_columns(catalog.text_compatible(inv))
    assert dict(text.dtypes)["SNAPSHOT_DATE"] == "string" and dict(text.dtypes)["NEEDS_REORDER"] == "string"
    assert text.where(F.col("NEEDS_REORDER").isNotNull() & ~F.col("NEEDS_REORDER").isin("True", "False")).count() == 0
    from_text = marts.staged_inventory(text).toDF(*native.columns)
    assert native.exceptAll(from_text).count() == 0 and from_text.exceptAll(native).count() == 0


def test_row_accounting_matches_silver(spark, sf001):
    from larder.plans.silver import clean_products, row_accounting

    acc = {(r["dataset"], r["rule"]): r for r in row_accounting(
        records.product_records(spark, sf001), records.shipment_records(spark, sf001), records.inventory_records(spark, sf001)
    ).collect()}
    dup = acc[("products", "duplicate_code")]
    assert dup["rows_before"] - dup["rows_removed"] == clean_products(records.product_records(spark, sf001), "t").count()
    ship = acc[("shipments", "self_shipment")]
    assert ship["rows_before"] - ship["rows_removed"] == clean_shipments(records.shipment_records(spark, sf001), "t").count()
    inv = acc[("inventory", "duplicate_key")]
    assert inv["rows_before"] - inv["rows_removed"] == clean_inventory(records.inventory_records(spark, sf001), "t").count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = records.shipment_records(spark, sf001)
    a = marts.scorecard(clean_shipments(raw, "t"), None).drop("mart_refreshed_at")
    b = marts.scorecard(clean_shipments(raw.repartition(37, "supplier"), "t"), None).drop("mart_refreshed_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert os.environ.get("TEST_DATA_DIR")
