"""Shifts, overlaps, forecasts, recalls and the records behind Gold, against plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from larder.plans import gold, provenance, recall, trends
from larder.plans.pipeline import KPI_COLUMNS
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import records
from larder.sources.lake import now_iso


@pytest.fixture(scope="module")
def ships(spark, odd_dir):
    return clean_shipments(records.shipment_records(spark, odd_dir), "t", keep_audit=True).collect()


def test_supplier_shifts(spark, odd_dir, ships):
    values = defaultdict(lambda: defaultdict(list))
    for r in ships:
        if r.ship_date:
            values[r.supplier, "delayed"][r.ship_date.date()].append(float(r.status == "Delayed"))
            if r.freight_cost_usd is not None:
                values[r.supplier, "freight_cost_usd"][r.ship_date.date()].append(r.freight_cost_usd)
    want = {}
    squares = lambda v: sum((x - fmean(v)) ** 2 for x in v)
    for key, days in values.items():
        every = [v for d in sorted(days) for v in days[d]]
        splits, n = [], 0
        for day in sorted(days):
            if min(n, len(every) - n) >= 20 and min(every) < max(every):
                splits.append((1 - (squares(every[:n]) + squares(every[n:])) / squares(every), day, n, len(every) - n, fmean(every[:n]), fmean(every[n:])))
            n += len(days[day])
        if splits:
            want[key] = next(s for s in splits if s[0] >= max(splits)[0] - 1e-9)
    got = {(r.supplier, r.measure): r for r in trends.supplier_shifts(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for key, r in got.items():
        assert (r.shift_date, r.rows_before, r.rows_after) == want[key][1:4]
        assert (r.explained, r.mean_before, r.mean_after) == pytest.approx((want[key][0], *want[key][4:]), abs=1e-6)


def test_forecast(spark, sf001):
    rows = clean_shipments(records.shipment_records(spark, sf001), "t", keep_audit=True)
    newest = rows.agg(F.max("run_stamp")).first()[0]
    true = defaultdict(int)
    for r in rows.where(F.col("run_stamp") == newest).collect():
        true[r.origin_warehouse, r.category] += r.quantity_units if 0 <= r.quantity_units <= 10_000 else 0
    got = trends.forecast(rows).collect()
    miss = lambda column: sum(abs(r[column] - true[r.origin_warehouse, r.category]) for r in got)
    assert miss("forecast_units") <= 0.9 * miss("previous_units") and min(r.forecast_units for r in got) >= 0
    # what the newest run holds changes nothing
    other = rows.withColumn("quantity_units", F.when(F.col("run_stamp") == newest, 7).otherwise(F.col("quantity_units")))
    assert {tuple(r) for r in trends.forecast(other).collect()} == {tuple(r) for r in got}


def test_forecast_from_one_run_or_none(spark):
    rows = spark.createDataFrame([("A", "x", "r1", 5), ("A", "x", "r1", -3), ("A", "x", "r2", 8), ("B", "x", "r2", 8)], "origin_warehouse string, category string, run_stamp string, quantity_units long")
    assert [tuple(r) for r in trends.forecast(rows).collect()] == [("A", "x", 5, 5.0)]
    assert trends.forecast(rows.where("run_stamp = 'r1'")).count() == trends.forecast(rows.limit(0)).count() == 0


def test_recall(spark, odd_dir, ships):
    """From each site, shipments are followed in order until no arrival becomes earlier."""
    legs = defaultdict(list)
    for r in ships:
        if r.product_code is not None and r.ship_date and "Unknown" not in (r.origin_warehouse, r.dest_warehouse):
            legs[r.product_code].append((r.ship_date, r.origin_warehouse, r.dest_warehouse, max(r.ship_date, r.expected_delivery or r.ship_date)))
    want = {}
    for product, sent in legs.items():
        sent.sort()
        for source in {s[1] for s in sent}:
            at, changed = {source: dt.datetime.min}, True
            while changed:
                changed = False
                for left, a, b, arrived in sent:
                    if a in at and at[a] <= left and arrived < at.get(b, dt.datetime.max):
                        at[b], changed = arrived, True
            straight = {s[2] for s in sent if s[1] == source}
            want |= {(product, source, site): (time, site in straight) for site, time in at.items() if site != source}
    got = {tuple(r[:3]): tuple(r[3:]) for r in recall.recall_trace(spark, odd_dir).collect()}
    assert got == want and any(not direct for _, direct in want.values())
    busy = recall.trace(clean_shipments(records.shipment_records(spark, odd_dir), now_iso()), busy=3)
    assert {tuple(r[:3]): tuple(r[3:]) for r in busy.collect()} == want


def test_recall_of_goods_that_go_on_at_once(spark):
    """However long a chain is, its shipments are moved between tasks once."""
    day = dt.datetime(2025, 3, 1)
    sites = [f"S{i:02d}" for i in range(12)]
    # made-up shipments: all arrive in the moment they leave, and the last of the chain comes first
    chain = [("p", a, b, day, None) for a, b in zip(sites, sites[1:])][::-1]
    shipments = spark.createDataFrame(chain, "product_code string, origin_warehouse string, dest_warehouse string, ship_date timestamp_ntz, expected_delivery timestamp_ntz")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("recall"))
    want = {("p", a, b, day, j == i + 1) for i, a in enumerate(sites) for j, b in enumerate(sites) if j > i}
    spark.sparkContext.setJobGroup("recall", "one chain")
    try:
        assert {tuple(r) for r in recall.trace(shipments).collect()} == want
        assert jobs() < len(sites)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in recall.trace(shipments, busy=1).collect()} == want


def test_gold_rows_from_the_records_behind_them(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="larder-gold-")
    run = provenance.gold_with_sources(spark, odd_dir, folder)
    shipments = clean_shipments(records.shipment_records(spark, odd_dir), "t", keep_audit=True)
    inventory = clean_inventory(records.inventory_records(spark, odd_dir), "t", [*KPI_COLUMNS, "ingest_seq"])
    keys = {**provenance.SHIPMENT_GROUPS, **provenance.INVENTORY_GROUPS}
    for table, key in keys.items():
        stored = spark.read.parquet(f"{folder}/{run}/{table}").drop("gold_loaded_at").orderBy(*key)
        for row in (stored.first(), stored.tail(1)[0]):
            behind = provenance.records_behind(spark, folder, table, *[row[k] for k in key])
            of = lambda rows, source: rows.join(behind.where(F.col("source_table") == source), "ingest_seq", "left_semi")
            rebuilt = gold.gold_table(table, of(shipments, "shipment_records"), of(inventory, "inventory_records"), "t").drop("gold_loaded_at")
            assert rebuilt.collect() == [row]
    links = spark.read.parquet(f"{folder}/{run}/source_rows")
    assert links.count() == 3 * shipments.count() + 2 * inventory.count()
