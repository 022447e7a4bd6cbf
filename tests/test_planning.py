"""Planning reports against hand-made rows and plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pytest

from larder.plans import planning
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import records


@pytest.fixture(scope="module")
def ships(spark, odd_dir):
    return clean_shipments(records.shipment_records(spark, odd_dir), "t", keep_audit=True).collect()


@pytest.fixture(scope="module")
def stock(spark, odd_dir):
    return clean_inventory(records.inventory_records(spark, odd_dir), "t").collect()


def test_lead_times(spark, odd_dir, ships):
    days = defaultdict(list)
    for r in ships:
        if r.ship_date and r.transit_days is not None:
            days[r.supplier, r.ship_date.date().replace(day=1)].append(r.transit_days)
    want = {k: (len(v), round(Fraction(10 * sum(v), len(v))) / 10, sorted(v)[math.ceil(9 * len(v) / 10) - 1]) for k, v in days.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in planning.supplier_lead_time_trend(spark, odd_dir).collect()} == want


def test_stock_turnover(spark, odd_dir, ships, stock):
    dates, units, sent = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in stock:
        if r.snapshot_date:
            dates[r.warehouse].add(r.snapshot_date.date())
            units[r.warehouse] += r.stock_units
    for r in ships:
        sent[r.origin_warehouse] += r.quantity_units
    held = {w: units[w] / len(d) for w, d in dates.items()}
    want = {w: (len(d), held[w], sent[w], sent[w] / held[w] if held[w] > 0 else None) for w, d in dates.items()}
    assert {r[0]: tuple(r[1:]) for r in planning.warehouse_stock_turnover(spark, odd_dir).collect()} == want


def test_shipments_beyond_the_last_count(spark, odd_dir, ships, stock):
    counts = defaultdict(list)
    for r in stock:
        if r.snapshot_date and r.product_code is not None and r.warehouse != "Unknown":
            counts[r.warehouse, r.product_code].append((r.snapshot_date, r.stock_units))
    want = {}
    for r in ships:
        past = [c for c in counts.get((r.origin_warehouse, r.product_code), ()) if r.ship_date and c[0] <= r.ship_date]
        if past and r.quantity_units > max(past)[1]:
            want[r.ingest_seq] = (*max(past), r.quantity_units - max(past)[1])
    got = planning.shipments_exceeding_stock(spark, odd_dir).collect()
    assert {r.ingest_seq: (r.snapshot_date, r.stock_units, r.missing_units) for r in got} == want and len(got) >= len(want) > 0


def test_stock_classes(spark):
    def classes(*values):
        rows = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate(values)], "product_code string, total_inventory_value double")
        return [tuple(r) for r in planning.stock_classes(rows).orderBy("value_rank").collect()]

    assert classes(6.0, 70.0, 4.0, 20.0) == [("p1", 70.0, 1, 0.0, "A"), ("p3", 20.0, 2, 0.7, "A"), ("p0", 6.0, 3, 0.9, "B"), ("p2", 4.0, 4, 0.96, "C")]
    assert classes(None, -2.0) == [("p0", 0.0, 1, None, "C"), ("p1", -2.0, 2, None, "C")]
    many = classes(*(float(i % 97) for i in range(1000)))
    assert [r[2] for r in many] == list(range(1, 1001)) and [(-r[1], r[0]) for r in many] == sorted((-r[1], r[0]) for r in many)
    assert many[500][3] == sum(r[1] for r in many[:500]) / sum(r[1] for r in many)


def test_transfers(spark):
    rows = [("A", "x", 0, 50), ("B", "x", 70, 10), ("C", "x", 110, 10), ("D", "x", 0, 30), ("Unknown", "x", 0, 99), ("A", "y", 0, 5), ("B", "z", 9, 5)]
    positions = spark.createDataFrame(rows, "warehouse string, product_code string, stock_units long, reorder_point long")
    assert sorted(map(tuple, planning.transfers(positions).collect())) == [("x", "B", "A", 50), ("x", "B", "D", 10), ("x", "C", "D", 20)]


def test_a_count_at_the_moment_of_shipping_holds(spark):
    day = dt.datetime(2026, 1, 1)
    stock = spark.createDataFrame([("A", "x", day, 5), ("A", "x", day + dt.timedelta(1), 50)], "warehouse string, product_code string, snapshot_date timestamp_ntz, stock_units long")
    sent = [(1, day - dt.timedelta(1)), (2, day), (3, day + dt.timedelta(hours=23)), (4, day + dt.timedelta(1))]
    ships = spark.createDataFrame([(i, "A", "x", t, 9) for i, t in sent], "ingest_seq long, origin_warehouse string, product_code string, ship_date timestamp_ntz, quantity_units long")
    assert sorted(r.ingest_seq for r in planning.beyond_stock(ships, stock).collect()) == [2, 3]
