"""As-of joins against a search through the whole history, and the reports that use them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from larder.operators.asof import asof_join
from larder.plans import planning
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import records


@pytest.mark.parametrize("days", [1, 7, 400])
def test_last_value_at_that_time(spark, days):
    rng, start = random.Random(days), dt.datetime(1969, 12, 1)
    when = lambda: None if rng.random() < 0.05 else start + dt.timedelta(hours=rng.randrange(24 * 90))
    key = lambda: rng.choice(["a", "a", "a", "b", "c", None])
    history = [(key(), when(), rng.randrange(5)) for _ in range(120)]
    rows = [(i, key(), when()) for i in range(400)]
    joined = asof_join(
        spark.createDataFrame(rows, "id int, k string, t timestamp_ntz"), spark.createDataFrame(history, "k string, seen timestamp_ntz, v int"), ["k"], "t", "seen", days
    )
    past = lambda k, t: max(((s, v) for own, s, v in history if t and s and k and own == k and s <= t), default=(None, None))
    assert joined.columns == ["id", "k", "t", "seen", "v"]
    assert sorted(map(tuple, joined.collect())) == [(i, k, t, *past(k, t)) for i, k, t in rows]


def test_goods_values(spark, odd_dir):
    ships = clean_shipments(records.shipment_records(spark, odd_dir), "", keep_audit=True).where("ingest_seq % 5 = 0")
    lines = clean_inventory(records.inventory_records(spark, odd_dir), "").where("product_code IS NOT NULL AND snapshot_date IS NOT NULL AND unit_cost_usd IS NOT NULL")
    costs = {}
    for r in lines.select("product_code", "snapshot_date", "unit_cost_usd").collect():
        costs.setdefault(r.product_code, {}).setdefault(r.snapshot_date, []).append(round(r.unit_cost_usd * 100))

    def value(r):
        day = max((d for d in costs.get(r.product_code, {}) if r.ship_date and d <= r.ship_date), default=None)
        if day is None:
            return (None, None, None)
        total, n = sum(costs[r.product_code][day]), len(costs[r.product_code][day])
        whole, rest = divmod(total, n)
        cents = whole + (2 * rest > n or (2 * rest == n and whole % 2))
        return (day, cents / 100, r.quantity_units * (cents / 100))

    want = sorted((r.ingest_seq, *value(r)) for r in ships.collect())
    got = planning.goods_values(ships, lines).select("ingest_seq", "cost_date", "unit_cost_usd", "goods_value_usd").collect()
    assert sorted(map(tuple, got)) == want and any(w[1] for w in want) and any(w[1] is None for w in want)
    assert ships.where(F.col("product_code").isNull()).count() > 0
