"""Delay risks: fit on held-out outcomes, and rows without a past."""

from __future__ import annotations

import math

from larder.plans import delay_risk
from larder.sources import records

FIELDS = "ingest_seq long, run_stamp string, supplier string, origin_warehouse string, dest_warehouse string, category string, status string"


def _loss(pairs):
    return -sum(math.log(min(max(p if late else 1 - p, 1e-6), 1)) for p, late in pairs) / len(pairs)


def test_risks_beat_the_overall_share(spark, sf001):
    found = {r.ingest_seq: r for r in delay_risk.delay_risk_scores(spark, sf001).collect()}
    ended = [(r.delay_probability, r.status == "Delayed") for r in found.values() if r.status in ("Delayed", "Delivered")]
    assert all(0 < r.delay_probability < 1 for r in found.values()) and len(ended) > 300
    past = records.shipment_records(spark, sf001).where("status IN ('Delayed', 'Delivered')")
    newest = past.selectExpr("max(run_stamp)").first()[0]
    share = past.where(past["run_stamp"] < newest).selectExpr("avg(int(status = 'Delayed'))").first()[0]
    assert _loss(ended) < _loss([(share, late) for _, late in ended])


def test_only_earlier_outcomes_count(spark):
    past = [(i, "r1", "slow" if i % 2 else "fast", "A", "B", "tea", "Delayed" if i % 2 and i % 10 else "Delivered") for i in range(400)]
    new = [(1000, "r2", "slow", "A", "B", "tea", "Pending"), (1001, "r2", "fast", "A", "B", "tea", "Delayed"), (1002, "r2", "new", "X", "Y", "new", "Delivered"), (1003, "r2", "slow", "A", "B", "tea", "Unknown")]
    got = {r.ingest_seq: r.delay_probability for r in delay_risk.delay_risks(spark.createDataFrame(past + new, FIELDS)).collect()}
    assert set(got) == {1000, 1001, 1002} and got[1000] > 0.9 and got[1001] < 0.1 and 0.4 < got[1002] < 0.6
    other = [(*r[:6], "Delivered") for r in new[:3]]
    assert got == {r.ingest_seq: r.delay_probability for r in delay_risk.delay_risks(spark.createDataFrame(past + other, FIELDS)).collect()}
    alone = delay_risk.delay_risks(spark.createDataFrame(new, FIELDS)).collect()
    assert len(alone) == 3 and all(r.delay_probability is None for r in alone)
    assert delay_risk.delay_risks(spark.createDataFrame([], FIELDS)).count() == 0
