"""Overdue alerts: made-up tracking events in several landings, with a stop after each and a lost progress folder."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from larder.streaming import alerts

DAY = dt.datetime(2026, 3, 1)


def _events(n: int) -> list[tuple]:
    """Shipments that arrive early, in time, late or never; some are delivered before they are shipped."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        sent = DAY + dt.timedelta(hours=rng.randrange(400))
        due = sent + dt.timedelta(hours=rng.randrange(60))
        rows.append((i, f"s{i % 7}", None if i % 11 == 0 else "sup", "A", "B", "shipped", sent, due))
        if i % 3:
            rows.append((i, None, None, None, None, "delivered", due + dt.timedelta(hours=rng.randrange(-90, 40)), None))
    return sorted(rows, key=lambda r: r[6])


def _run(spark, rows, lake, cuts, progress="progress"):
    start = 0
    for cut in [*cuts, len(rows)]:
        while 0 < cut < len(rows) and rows[cut][6] == rows[cut - 1][6]:
            cut += 1
        spark.createDataFrame(rows[start:cut], alerts.EVENTS).write.mode("append").parquet(f"{lake}/events")
        alerts.raise_overdue_alerts(spark, f"{lake}/events", f"{lake}/alerts", f"{lake}/{progress}")
        start = cut
    return [tuple(r) for r in alerts.overdue_alerts(spark, f"{lake}/alerts").collect()]


def test_one_alert_for_each_overdue_shipment(spark):
    rows = _events(300)
    end = rows[-1][6]
    delivered = {r[0]: r[6] for r in rows if r[5] == "delivered"}
    want = sorted(r[:5] + (r[7],) for r in rows if r[5] == "shipped" and r[7] < end and not delivered.get(r[0], dt.datetime.max) <= r[7])
    lake = tempfile.mkdtemp(prefix="larder-alerts-")
    got = _run(spark, rows, lake, [100, 250, 400])
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0]) and 50 < len(want) < 300
    # the stream starts again with a new progress folder, and takes everything at once
    alerts.raise_overdue_alerts(spark, f"{lake}/events", f"{lake}/alerts", f"{lake}/new-progress")
    assert {tuple(r) for r in alerts.overdue_alerts(spark, f"{lake}/alerts").collect()} == set(want)


def test_another_shipment_moves_time(spark):
    """The alert needs no event of its own shipment; a delivery at the due time is in time, a later one changes nothing."""
    hour = dt.timedelta(hours=1)
    sent = lambda i, at, due: (i, f"s{i}", "sup", "A", "B", "shipped", at, due)
    came = lambda i, at: (i, None, None, None, None, "delivered", at, None)
    rows = [sent(1, DAY, DAY + hour), sent(2, DAY, DAY + hour), came(2, DAY + hour), sent(3, DAY + 2 * hour, DAY + 9 * hour), came(1, DAY + 3 * hour), came(9, DAY + 4 * hour)]
    lake = tempfile.mkdtemp(prefix="larder-alerts-")
    assert [(r[0], r[5]) for r in _run(spark, rows, lake, [2, 3, 4, 5])] == [(1, DAY + hour)]
