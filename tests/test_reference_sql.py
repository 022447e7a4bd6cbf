"""Report queries against their DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from larder.plans import quality, shipments


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (shipments.daily_shipment_volume, shipments.DAILY_SHIPMENT_VOLUME_SQL),
    (shipments.warehouse_flow, shipments.WAREHOUSE_FLOW_SQL),
    (shipments.supplier_status_pivot, shipments.SUPPLIER_STATUS_PIVOT_SQL),
    (quality.latest_run_per_dataset, quality.LATEST_RUN_PER_DATASET_SQL),
])
def test_report_matches_reference(spark, base, job, sql):
    df = job(spark, base)
    expected = duck(sql, base)
    assert list(expected.columns) == df.columns
    assert_same(df, expected)
