"""Telemetry queries checked against SQL over the same files."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.plans import telemetry as tm
from fleetlake.schemas import SPANS
from tests.oracle import assert_same, duck

CASES = [
    (tm.trace_summary_job, tm.TRACE_SUMMARY_SQL),
    (tm.service_dependencies_job, tm.SERVICE_DEPENDENCIES_SQL),
    (tm.counter_totals_job, tm.COUNTER_TOTALS_SQL),
    (tm.latest_per_series_job, tm.LATEST_PER_SERIES_SQL),
    (tm.series_select_job, tm.SERIES_SELECT_SQL),
    (tm.requests_per_service_job, tm.REQUESTS_PER_SERVICE_SQL),
    (tm.fields_pivot_job, tm.FIELDS_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_lost_root_and_error_below_root(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "t1", None, "gateway", "op", t0, 100, False, 200),
        ("b", "t1", "a", "processor-1", "op", t0 + dt.timedelta(microseconds=10), 500, True, 500),
        ("b", "t1", "a", "processor-1", "op", t0 + dt.timedelta(microseconds=10), 500, True, 500),
        ("c", "t2", "zz", "db", "op", t0, 5, False, None),
    ]
    spans = spark.createDataFrame(rows, SPANS)
    got = {r["trace_id"]: r for r in tm.trace_summary(spans).collect()}
    assert got["t1"]["root_service"] == "gateway" and got["t1"]["span_count"] == 2
    assert got["t1"]["has_error"] and got["t1"]["duration_us"] == 510
    assert got["t2"]["root_service"] is None
    edges = tm.service_dependencies(spans).collect()
    assert [(e["caller"], e["callee"], e["calls"], e["errors"]) for e in edges] == [("gateway", "processor-1", 1, 1)]
