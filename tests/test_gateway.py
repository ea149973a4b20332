"""Gateway-traffic queries checked against SQL over the same files and small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.plans import gateway as gw
from fleetlake.schemas import HEALTH_PROBES, REQUEST_LOG, STREAM_MESSAGES
from tests.oracle import assert_same, duck

CASES = [
    (gw.client_outcomes_job, gw.CLIENT_OUTCOMES_SQL),
    (gw.backend_distribution_job, gw.BACKEND_DISTRIBUTION_SQL),
    (gw.sticky_sessions_job, gw.STICKY_SESSIONS_SQL),
    (gw.route_traffic_job, gw.ROUTE_TRAFFIC_SQL),
    (gw.rate_audit_job, gw.RATE_AUDIT_SQL),
    (gw.health_intervals_job, gw.HEALTH_INTERVALS_SQL),
    (gw.requests_to_unhealthy_job, gw.REQUESTS_TO_UNHEALTHY_SQL),
    (gw.sse_reassemble_job, gw.SSE_REASSEMBLE_SQL),
    (gw.collect_messages_job, gw.COLLECT_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


T0 = dt.datetime(2024, 1, 1)


def _req(i, client, n, sec, backend, cookie, status, body, path="/api/x"):
    return (i, client, n, T0 + dt.timedelta(seconds=sec), backend, cookie, path, status, body)


def test_outcome_rules(spark):
    rows = [
        _req(1, "c", 1, 0, None, None, None, None),
        _req(2, "c", 2, 0, "app1", None, 503, '{"instance": "app1"}'),
        _req(3, "c", 3, 0, "app1", None, 200, "not json"),
        _req(4, "c", 4, 0, "app1", None, 200, ""),
        _req(5, "c", 5, 0, "app1", None, 200, "[1, 2]"),
        _req(6, "c", 6, 0, "app1", None, 200, '{"instance": "App-1"}'),
        _req(7, "c", 7, 0, "app1", None, 200, '{"ok": true}'),
        _req(7, "c", 7, 0, "app1", None, 200, '{"ok": true}'),
    ]
    got = {(r["outcome"], r["request_count"]) for r in gw.client_outcomes(spark.createDataFrame(rows, REQUEST_LOG)).collect()}
    assert got == {("ERROR", 2), ("HTTP503", 1), ("INVALID_JSON", 2), ("App-1", 1), ("unknown", 1)}


def test_sticky_example(spark):
    rows = [_req(1, "c", 1, 0, "app1", "A", 200, "{}"), _req(2, "c", 2, 1, "app2", "B", 200, "{}"),
            _req(3, "c", 3, 2, "app3", "A", 200, "{}")]
    got = {r["cookie"]: (r["first_backend"], r["first_n"], r["last_n"], r["request_count"])
           for r in gw.sticky_sessions(spark.createDataFrame(rows, REQUEST_LOG)).collect()}
    assert got == {"A": ("app1", 1, 3, 2), "B": ("app2", 2, 2, 1)}


def test_longest_prefix(spark):
    rows = [_req(i, "c", i, 0, "app1", None, 200, "{}", path=p)
            for i, p in enumerate(["/api/orders/1", "/api/users", "/api/other", "/index", "static"])]
    got = {r["service"]: r["request_count"] for r in gw.route_traffic(spark.createDataFrame(rows, REQUEST_LOG)).collect()}
    assert got == {"orders": 1, "users": 1, "api": 1, "web": 1, None: 1}


def test_health_runs_and_as_of(spark):
    probes = spark.createDataFrame(
        [(i, "app1", T0 + dt.timedelta(seconds=10 * i), s, 1.0) for i, s in enumerate([200, 200, None, 500, 200])],
        HEALTH_PROBES,
    )
    runs = sorted((r["state"], r["probe_count"], r["end_time"]) for r in gw.health_intervals(probes, 3).collect())
    assert runs == [("healthy", 1, None), ("healthy", 2, T0 + dt.timedelta(seconds=20)),
                    ("unhealthy", 2, T0 + dt.timedelta(seconds=40))]
    reqs = spark.createDataFrame(
        [_req(1, "c", 1, -5, "app1", None, 200, "{}"), _req(2, "c", 2, 20, "app1", None, 200, "{}"),
         _req(3, "c", 3, 35, "app1", None, 200, "{}"), _req(4, "c", 4, 40, "app1", None, 200, "{}")],
        REQUEST_LOG,
    )
    got = sorted((r["request_id"], r["probe_status"]) for r in gw.requests_to_unhealthy(reqs, probes, 3).collect())
    assert got == [(2, None), (3, 500)]


def test_sse_text(spark):
    rows = [(1, 7, "sse", 1, "data: a"), (2, 7, "sse", 3, "data: b \r"), (3, 7, "sse", 2, ""),
            (4, 7, "grpc", 1, "hello")]
    out = gw.sse_reassemble(spark.createDataFrame(rows, STREAM_MESSAGES)).collect()
    assert [(r["text"], r["line_count"]) for r in out] == [(" a b", 2)]
