"""Sessions, backlogs, routes from a table and shared outages, against SQL and against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlake.plans import gateway_periods as gateway
from tests.oracle import assert_same, duck

START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
REQUESTS = "request_id long, client_id string, n int, ts timestamp, backend string, cookie string, path string, status int, body string"
PROBES = "probe_id long, backend string, ts timestamp, status int, latency_ms double"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def plain(value):
    return value.replace(tzinfo=dt.UTC) if isinstance(value, dt.datetime) else value


def rows(df, order):
    return [tuple(map(plain, r)) for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_equal_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    con = duck(root)
    assert_same(gateway.client_sessions_job(spark, root), con, gateway.CLIENT_SESSIONS_SQL)
    assert_same(gateway.rate_backlog_job(spark, root), con, gateway.RATE_BACKLOG_SQL)


def test_session_opens_after_the_gap(spark):
    log = [(0, "app1"), (1, None), (2, "app1"), (3, "app2"), (4, "app1"), (1804, "app3"), (3603.999999, None), (5403.999998, "app3")]
    made = spark.createDataFrame([(i, "c", i, at(t), b, None, "/", 200, None) for i, (t, b) in enumerate(log)], REQUESTS)
    assert rows(gateway.client_sessions(made.union(made)), "session_start") == [
        ("c", at(0), at(4), 5, 2, 2), ("c", at(1804), at(5403.999998), 3, 1, 0)]


def test_backlog_of_a_burst(spark):
    made = spark.createDataFrame([(i, c, i, at(t), None, None, "/", 200, None) for i, (c, t) in enumerate(
        [("a", 0), ("a", 0.1), ("a", 10), ("b", 5), *[("d", 7)] * 11, ("d", 9.2), ("d", 9.2)])], REQUESTS)
    assert rows(gateway.rate_backlog(made), "client_id") == [("a", 3, 1.5, at(0.1), False), ("b", 1, 1.0, at(5), False), ("d", 13, 11.0, at(7), True)]
    assert rows(gateway.rate_backlog(made, average=0.5), "client_id")[0] == ("a", 3, 1.95, at(0.1), False)


def test_longest_route_wins(spark):
    paths = ["/api/orders/1", "/api/orders", "/apis", "/API", "", "/", "x"]
    made = spark.createDataFrame([(i, f"c{i % 2}", i, at(i), None, None, p, None if i else 200, None) for i, p in enumerate(paths)], REQUESTS)
    routes = spark.createDataFrame([("/api",), ("/api/orders",), ("/api/orders/12",), ("/",), ("/api",)], "route string")
    assert rows(gateway.route_table_traffic(made, routes), "route") == [
        (None, 2, 1, 2), ("/", 2, 1, 2), ("/api", 1, 1, 1), ("/api/orders", 2, 2, 1), ("/api/orders/12", 0, 0, 0)]
    assert rows(gateway.route_table_traffic(made, routes.limit(0)), "route") == [(None, 7, 2, 6)]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_common_outages_equal_a_count_at_every_moment(spark, least):
    pick = random.Random(least)
    probes = [(i, f"b{pick.randrange(4)}", at(pick.randrange(60)), pick.choice([200, 200, 500, None]), None) for i in range(120)]
    calls = [(i, "c", i, at(pick.randrange(70)), None, None, "/", pick.choice([200, 404, None]), None) for i in range(100)]

    def down(moment):
        latest = {}
        for i, backend, ts, status, _ in sorted(probes, key=lambda p: (p[2], p[0])):
            if ts <= at(moment):
                latest[backend] = status
        return {b for b, status in latest.items() if status != 200}

    want, period = [], None
    for t in range(80):
        now = down(t)
        if len(now) >= least:
            period = period or [t, None, 0, set()]
            period[2:] = max(period[2], len(now)), period[3] | now
        elif period:
            want.append([period[0], t, *period[2:]])
            period = None
    want += [period] if period else []
    expected = []
    for a, b, most, backends in want:
        inside = [c[7] for c in calls if at(a) <= c[3] and (b is None or c[3] < at(b))]
        expected.append((at(a), None if b is None else at(b), most, sorted(backends), len(inside), sum(s != 200 for s in inside)))
    found = gateway.common_outages(spark.createDataFrame(probes, PROBES), spark.createDataFrame(calls * 2, REQUESTS), least)
    assert rows(found, "start_time") == expected


def test_empty_tables(spark):
    requests, probes = spark.createDataFrame([], REQUESTS), spark.createDataFrame([], PROBES)
    routes = spark.createDataFrame([("/",)], "route string")
    assert not gateway.client_sessions(requests).collect() and not gateway.rate_backlog(requests).collect()
    assert not gateway.common_outages(probes, requests).collect()
    assert rows(gateway.route_table_traffic(requests, routes), "route") == [("/", 0, 0, 0)]
