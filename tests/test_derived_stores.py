"""Co-located tables, daily sketches, the event store and critical paths: results, and what their plans read and move."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import colocation, critical_path, event_store, sketches
from fleetlake.sources.tables import read_table
from tests.oracle import assert_same, duck

SPANS = ("span_id string, trace_id string, parent_span_id string, service string, operation string, start_time timestamp, "
         "duration_us long, is_error boolean, http_status int")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_equal_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    con = duck(root)
    assert_same(colocation.colocated_enrichment_job(spark, root), con, colocation.COLOCATED_ENRICHMENT_SQL)
    assert_same(critical_path.trace_critical_path_job(spark, root), con, critical_path.TRACE_CRITICAL_PATH_SQL)
    found = event_store.document_lookup_job(spark, root).select("user_id", "created_at", "type", "payload.*")
    assert_same(found, con, f"SELECT user_id, created_at, type, payload.ref, payload.val, payload.ok FROM ({event_store.DOCUMENT_LOOKUP_SQL})")


def test_colocated_join_moves_no_row(spark, sf, tmp_path):
    readings, sensors = read_table(spark, sf, "sensor_readings"), read_table(spark, sf, "sensors")
    tables = [spark.table(t) for t in colocation.store_colocated(readings, sensors, str(tmp_path / "stored"), shards=3)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = colocation.colocated_join(*tables)
        assert "Exchange" not in plan(joined) and "Join" in plan(joined)
        known = readings.drop("device_id").join(sensors.select("sensor_id", F.col("type").alias("sensor_type"), "device_id"), "sensor_id")
        columns = ["reading_id", "sensor_id", "reading_time", "reading_value", "ingested_at", "sensor_type", "device_id"]
        assert joined.count() == known.count()
        assert not joined.select(columns).exceptAll(known.select(columns)).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_sketches_answer_any_period(spark, sf, tmp_path):
    readings, table = read_table(spark, sf, "sensor_readings"), str(tmp_path / "sketches")
    sketches.store_sketches(readings, table)
    later = readings.where("to_date(reading_time) = '2024-02-10'")
    sketches.store_sketches(later, table)  # a day that is stored again replaces itself
    for days in (("2024-02-01", "2024-02-29"), ("2024-02-10", "2024-02-10"), ("2023-01-01", "2024-12-31")):
        own = readings.where(F.to_date("reading_time").between(*days)).toPandas()
        found = {r.device_id: r for r in sketches.period_summary(sketches.read_sketches(spark, table), *days).collect()}
        assert len(found) == own.device_id.nunique() + 1
        for device, rows in [*own.groupby("device_id"), (None, own)]:
            values, sensors, got = rows.reading_value.dropna(), rows.sensor_id.nunique(), found[device]
            assert got.reading_count == len(values) and abs(got.sensor_count - sensors) <= max(1, 0.05 * sensors)
            if len(values):
                assert (values <= got.median_value).mean() >= 0.47 and (values >= got.median_value).mean() >= 0.47
    nothing = sketches.period_summary(sketches.read_sketches(spark, table), "1999-01-01", "1999-12-31").collect()
    assert [tuple(r) for r in nothing] == [(None, 0, 0, None)]


def test_lookup_reads_few_rows(spark, tmp_path):
    made = "named_struct('ref', 'r', 'val', 1.0D, 'ok', true)"
    events = spark.range(400_000).selectExpr("id div 4 * 2 as user_id", "timestamp_seconds(id) as created_at", "'view' as type", f"{made} as payload")
    target = str(tmp_path / "events")
    event_store.store_events(events, target, row_group_bytes=64 << 10)
    asked = [20, 20, 77_776, 150_001, -5]  # two users with events, one between stored users, one below all

    def rows_read(df) -> int:
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    found = event_store.lookup_events(spark, target, asked)
    assert sorted(r.user_id for r in found.collect()) == [20] * 4 + [77_776] * 4
    assert rows_read(found) < 40_000
    assert rows_read(event_store.lookup_events(spark, target, [150_001])) == 0  # the Bloom filter rules out what the bounds allow
    long_list = event_store.lookup_events(spark, target, range(0, 10_000, 2))
    assert long_list.count() == 20_000 and not event_store.lookup_events(spark, target, []).count()


def test_critical_path_equals_a_walk(spark):
    pick, start = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    spans = []
    for trace in range(30):
        for i in range(pick.randrange(1, 12)):
            parent = None if i == 0 else f"{trace}s{pick.randrange(-1, i):03}"  # -1 names a lost parent
            spans.append((f"{trace}s{i:03}", f"t{trace}", parent, "a", "b", start, pick.randrange(1, 6), False, 200))
    spans += [(f"s{i:03}", "long", f"s{i - 1:03}" if i else None, "a", "b", start, 5, False, 200) for i in range(70)]
    spans += [("x", "circle", "y", "a", "b", start, 1, False, 200), ("y", "circle", "x", "a", "b", start, 1, False, 200), ("z", "circle", "z", "a", "b", start, 9, False, 200)]
    want = set()
    for trace in {s[1] for s in spans}:
        own = [s for s in spans if s[1] == trace]
        ids, position = {s[0] for s in own}, 0
        choice = [s for s in own if s[2] not in ids]
        while choice:
            span, position = min(choice, key=lambda s: (-s[6], s[0])), position + 1
            choice = [s for s in own if s[2] == span[0]]
            after = min(choice, key=lambda s: (-s[6], s[0]))[6] if choice else 0
            want.add((trace, position, span[0], max(span[6] - after, 0)))
    found = critical_path.trace_critical_path(spark.createDataFrame(spans * 2, SPANS))
    assert sorted((r.trace_id, r.position, r.span_id, r.own_us) for r in found.collect()) == sorted(want)
    assert not critical_path.trace_critical_path(spark.createDataFrame([], SPANS)).collect()
