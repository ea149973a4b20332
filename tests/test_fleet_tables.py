"""Sensor-fleet checks, lookups and row reports checked against SQL over the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fleet_tables as ft
from tests.oracle import assert_same, duck

CASES = [
    (ft.table_counts_job, ft.TABLE_COUNTS_SQL),
    (ft.avg_value_by_sensor_job, ft.AVG_VALUE_BY_SENSOR_SQL),
    (ft.orphan_rows_job, ft.ORPHAN_ROWS_SQL),
    (ft.null_violations_job, ft.NULL_VIOLATIONS_SQL),
    (ft.duplicate_keys_job, ft.DUPLICATE_KEYS_SQL),
    (ft.distinct_values_job, ft.DISTINCT_VALUES_SQL),
    (ft.alert_device_counts_job, ft.ALERT_DEVICE_COUNTS_SQL),
    (ft.unwind_sensors_job, ft.UNWIND_SENSORS_SQL),
    (ft.rank_readings_job, ft.RANK_READINGS_SQL),
    (ft.reading_gaps_job, ft.READING_GAPS_SQL),
    (ft.recent_readings_job, ft.RECENT_READINGS_SQL),
    (ft.top_per_group_job, ft.TOP_PER_GROUP_SQL),
    (ft.time_range_job, ft.TIME_RANGE_SQL),
    (ft.union_tagged_job, ft.UNION_TAGGED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_lookup_keeps_devices_without_sensors(spark, odd):
    lookup = ft.device_sensor_lookup_job(spark, odd)
    devices = spark.read.parquet(f"{odd}/devices.parquet")
    assert lookup.count() == devices.count()
    rows = lookup.collect()
    for r in rows:
        ids = [s["sensor_id"] for s in r["sensors"]]
        assert ids == sorted(ids)
    con = duck(odd)
    want = dict(con.sql(
        "SELECT d.device_id, count(s.sensor_id) FROM devices d LEFT JOIN sensors s "
        "ON d.device_id = s.device_id GROUP BY d.device_id").fetchall())
    assert {r["device_id"]: len(r["sensors"]) for r in rows} == want


def test_rank_readings_ties_and_single(spark):
    rows = [("a", "d1", 1.0), ("b", "d1", 5.0), ("c", "d1", 9.0), ("d", "d1", 9.0), ("e", "d2", 3.0),
            ("f", "d2", None)]
    df = spark.createDataFrame(rows, "reading_id string, device_id string, reading_value double")
    got = {r["reading_id"]: (r["max_rank"], r["min_rank"]) for r in ft.rank_readings(df, partitions=3).collect()}
    assert got == {"a": (4, 1), "b": (3, 2), "c": (1, 3), "d": (1, 3), "e": (1, 1)}


def test_top_per_group_limits_before_shuffle(spark, sf):
    plan = ft.top_per_group_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert ft.top_per_group_job(spark, sf).where(F.col("position") > 3).count() == 0
