"""Small inputs made for the test, each with a known answer: time zones, JSON bodies, NULL tags, snapshots, repeated keys."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from fleetlake.plans import fleet_tables, gateway, iot, loads
from fleetlake.session import use_utc
from fleetlake.sources import formats

ZONES = """
from pyspark.sql import SparkSession
from fleetlake.functions.columns import or_epoch
from fleetlake.plans.fleet_tables import time_range
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
times = spark.sql("select timestamp_micros(id * 3600000000 + 1704067200000000) as reading_time, 'r' as reading_id, 's' as sensor_id,"
                  " 'd' as device_id, 1.0D as reading_value, timestamp_micros(0) as ingested_at from range(48)")
found = time_range(times, "2024-01-01 10:00:00", "2024-01-02 03:00:00").selectExpr("count(*)", "min(hour(reading_time))", "min(unix_micros(reading_time))").first()
epoch = spark.sql("select cast(null as timestamp) as t").select(or_epoch("t")).selectExpr("unix_micros(*)").first()[0]
print("RESULT", found[0], found[2] // 3600000000 % 24, epoch)
"""


def test_cutoffs_are_utc_on_any_machine():
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])}
    out = subprocess.run([sys.executable, "-c", ZONES], env=env, capture_output=True, text=True, timeout=180)
    assert "RESULT 17 10 0" in out.stdout, out.stderr[-800:]


def test_only_one_whole_json_value_counts(spark):
    use_utc(spark)
    bodies = {
        "200 OK": "INVALID_JSON", '{"instance":"a"} trailing': "INVALID_JSON", '\n{"instance":"a"}': "a", '{"instance":"a","instance":"b"}': "b",
        "[1]": "ERROR", '"text"': "ERROR", "": "INVALID_JSON", "1, 2": "INVALID_JSON", "1],[2": "INVALID_JSON", "{}": "unknown", "null": "ERROR",
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = rows.select("body", gateway.request_outcome(F.lit(200), F.col("body")).alias("o")).collect()
    assert {r.body: r.o for r in found} == bodies


def test_points_keep_rows_with_null_tags_and_backslashes(spark):
    tags = [("a\\", "b"), (None, "x, =y"), ("\\\\,", None), (None, None), ("\\" * 300, "\\" * 301 + " ,"), ("a\n b", "=")]
    rows = spark.createDataFrame([(*t, float(i), dt.datetime(2024, 1, 1, tzinfo=dt.UTC)) for i, t in enumerate(tags)], "p string, q string, v double, t timestamp")
    points, rejects = formats.parse_points(formats.to_points(rows, "m", ["p", "q"], "v", "t"))
    assert rejects.count() == 0
    found = {r["value_double"]: r["tags"] for r in points.collect()}
    assert found == {float(i): {k: v for k, v in zip("pq", t, strict=True) if v is not None} for i, t in enumerate(tags)}


def test_null_and_empty_values_are_different_keys(spark):
    schema = "user_id long, created_at timestamp, type string, payload struct<ref:string,val:double,ok:boolean>"
    events = spark.createDataFrame([(1, None, None, None), (1, None, "", None), (2, None, "a", None), (2, None, "a", None)], schema)
    none = spark.createDataFrame([], "reading_id string, request_id long, span_id string")
    found = fleet_tables.duplicate_keys(none, none, none, events).collect()
    assert [(r.table_name, r.occurrences) for r in found] == [("user_events", 2)]


def test_a_reader_finds_a_complete_snapshot(spark, tmp_path):
    folder = str(tmp_path / "table")
    first = loads._write_snapshot(spark.range(3), folder)
    assert loads.current_snapshot(spark, folder) == first
    second = loads._write_snapshot(spark.range(5), folder)
    assert loads.current_snapshot(spark, folder) == second and spark.read.parquet(first).count() == 3


def test_event_report_counts_one_load(spark, sf, tmp_path):
    target = str(tmp_path / "events")
    n = loads.event_document_load(spark, sf, target).count()
    assert loads.event_document_load(spark, sf, target).count() == 2 * n
    reports = spark.read.json(f"{target}/_load_report").collect()
    assert [r.inserted for r in reports] == [n, n]


def test_extremes_of_a_constant_sensor(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    readings = spark.createDataFrame([("r1", "s", at, 5.0), ("r2", "s", at, 5.0), ("r3", "s", at, None)], "reading_id string, sensor_id string, reading_time timestamp, reading_value double")
    sensors = spark.createDataFrame([("s", "d", "temp")], "sensor_id string, device_id string, type string")
    devices = spark.createDataFrame([("d", "n")], "device_id string, name string")
    assert [r.extreme_type for r in iot.device_extremes_ranked(readings, sensors, devices).collect()] == ["MAX", "MAX"]
    assert iot.device_extremes_union(readings, sensors, devices).count() == 4
