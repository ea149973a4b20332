"""Fleet generators: sizes, id integrity, value ranges and repeatability."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.plans import loads
from fleetlake.sources import generate
from fleetlake.sources.tables import read_table


def test_generated_fleet_has_the_asked_sizes_and_ranges(spark):
    t = generate.generate_fleet(spark, 7, sensors_per_device=3, readings_per_sensor=50, alerts_per_device=2,
                                days=10, as_of="2024-03-25 12:00:00")
    assert [t[n].count() for n in generate.FLEET_TABLES] == [7, 21, 1050, 14]
    rd = t["sensor_readings"]
    assert rd.select("reading_id").distinct().count() == 1050
    assert rd.join(t["sensors"], "sensor_id", "left_anti").count() == 0
    assert rd.join(t["sensors"], ["sensor_id", "device_id"], "left_anti").count() == 0
    lo, hi, tmin, tmax = rd.agg(F.min("reading_value"), F.max("reading_value"), F.min("reading_time"),
                                F.max("reading_time")).first()
    assert 0 <= lo and hi < 100
    assert str(tmax) <= "2024-03-25 12:00:00"
    assert str(tmin) >= "2024-03-15"
    assert set(r[0] for r in t["devices"].select("status").distinct().collect()) <= set(generate.DEVICE_STATUSES)
    again = generate.generate_fleet(spark, 7, sensors_per_device=3, readings_per_sensor=50, alerts_per_device=2)
    assert rd.exceptAll(again["sensor_readings"]).count() == 0


def test_scaled_fleet_repeats_the_fleet_under_new_ids(spark, odd):
    names = generate.FLEET_TABLES
    base = {n: read_table(spark, odd, n) for n in names}
    scaled = generate.scale_fleet(*[base[n] for n in names], copies=3)
    for n in names:
        assert scaled[n].count() == 3 * base[n].count()
    rd, orig = scaled["sensor_readings"], base["sensor_readings"]
    assert rd.where(~F.col("reading_id").contains("~")).exceptAll(orig).count() == 0
    per_copy = rd.withColumn("k", F.regexp_extract("reading_id", "~([0-9]+)$", 1))
    times = per_copy.groupBy("k").agg(F.sort_array(F.collect_list(F.unix_micros("reading_time"))).alias("t"))
    assert times.select("t").distinct().count() == 1
    assert rd.where(F.col("reading_value").isNull()).count() == 3 * orig.where(F.col("reading_value").isNull()).count()
    assert rd.join(scaled["sensors"], "sensor_id", "left_anti").count() == \
        3 * orig.join(base["sensors"], "sensor_id", "left_anti").count()


def test_generate_job_reports_rows_per_table(spark, odd):
    got = {r["table_name"]: r["rows"] for r in loads.generate_iot_tables_job(spark, odd, copies=2).collect()}
    want = {n: 2 * read_table(spark, odd, n).count() for n in generate.FLEET_TABLES}
    assert got == want


def test_sensor_data_and_events_generators(spark):
    sd = generate.generate_sensor_data(spark, 5000, sensors=100, days=365)
    lo, hi, smin, smax, n = sd.agg(F.min("value"), F.max("value"), F.min("sensor_id"), F.max("sensor_id"),
                                   F.countDistinct("id")).first()
    assert n == 5000 and 0 <= lo and hi < 100 and 1 <= smin and smax <= 100
    ev = generate.generate_events(spark, 2000, users=50)
    assert ev.count() == 2000 and ev.select("user_id").distinct().count() <= 50
    assert set(r[0] for r in ev.select("type").distinct().collect()) <= set(generate.EVENT_TYPES)
    assert ev.where(F.col("payload.val") >= 100).count() == 0


def test_reshape_and_catalog(spark):
    from fleetlake.sources.tables import catalog_tables, reshape_columns

    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = reshape_columns(df, keep=["y"], rename={"y": "name"}, constants={"source": "test"})
    assert out.columns == ["name", "source"] and out.first() == ("a", "test")
    df.createOrReplaceTempView("reshape_probe")
    assert "reshape_probe" in [r["tableName"] for r in catalog_tables(spark).collect()]
