"""Reports that cross the sensor-fleet tables: fleet health, readings before alerts, and the numeric series by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import floor_div, utc
from fleetlake.sources.tables import read_table, read_tables

DEFAULT_AS_OF = "2024-03-30 12:00:00"


def fleet_health_report(
    devices: DataFrame, sensors: DataFrame, readings: DataFrame, alerts: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per registered device: sensors, those silent in the day before ``as_of``, last reading time, and alerts of that day.

    A sensor's last reading up to ``as_of`` also tells whether it was silent, so readings are reduced to one row per sensor
    before any join, and repeated readings change nothing.
    """
    end = utc(as_of)
    day_before = end - dt.timedelta(days=1)
    last = readings.where(F.col("reading_time") <= F.lit(end)).groupBy("sensor_id").agg(F.max("reading_time").alias("last"))
    per_device = sensors.select("sensor_id", "device_id").join(last, "sensor_id", "left").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("sensor_count"),
        F.count_if(F.coalesce(F.col("last") <= F.lit(day_before), F.lit(True))).alias("silent_sensors"),
        F.max("last").alias("last_reading_time"),
    )
    recent = alerts.where((F.col("alert_time") > F.lit(day_before)) & (F.col("alert_time") <= F.lit(end)))
    raised = recent.groupBy("device_id").agg(F.count(F.lit(1)).alias("alert_count"))
    counts = ["sensor_count", "silent_sensors", "alert_count"]
    return devices.select("device_id", "name", "status").join(per_device, "device_id", "left").join(
        raised, "device_id", "left"
    ).fillna(0, counts).select("device_id", "name", "status", *counts[:2], "last_reading_time", "alert_count")


FLEET_HEALTH_REPORT_SQL = """
WITH p AS (SELECT TIMESTAMPTZ '2024-03-30 12:00:00+00' AS as_of),
r AS (SELECT s.device_id, s.sensor_id, max(x.reading_time) AS last,
             count(x.reading_time) FILTER (WHERE x.reading_time > as_of - INTERVAL 24 HOUR) AS recent
      FROM sensors s CROSS JOIN p LEFT JOIN sensor_readings x ON x.sensor_id = s.sensor_id AND x.reading_time <= as_of GROUP BY ALL),
a AS (SELECT device_id, count(*) AS n FROM alerts, p
      WHERE alert_time > as_of - INTERVAL 24 HOUR AND alert_time <= as_of GROUP BY device_id)
SELECT d.device_id, d.name, d.status, count(r.sensor_id) AS sensor_count, count(r.sensor_id) FILTER (WHERE r.recent = 0) AS silent_sensors,
       max(r.last) AS last_reading_time, coalesce(any_value(a.n), 0) AS alert_count
FROM devices d LEFT JOIN r ON r.device_id = d.device_id LEFT JOIN a ON a.device_id = d.device_id
GROUP BY d.device_id, d.name, d.status
"""


def alert_reading_context(alerts: DataFrame, readings: DataFrame, lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Every alert with count, minimum, maximum and mean of what its device measured in the ``lookback`` before it.

    Time is cut into blocks as long as the look-back, so the time before an alert is the end of one block and the start of
    the next. Running aggregates from both ends of each block answer every alert in it: no reading is paired with an alert,
    and a busy device is spread over its blocks. Readings in blocks that no alert looks at are left out first.
    """
    step = lookback // dt.timedelta(microseconds=1)
    at = F.unix_micros("alert_time")
    asked = alerts.where("device_id is not null and alert_time is not null").select("device_id", "alert_time").distinct()
    # "upto" asks for the block's readings before a time, "since" for those from a time on.
    probes = asked.select("device_id", "alert_time", F.explode(F.array(
        F.struct(floor_div(at, step).alias("block"), at.alias("t"), F.lit("upto").alias("side")),
        F.struct((floor_div(at, step) - 1).alias("block"), (at - step).alias("t"), F.lit("since").alias("side")),
    )).alias("p")).select("device_id", "alert_time", "p.*")

    measured = readings.where(F.col("reading_value").isNotNull()).select(
        "device_id", "reading_id", F.unix_micros("reading_time").alias("t"), F.col("reading_value").alias("value")
    ).withColumn("block", floor_div(F.col("t"), step))
    measured = measured.join(probes.select("device_id", "block").distinct(), ["device_id", "block"], "left_semi")
    measured = measured.dropDuplicates(["device_id", "block", "reading_id"]).drop("reading_id")

    # At equal times a question stands before the readings: they come after "upto" and belong to "since".
    is_reading = F.col("side").isNull()
    block = Window.partitionBy("device_id", "block")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    forward = block.orderBy(F.col("t").asc(), is_reading.asc()).rowsBetween(*so_far)
    backward = block.orderBy(F.col("t").desc(), is_reading.desc()).rowsBetween(*so_far)

    def both(aggregate) -> F.Column:
        return F.when(F.col("side") == "upto", aggregate("value").over(forward)).otherwise(aggregate("value").over(backward))

    halves = measured.unionByName(probes, allowMissingColumns=True).select(
        "device_id", "alert_time", "side", both(F.count).alias("n"), both(F.min).alias("low"), both(F.max).alias("high"),
        both(F.sum).alias("total"),
    ).where(F.col("side").isNotNull())
    context = halves.groupBy("device_id", "alert_time").agg(
        F.sum("n").alias("reading_count"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_value"),
    )
    return alerts.select("alert_id", "device_id", "alert_type", "alert_time").join(
        context, ["device_id", "alert_time"], "left"
    ).fillna(0, ["reading_count"]).select(
        "alert_id", "device_id", "alert_type", "alert_time", "reading_count", "min_value", "max_value", "avg_value"
    )


ALERT_READING_CONTEXT_SQL = """
SELECT a.alert_id, a.device_id, a.alert_type, a.alert_time, count(r.reading_value) AS reading_count,
       min(r.reading_value) AS min_value, max(r.reading_value) AS max_value, avg(r.reading_value) AS avg_value
FROM alerts a LEFT JOIN (SELECT DISTINCT ON (reading_id) * FROM sensor_readings) r
  ON r.device_id = a.device_id AND r.reading_time >= a.alert_time - INTERVAL 1 HOUR AND r.reading_time < a.alert_time
GROUP BY ALL
"""


def sensor_data_avg_by_day(series: DataFrame) -> DataFrame:
    """Mean value per sensor and UTC day of the numeric series."""
    return series.groupBy("sensor_id", F.to_date("timestamp").alias("day")).agg(F.avg("value").alias("avg_value"))


SENSOR_DATA_AVG_BY_DAY_SQL = """
SELECT sensor_id, CAST(timestamp AS DATE) AS day, avg(value) AS avg_value FROM sensor_data GROUP BY ALL
"""


# -------------------------------------------------------------------------- jobs


def fleet_health_report_job(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return fleet_health_report(*read_tables(spark, root, "devices", "sensors", "sensor_readings", "alerts"), as_of)


def alert_reading_context_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_reading_context(*read_tables(spark, root, "alerts", "sensor_readings"))


def sensor_data_avg_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_data_avg_by_day(read_table(spark, root, "sensor_data"))
