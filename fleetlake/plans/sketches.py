"""Small daily summaries of readings that answer distinct sensors and medians for any period, without the readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table
from fleetlake.streaming.files import replace_partitions

#: Sizes of the sketches: distinct counts are off by about 1%, ranks of quantiles by under 1%.
DISTINCT_BITS, QUANTILE_SIZE = 14, 400

SUMMARIES = "device_id string, all_devices boolean, reading_count long, sensors binary, reading_values binary, day date"


def daily_sketches(readings: DataFrame) -> DataFrame:
    """One summary for each device and day, and one for each day over all devices."""
    days = readings.select("device_id", "sensor_id", "reading_value", F.to_date("reading_time").alias("day"))
    by = days.groupingSets([["device_id", "day"], ["day"]], "device_id", "day")
    return by.agg(
        (F.grouping("device_id") == 1).alias("all_devices"), F.count("reading_value").alias("reading_count"),
        F.hll_sketch_agg("sensor_id", DISTINCT_BITS).alias("sensors"),
        F.kll_sketch_agg_double("reading_value", QUANTILE_SIZE).alias("reading_values"),
    ).select("device_id", "all_devices", "reading_count", "sensors", "reading_values", "day")


def store_sketches(readings: DataFrame, table: str) -> None:
    """Write the summaries of every day that ``readings`` has, in place of what ``table`` has of that day. Give it whole days."""
    replace_partitions(daily_sketches(readings).repartitionByRange("day", "device_id"), table, "day")


def read_sketches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(table)


def period_summary(sketches: DataFrame, from_day: str | dt.date, to_day: str | dt.date) -> DataFrame:
    """Readings, distinct sensors and median value from the first to the last day, for each device and, under NULL, for all."""
    period = sketches.where(F.col("day").between(F.lit(str(from_day)).cast("date"), F.lit(str(to_day)).cast("date")))
    found = period.groupBy("device_id", "all_devices").agg(
        F.sum("reading_count").alias("reading_count"), F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensor_count"),
        F.kll_merge_agg_double(F.when(F.col("reading_count") > 0, F.col("reading_values"))).alias("values"),
    )
    median = F.when(F.col("reading_count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    found = found.select("device_id", "all_devices", "reading_count", "sensor_count", median.alias("median_value"))
    whole = sketches.sparkSession.range(1).select(F.lit(True).alias("all_devices")).join(found.where("all_devices"), "all_devices", "left")
    return found.where("not all_devices").unionByName(whole.fillna(0, ["reading_count", "sensor_count"])).drop("all_devices")


def period_sketches_job(spark: SparkSession, root: str, from_day: str = "2024-02-01", to_day: str = "2024-02-29") -> DataFrame:
    """Store the summaries of all readings, then answer the period from them."""
    table = new_work_dir(spark, "daily_sketches")
    store_sketches(read_table(spark, root, "sensor_readings"), table)
    return period_summary(read_sketches(spark, table), from_day, to_day)
