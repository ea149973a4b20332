"""Stored tables kept current by batches: a keyed readings table by month, and the published daily rollup.

A reader always finds a complete table. New data goes to new folders, and one small file then makes them the current ones.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc
from fleetlake.plans.iot import add_rollups, daily_rollup
from fleetlake.plans.loads import READING_COLUMNS, _write_snapshot, current_snapshot, last_write, month_of
from fleetlake.schemas import SENSOR_READINGS
from fleetlake.session import new_work_dir, stored
from fleetlake.sources.tables import read_table

DEFAULT_CUTOFF = "2024-03-01 00:00:00"
ROLLUP = "device_id string, day date, reading_count long, value_sum double"
MANIFEST = "version long, month int, folder string"


# ------------------------------------------------------------ readings, one per key


def month_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The current folder of each month of the readings table; one row per month."""
    listed = spark.read.schema(MANIFEST).json(f"{table}/manifests")
    newest = listed.agg(F.max("version")).first()[0]
    return {r.month: r.folder for r in listed.where((F.col("version") == newest) & F.col("month").isNotNull()).collect()}


def _make_current(spark: SparkSession, table: str, folders: dict[int, str]) -> None:
    """Publish the folders of all months at once. A row without a month stands for the version, so it may hold no months."""
    version = time.time_ns()
    rows = [(version, None, None), *[(version, month, folder) for month, folder in folders.items()]]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{table}/manifests")


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    """The current readings of the table: one per sensor and time."""
    folders = month_folders(spark, table).values()
    rows = spark.read.schema(SENSOR_READINGS).parquet(*folders) if folders else spark.createDataFrame([], SENSOR_READINGS)
    return rows.select(*READING_COLUMNS)


def create_readings(readings: DataFrame, table: str) -> None:
    """Start a table with one reading per sensor and time of ``readings``."""
    _merge(readings, table, {})


def merge_readings(batch: DataFrame, table: str) -> DataFrame:
    """Merge new and corrected readings into the table; report per touched month what changed.

    The reading that arrived last wins its sensor and time. Only months that the batch touches are read and rewritten.
    Merging a batch twice changes nothing.
    """
    return _merge(batch, table, month_folders(batch.sparkSession, table))


def _merge(batch: DataFrame, table: str, folders: dict[int, str]) -> DataFrame:
    spark = batch.sparkSession
    months = [r.month for r in batch.select(month_of("reading_time").alias("month")).distinct().collect()]
    rows = batch.select(*READING_COLUMNS, F.lit(True).alias("_new"))
    touched = [folders[m] for m in months if m in folders]
    if touched:
        old = spark.read.schema(SENSOR_READINGS).parquet(*touched)
        rows = rows.unionByName(old.select(*READING_COLUMNS, F.lit(False).alias("_new")))
    # "change" stays in the files: what the merge that wrote them did to each key.
    change = F.when(F.bool_and("_new"), "inserted").when(F.bool_or("_new"), "updated").otherwise("kept")
    merged = rows.groupBy("sensor_id", "reading_time").agg(last_write().alias("w"), change.alias("change")).select("w.*", "change")
    order = ["month", "sensor_id", "reading_time"]
    laid = merged.withColumn("month", month_of("reading_time")).repartitionByRange(*order).sortWithinPartitions(*order)
    written = f"{table}/data-{uuid.uuid4().hex}"
    laid.write.partitionBy("month").parquet(written)

    _make_current(spark, table, folders | {m: f"{written}/month={m}" for m in months})

    changes = spark.read.schema("change string, month int").parquet(written)
    return changes.groupBy("month").agg(
        F.count_if(F.col("change") != "inserted").alias("keys_before"), F.count_if(F.col("change") == "updated").alias("updated"),
        F.count_if(F.col("change") == "inserted").alias("inserted"), F.count(F.lit(1)).alias("keys_after"),
    )


def expire_readings(spark: SparkSession, table: str, before: str | dt.datetime) -> None:
    """Leave readings older than ``before`` out of the table. Only the month that ``before`` falls in is rewritten."""
    limit = utc(before).astimezone(dt.UTC)
    edge = limit.year * 100 + limit.month
    folders = {month: folder for month, folder in month_folders(spark, table).items() if month >= edge}
    if edge in folders:
        kept = spark.read.schema(SENSOR_READINGS).parquet(folders[edge]).where(F.col("reading_time") >= F.lit(limit))
        folders[edge] = f"{table}/data-{uuid.uuid4().hex}/month={edge}"
        kept.write.parquet(folders[edge])
    _make_current(spark, table, folders)


STORED_READING_MERGE_SQL = """
WITH k AS (
  SELECT sensor_id, reading_time, bool_or(ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00') AS old,
         bool_or(ingested_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS new
  FROM sensor_readings GROUP BY ALL
)
SELECT CAST(year(reading_time) * 100 + month(reading_time) AS INTEGER) AS month, count(*) FILTER (WHERE old) AS keys_before,
       count(*) FILTER (WHERE old AND new) AS updated, count(*) FILTER (WHERE new AND NOT old) AS inserted, count(*) AS keys_after
FROM k GROUP BY 1 HAVING bool_or(new)
"""


# --------------------------------------------------------- published daily averages


def publish_rollup(readings: DataFrame, table: str) -> None:
    """Store the daily rollup of ``readings`` as the table's current snapshot."""
    _write_snapshot(daily_rollup(readings), table)


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The current stored rollup; ``iot.daily_device_avg_from_rollup`` answers from it."""
    return spark.read.schema(ROLLUP).parquet(current_snapshot(spark, table))


def restate_daily_averages(arrived: DataFrame, table: str) -> DataFrame:
    """Fold newly arrived readings into the stored rollup; return the published averages that they touch, old and new.

    Earlier readings are not read: the stored counts and sums give both averages.
    """
    published = read_rollup(arrived.sparkSession, table)
    added = stored(daily_rollup(arrived), "rollup-batch")
    _write_snapshot(add_rollups(published, added), table)
    old = published.where("reading_count > 0").select(
        "device_id", "day", F.col("reading_count").alias("old_count"), F.col("value_sum").alias("old_sum")
    )
    return added.where("reading_count > 0").join(old, ["device_id", "day"]).select(
        "device_id", "day", (F.col("old_sum") / F.col("old_count")).alias("old_avg"), "old_count",
        ((F.col("old_sum") + F.col("value_sum")) / (F.col("old_count") + F.col("reading_count"))).alias("new_avg"),
        F.col("reading_count").alias("added_count"),
    )


DAILY_AVG_RESTATEMENTS_SQL = """
WITH r AS (SELECT device_id, CAST(reading_time AS DATE) AS day, reading_value AS v, ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS old
           FROM sensor_readings WHERE reading_value IS NOT NULL)
SELECT device_id, day, avg(v) FILTER (WHERE old) AS old_avg, count(*) FILTER (WHERE old) AS old_count, avg(v) AS new_avg,
       count(*) FILTER (WHERE NOT old) AS added_count
FROM r GROUP BY ALL HAVING bool_or(old) AND NOT bool_and(old)
"""


# -------------------------------------------------------------------------- jobs


def _before_and_after(spark: SparkSession, root: str, cutoff: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    readings, arrived = read_table(spark, root, "sensor_readings"), F.col("ingested_at")
    return readings.where(arrived < F.lit(utc(cutoff))), readings.where(arrived >= F.lit(utc(cutoff)))


def stored_reading_merge_job(spark: SparkSession, root: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the readings that arrived before ``cutoff``, then merge the later ones as one batch."""
    before, batch = _before_and_after(spark, root, cutoff)
    table = new_work_dir(spark, "keyed_readings")
    create_readings(before, table)
    return merge_readings(batch, table)


def daily_avg_restatements_job(spark: SparkSession, root: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the rollup of readings that arrived before ``cutoff``, then fold the later ones in."""
    before, batch = _before_and_after(spark, root, cutoff)
    table = new_work_dir(spark, "published_rollup")
    publish_rollup(before, table)
    return restate_daily_averages(batch, table)
