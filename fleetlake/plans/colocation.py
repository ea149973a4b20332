"""Readings and sensors stored sharded alike, so that they join without moving any reading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.loads import shard_of
from fleetlake.session import new_work_dir, use_utc
from fleetlake.sources.tables import read_table

#: Parts over which each sensor's readings are dealt, so that a very busy sensor is the work of several tasks.
PARTS = 8


def _save(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write rows as a catalog table: a folder for each shard, and in it the same buckets of sensor and part."""
    keys = ["sensor_id", "part"]
    # Dealing rows out as the buckets do gives one file for each bucket of a shard.
    rows.repartition(buckets, *keys).write.option("path", path).partitionBy("shard").bucketBy(buckets, *keys).saveAsTable(table)


def store_colocated(readings: DataFrame, sensors: DataFrame, path: str, shards: int = 4, buckets: int | None = None) -> tuple[str, str]:
    """Names of new catalog tables of the readings and of the sensors, both below ``path``.

    A sensor is stored once for each part of its readings. That costs little, as a sensor has thousands of readings.
    """
    spark = readings.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard, name = shard_of("sensor_id", shards).alias("shard"), uuid.uuid4().hex[:12]
    part = F.pmod(F.xxhash64("reading_id"), F.lit(PARTS)).cast("int").alias("part")
    _save(readings.select("*", part, shard), f"readings_{name}", f"{path}/readings", buckets)
    copies = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    _save(sensors.select("*", copies, shard), f"sensors_{name}", f"{path}/sensors", buckets)
    return f"readings_{name}", f"sensors_{name}"


def colocated_join(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each reading with the type and device that its sensor has; readings of unknown sensors are left out."""
    known = sensors.select("sensor_id", "part", F.col("type").alias("sensor_type"), "device_id")
    return readings.drop("device_id").join(known, ["sensor_id", "part"]).drop("part")


def shard_match_report(readings: DataFrame, sensors: DataFrame, enriched: DataFrame, shards: int = 4) -> DataFrame:
    """What each shard holds and matched, empty shards included."""
    spark = readings.sparkSession
    heard = readings.select("sensor_id", "part").distinct().select("sensor_id").distinct()
    own = sensors.where("part = 0")
    counts = [
        rows.groupBy("shard").agg(F.count(F.lit(1)).alias(name))
        for name, rows in (("reading_count", readings), ("enriched_count", enriched), ("sensor_count", own),
                           ("silent_count", own.join(heard, "sensor_id", "left_anti")))
    ]
    report = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    for count in counts:
        report = report.join(count, "shard", "left")
    return report.fillna(0)


def colocated_enrichment_job(spark: SparkSession, root: str, shards: int = 4) -> DataFrame:
    """Store both tables sharded by sensor, write the enriched readings shard by shard, and report on the stored tables."""
    use_utc(spark)
    path = new_work_dir(spark, "colocated")
    names = store_colocated(read_table(spark, root, "sensor_readings"), read_table(spark, root, "sensors"), path, shards)
    readings, sensors = map(spark.table, names)
    enriched = colocated_join(readings, sensors)
    enriched.write.partitionBy("shard").parquet(f"{path}/enriched")
    stored = spark.read.schema(enriched.schema).parquet(f"{path}/enriched")
    return shard_match_report(readings, sensors, stored, shards)


COLOCATED_ENRICHMENT_SQL = """
WITH shards AS (SELECT CAST(i AS INTEGER) AS shard FROM range(4) t(i)),
r AS (SELECT CAST(('0x' || substr(md5(sensor_id), 1, 8)) AS UBIGINT) % 4 AS shard, sensor_id IN (SELECT sensor_id FROM sensors) AS known
      FROM sensor_readings),
s AS (SELECT CAST(('0x' || substr(md5(sensor_id), 1, 8)) AS UBIGINT) % 4 AS shard, sensor_id IN (SELECT sensor_id FROM sensor_readings) AS heard
      FROM sensors)
SELECT shard, (SELECT count(*) FROM r WHERE r.shard = x.shard) AS reading_count,
       (SELECT count(*) FROM r WHERE r.shard = x.shard AND known) AS enriched_count,
       (SELECT count(*) FROM s WHERE s.shard = x.shard) AS sensor_count,
       (SELECT count(*) FROM s WHERE s.shard = x.shard AND NOT heard) AS silent_count
FROM shards x
"""
