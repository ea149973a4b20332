"""Layouts that split large tables: readings by quarter hour, events by key range, and shards placed on nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import bucket_start
from fleetlake.plans.loads import shard_of
from fleetlake.schemas import SENSOR_READINGS, USER_EVENTS
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table

CHUNK_SECONDS = 15 * 60
SENSOR_PARTS = 10


def write_chunks(readings: DataFrame, target: str) -> None:
    """Store readings by quarter-hour chunk and sensor part: one folder per day, rows ordered by chunk and part.

    Each file covers a narrow range of chunks, so reading some chunks skips all other files and row groups, while the number
    of folders stays small. Ranges split a busy day or chunk over several files.
    """
    order = ["chunk_start", "sensor_part", "sensor_id", "reading_time"]
    chunked = readings.select(
        "*", bucket_start("reading_time", CHUNK_SECONDS).alias("chunk_start"), shard_of("sensor_id", SENSOR_PARTS).alias("sensor_part")
    )
    laid = chunked.repartitionByRange(*order).withColumn("day", F.to_date("chunk_start")).sortWithinPartitions("day", *order)
    laid.write.mode("errorifexists").partitionBy("day").parquet(target)


def read_chunks(spark: SparkSession, target: str) -> DataFrame:
    """The stored readings with ``day``, ``chunk_start`` and ``sensor_part`` to filter by."""
    schema = f"{SENSOR_READINGS.toDDL()}, chunk_start timestamp, sensor_part int, day date"
    return spark.read.schema(schema).parquet(target)


def chunk_report(chunks: DataFrame) -> DataFrame:
    """Rows and distinct sensors of every chunk that holds readings."""
    return chunks.groupBy("chunk_start", "sensor_part").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("sensor_id").alias("sensor_count")
    )


READING_CHUNK_LAYOUT_SQL = """
SELECT to_timestamp(floor(epoch_us(reading_time) / 900000000) * 900) AS chunk_start,
       CAST(CAST(('0x' || substr(md5(sensor_id), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS sensor_part,
       count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count
FROM sensor_readings GROUP BY 1, 2
"""

#: The two halves of the hash space, named by the bound that each has.
LOWER, UPPER = "-80", "80-"


def write_key_ranges(events: DataFrame, target: str) -> None:
    """Store events in two shards by the MD5 of their user, each user's events in time order.

    A user's events follow each other within a file and from one file to the next, so a very busy user spans several files.
    """
    key_hash = F.md5(F.col("user_id").cast("string"))
    order = ["shard", "user_id", "created_at"]
    sharded = events.withColumn("shard", F.when(key_hash < "8", LOWER).otherwise(UPPER))
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("shard").parquet(target)


def read_key_ranges(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{USER_EVENTS.toDDL()}, shard string").parquet(target)


def key_range_report(sharded: DataFrame) -> DataFrame:
    """Events and distinct users of both shards, also of an empty one."""
    found = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("user_count"))
    both = sharded.sparkSession.range(1).select(F.explode(F.array(F.lit(LOWER), F.lit(UPPER))).alias("shard"))
    return both.join(found, "shard", "left").fillna(0, ["row_count", "user_count"])


KEYRANGE_EVENT_LOAD_SQL = """
SELECT s.shard, count(e.user_id) AS row_count, count(DISTINCT e.user_id) AS user_count
FROM (VALUES ('-80'), ('80-')) s(shard) LEFT JOIN user_events e
  ON s.shard = CASE WHEN md5(CAST(e.user_id AS VARCHAR)) < '8' THEN '-80' ELSE '80-' END
GROUP BY s.shard
"""


def node_distribution(shards: DataFrame, placement: DataFrame) -> DataFrame:
    """Shards and rows that each node holds.

    ``shards`` has one row per ``shard`` with its ``row_count``; ``placement`` has a row for each ``shard`` and ``node`` that
    keeps a copy of it. Every copy counts. Placed shards without rows count as empty.
    """
    held = placement.join(shards.select("shard", "row_count"), "shard", "left").groupBy("node").agg(
        F.count(F.lit(1)).alias("shard_count"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy())  # one row per node
    return held.select("node", "shard_count", "row_count", F.try_divide("row_count", total).alias("share"))


# -------------------------------------------------------------------------- jobs


def reading_chunk_layout_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_work_dir(spark, "reading_chunks")
    write_chunks(read_table(spark, root, "sensor_readings"), target)
    return chunk_report(read_chunks(spark, target))


def keyrange_event_load_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_work_dir(spark, "event_key_ranges")
    write_key_ranges(read_table(spark, root, "user_events"), target)
    return key_range_report(read_key_ranges(spark, target))
