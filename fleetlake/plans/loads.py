"""Loads, layouts, exports and snapshots of the raw tables.

Every job here writes. Targets are folders passed in (or fresh folders under the
session's shared work root); a job never deletes anything. Snapshot-style jobs write a
complete new version next to the old one and only then record it as current, so
readers keep seeing the old version until the new one is whole.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc
from fleetlake.operators.ordering import positions
from fleetlake.schemas import REQUIRED, SENSOR_READINGS, USER_EVENTS
from fleetlake.session import new_work_dir
from fleetlake.sources import formats, generate
from fleetlake.sources.tables import read_table

FLEET_TABLES = ("devices", "sensors", "sensor_readings", "alerts")
DEFAULT_AS_OF = "2024-03-25 12:00:00"


def month_of(c: str) -> F.Column:
    """year * 100 + month of a UTC timestamp, as an int (e.g. 202401)."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


# --------------------------------------------------------------------------- loads


def _first_missing(cols: list[str]) -> F.Column:
    expr = None
    for c in cols:
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else expr.when(F.col(c).isNull(), F.lit(c))
    return expr


def iot_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append the four raw fleet tables to typed tables under ``target``.

    Rows missing a required field go to ``target/quarantine`` with the table name and
    the first failed column, as JSON text of the row. Readings are appended partitioned
    by month of reading_time, each task writing one range of time and so few files.
    Counts come from one aggregate over each input.
    """
    reports = []
    for name in FLEET_TABLES:
        df = read_table(spark, root, name)
        failed = _first_missing(REQUIRED[name])
        tagged = df.withColumn("_failed", failed)
        good = tagged.where(F.col("_failed").isNull()).drop("_failed")
        if name == "sensor_readings":
            laid = good.withColumn("month", month_of("reading_time")).repartitionByRange("month", "reading_time")
            laid.write.mode("append").partitionBy("month").parquet(f"{target}/{name}")
        else:
            good.write.mode("append").parquet(f"{target}/{name}")
        bad = tagged.where(F.col("_failed").isNotNull())
        bad.select(
            F.lit(name).alias("table_name"), F.col("_failed").alias("failed_column"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        ).write.mode("append").parquet(f"{target}/quarantine")
        counts = tagged.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count(F.col("_failed")).alias("rows_quarantined")
        ).first()
        reports.append((name, counts["rows_in"], counts["rows_in"] - counts["rows_quarantined"],
                        counts["rows_quarantined"]))
    return spark.createDataFrame(
        reports, "table_name string, rows_in bigint, rows_loaded bigint, rows_quarantined bigint"
    )


def segment_ingest(events: DataFrame, target: str) -> DataFrame:
    """User events as day segments: minute-truncated time (epoch for NULL), flat dimensions."""
    epoch = F.timestamp_micros(F.lit(0))
    event_time = F.date_trunc("minute", F.coalesce(F.col("created_at"), epoch))
    rows = events.select(
        event_time.alias("event_time"), "user_id", "type",
        F.col("payload.ref").alias("ref"), F.col("payload.val").alias("val"), F.col("payload.ok").alias("ok"),
    ).withColumn("segment_day", F.to_date("event_time"))
    rows.repartitionByRange("segment_day", "event_time").write.mode("errorifexists").partitionBy("segment_day").parquet(target)
    back = events.sparkSession.read.schema(rows.schema).parquet(target)
    return back.select("event_time", "user_id", "type", "ref", "val", "ok", "segment_day")


SEGMENT_INGEST_SQL = """
SELECT date_trunc('minute', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS event_time, user_id, type,
       payload.ref AS ref, payload.val AS val, payload.ok AS ok,
       CAST(date_trunc('minute', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS DATE) AS segment_day
FROM user_events
"""


def event_document_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append user events, nested payload intact, to a document table; report rate aside.

    The report (rows inserted, seconds, rows per second) is appended to
    ``target/_load_report`` as JSON lines.
    """
    events = spark.read.schema(USER_EVENTS).parquet(f"{root.rstrip('/')}/user_events.parquet")
    start, written = time.perf_counter(), Observation()
    events.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{target}/documents")
    seconds = time.perf_counter() - start
    docs = spark.read.schema(USER_EVENTS).parquet(f"{target}/documents")
    total = written.get["rows"]
    report = {"inserted": total, "seconds": round(seconds, 3), "rows_per_second": round(total / max(seconds, 1e-9), 1)}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("append").text(f"{target}/_load_report")
    return docs


def delimited_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load headerless tab-separated readings into a typed table, all or nothing.

    The append job reads with FAILFAST: one malformed line fails the job, and the
    failed job commits no file, so the target keeps its previous content.
    """
    rows = formats.read_delimited(spark, source, SENSOR_READINGS)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(SENSOR_READINGS).parquet(target)


def points_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse line-protocol text files into a long points table; rejects go aside."""
    points, rejects = formats.parse_points(spark.read.text(source).withColumnRenamed("value", "line"))
    rejects.write.mode("append").parquet(f"{target}/rejects")
    points.write.mode("append").parquet(f"{target}/points")
    return spark.read.parquet(f"{target}/points")


# ------------------------------------------------------------------------- exports


READING_COLUMNS = ["reading_id", "sensor_id", "device_id", "reading_time", "reading_value", "ingested_at"]


def csv_export(readings: DataFrame, target: str) -> DataFrame:
    """Write readings as CSV files with a header; return the data lines of the files."""
    formats.write_csv(readings.select(*READING_COLUMNS), target)
    header = ",".join(READING_COLUMNS)
    lines = readings.sparkSession.read.text(target)
    return lines.where(F.col("value") != header).select(F.col("value").alias("line"))


def points_export(readings: DataFrame, target: str) -> DataFrame:
    """Write one line-protocol point per reading with a value as text files; return the lines."""
    pts = formats.to_points(readings, "sensor_readings", ["sensor_id", "device_id"], "reading_value", "reading_time", "value")
    pts.write.mode("errorifexists").text(target)
    return readings.sparkSession.read.text(target).select(F.col("value").alias("line"))


#: Tags, text fields and time of the fleet's metadata points, per table. Fields in the last set are left out when empty.
METADATA_POINTS = {
    "devices": (["device_id"], ["location", "name", "status"], None, {"location"}),
    "sensors": (["device_id", "sensor_id"], ["type"], None, set()),
    "alerts": (["device_id"], ["alert_type", "description"], "alert_time", set()),
}


def metadata_points_export(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write devices, sensors and alerts as line-protocol text, one folder per measurement; return the lines.

    A text field may hold line breaks, so the lines returned are those written, not text read back line by line.
    """
    every = None
    for name, (tags, fields, time_column, omit_empty) in METADATA_POINTS.items():
        points = formats.to_text_points(tables[name], name, tags, fields, time_column, omit_empty)
        points.write.mode("errorifexists").text(f"{target}/{name}")
        points = points.select(F.lit(name).alias("measurement"), "line")
        every = points if every is None else every.unionByName(points)
    return every


METADATA_POINTS_EXPORT_SQL = r"""
WITH parts AS (
  SELECT 'devices' AS measurement, nullif(device_id, '') AS device, NULL AS sensor, '' AS ns,
         [('location', nullif(location, '')), ('name', name), ('status', status)] AS fields FROM devices
  UNION ALL SELECT 'sensors', nullif(device_id, ''), nullif(sensor_id, ''), '', [('type', type)] FROM sensors
  UNION ALL SELECT 'alerts', nullif(device_id, ''), NULL, ' ' || epoch_ns(alert_time),
         [('alert_type', alert_type), ('description', description)] FROM alerts
), shown AS (
  SELECT *, [f[1] || '="' || regexp_replace(f[2], '(["\\])', '\\\1', 'g') || '"' FOR f IN fields IF f[2] IS NOT NULL] AS texts FROM parts
)
SELECT measurement, measurement || coalesce(',device_id=' || regexp_replace(device, '([, =\\])', '\\\1', 'g'), '')
       || coalesce(',sensor_id=' || regexp_replace(sensor, '([, =\\])', '\\\1', 'g'), '')
       || ' ' || array_to_string(texts, ',') || ns AS line
FROM shown WHERE len(texts) > 0
"""


# ------------------------------------------------------------------------- layouts


def time_partitioned_write(readings: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Readings in monthly partitions, rows in files ordered by device, sensor and time.

    Range partitioning on (month, device, sensor, time) gives each task one slice of
    the order, so a busy month is written by many tasks, each file already sorted; the
    writer's own sort by month is satisfied by the sort within partitions.
    """
    spark = readings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["month", "device_id", "sensor_id", "reading_time"]
    laid = readings.withColumn("month", month_of("reading_time")).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    laid.write.mode("errorifexists").partitionBy("month").parquet(target)
    back = spark.read.schema(laid.schema).parquet(target)
    return back.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("reading_time").alias("min_time"),
        F.max("reading_time").alias("max_time"),
    )


TIME_PARTITIONED_WRITE_SQL = """
SELECT CAST(year(reading_time) * 100 + month(reading_time) AS INTEGER) AS month, count(*) AS row_count,
       min(reading_time) AS min_time, max(reading_time) AS max_time
FROM sensor_readings GROUP BY 1
"""


def shard_of(c: str, n: int) -> F.Column:
    """First 8 hex digits of the lowercase MD5 of the text, unsigned, modulo ``n``."""
    return F.pmod(F.conv(F.substring(F.md5(F.col(c)), 1, 8), 16, 10).cast("long"), F.lit(n)).cast("int")


#: Rows that one task writes to a shard.
SHARD_TASK_ROWS = 5_000_000
#: Columns of stored sensor data.
SHARDED = "id long, sensor_id string, timestamp timestamp, value double, shard int"


def sensor_shard_load(readings: DataFrame, target: str, shards: int = 32, partitions: int | None = None) -> DataFrame:
    """Readings as serially numbered sensor data, written distributed by sensor shard.

    Ids are consecutive in (reading_time, reading_id) order, computed with a range-tagged
    running count, so no task numbers the whole table.
    """
    data = readings.select(
        "sensor_id", F.col("reading_time").alias("timestamp"), F.col("reading_value").alias("value"), "reading_id",
        F.col("reading_time"),
    )
    numbered = positions(data, ["reading_time", "reading_id"], name="id", partitions=partitions)
    rows = numbered.select(
        F.col("id").cast("long").alias("id"), "sensor_id", "timestamp", "value", shard_of("sensor_id", shards).alias("shard")
    )
    # Ids without gaps cut every shard into parts of bounded size, however many rows there are.
    part = F.expr(f"id div {SHARD_TASK_ROWS * shards}")
    rows.repartition("shard", part).write.mode("errorifexists").partitionBy("shard").parquet(target)
    back = read_shards(readings.sparkSession, target)
    per = back.groupBy("shard").agg(F.count(F.lit(1)).alias("row_count"))
    total = back.count()
    return per.select(F.col("shard").cast("int"), "row_count", (F.col("row_count") / F.lit(float(max(total, 1)))).alias("share"))


def read_shards(spark: SparkSession, target: str) -> DataFrame:
    """Sensor data that ``sensor_shard_load`` wrote."""
    return spark.read.schema(SHARDED).parquet(target)


SENSOR_SHARD_LOAD_SQL = """
SELECT CAST(CAST(('0x' || substr(md5(sensor_id), 1, 8)) AS UBIGINT) % 32 AS INTEGER) AS shard, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM sensor_readings) AS share
FROM sensor_readings GROUP BY 1
"""


def shard_distribution(sharded: DataFrame, shards: int = 32) -> DataFrame:
    """Rows, distinct sensors and size against the largest shard, for every shard of a stored table; empty ones included."""
    per = sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("sensor_id").alias("sensor_count")
    )
    every = sharded.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    largest = F.max("row_count").over(Window.partitionBy())  # one row per shard
    return every.join(per, "shard", "left").fillna(0, ["row_count", "sensor_count"]).select(
        "shard", "row_count", "sensor_count", (F.col("row_count") / F.nullif(largest, F.lit(0))).alias("share_of_largest")
    )


def shard_distribution_job(spark: SparkSession, root: str, shards: int = 32) -> DataFrame:
    """Load the readings into shards and report on the stored table."""
    target = new_work_dir(spark, "shard_distribution")
    sensor_shard_load(read_table(spark, root, "sensor_readings"), target, shards)
    return shard_distribution(read_shards(spark, target), shards)


SHARD_DISTRIBUTION_SQL = """
WITH r AS (SELECT CAST(('0x' || substr(md5(sensor_id), 1, 8)) AS UBIGINT) % 32 AS shard, sensor_id FROM sensor_readings),
p AS (SELECT CAST(i AS INTEGER) AS shard, count(sensor_id) AS row_count, count(DISTINCT sensor_id) AS sensor_count
      FROM range(32) t(i) LEFT JOIN r ON r.shard = i GROUP BY 1)
SELECT *, row_count / nullif(max(row_count) OVER (), 0) AS share_of_largest FROM p
"""


# ----------------------------------------------------------------------- snapshots


def _write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write a new complete version, then add its name to ``_versions``.

    Names order by time and earlier ones stay, so a reader finds a complete snapshot at any moment.
    """
    version = f"{table_dir}/v-{time.strftime('%Y%m%d%H%M%S')}-{int(time.time_ns() % 1_000_000_000):09d}"
    df.write.mode("errorifexists").parquet(version)
    df.sparkSession.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
        f"{table_dir}/_versions"
    )
    return version


def current_snapshot(spark: SparkSession, table_dir: str) -> str:
    """Folder of the newest complete version."""
    return spark.read.text(f"{table_dir}/_versions").agg(F.max("value")).first()[0]


def last_write() -> F.Column:
    """Aggregate: the reading, as a struct, that arrived last; of several, the one with the greatest id."""
    return F.max(F.struct("ingested_at", "reading_id", *[c for c in READING_COLUMNS if c not in ("ingested_at", "reading_id")]))


def reading_upsert(readings: DataFrame, target: str) -> DataFrame:
    """One reading per (sensor, time): latest ingested_at wins, then greatest reading_id.

    A ``max`` over a struct led by the ordering picks the winner with map-side partial
    aggregation; the key has as many values as there are readings, so it never skews.
    """
    kept = readings.groupBy("sensor_id", "reading_time").agg(last_write().alias("w")).select("w.*").select(*READING_COLUMNS)
    version = _write_snapshot(kept, target)
    return readings.sparkSession.read.parquet(version)


READING_UPSERT_SQL = """
SELECT arg_max(reading_id, (ingested_at, reading_id)) AS reading_id, sensor_id,
       arg_max(device_id, (ingested_at, reading_id)) AS device_id, reading_time,
       arg_max_null(reading_value, (ingested_at, reading_id)) AS reading_value, max(ingested_at) AS ingested_at
FROM sensor_readings GROUP BY sensor_id, reading_time
"""


def retention_expire(
    readings: DataFrame, alerts: DataFrame, target: str, as_of=DEFAULT_AS_OF,
    keep_readings_days: int = 365, keep_alerts_days: int = 90,
) -> DataFrame:
    """Keep rows inside their retention period before ``as_of`` (0 days keeps all).

    Kept rows of each table are written as a new snapshot; counts come from one
    aggregate per table.
    """
    end = utc(as_of)
    out = []
    for name, df, col, days in (
        ("sensor_readings", readings, "reading_time", keep_readings_days),
        ("alerts", alerts, "alert_time", keep_alerts_days),
    ):
        keep = F.lit(True) if not days else (F.col(col).isNull() | (F.col(col) >= F.lit(end - dt.timedelta(days=days))))
        flagged = df.withColumn("_keep", keep)
        _write_snapshot(flagged.where("_keep").drop("_keep"), f"{target}/{name}")
        c = flagged.agg(F.count(F.lit(1)).alias("b"), F.count(F.when(F.col("_keep"), 1)).alias("a")).first()
        out.append((name, c["b"], c["a"], c["b"] - c["a"]))
    return readings.sparkSession.createDataFrame(
        out, "table_name string, rows_before bigint, rows_after bigint, rows_dropped bigint"
    )


RETENTION_EXPIRE_SQL = """
SELECT 'sensor_readings' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE reading_time >= TIMESTAMPTZ '2024-03-25 12:00:00+00' - INTERVAL 365 DAY) AS rows_after,
       count(*) FILTER (WHERE NOT (reading_time >= TIMESTAMPTZ '2024-03-25 12:00:00+00' - INTERVAL 365 DAY)) AS rows_dropped
FROM sensor_readings
UNION ALL
SELECT 'alerts', count(*),
       count(*) FILTER (WHERE alert_time IS NULL OR alert_time >= TIMESTAMPTZ '2024-03-25 12:00:00+00' - INTERVAL 90 DAY),
       count(*) FILTER (WHERE alert_time < TIMESTAMPTZ '2024-03-25 12:00:00+00' - INTERVAL 90 DAY)
FROM alerts
"""


# ----------------------------------------------------------------------- user docs


def find_documents(events: DataFrame, event_type: str = "purchase", min_val: float = 50.0) -> DataFrame:
    """Events of one exact type whose payload is ok and whose value reaches ``min_val``."""
    cond = (F.col("type") == event_type) & (F.col("payload.ok") == F.lit(True)) & (F.col("payload.val") >= min_val)
    return events.where(F.coalesce(cond, F.lit(False))).select("user_id", "created_at", F.col("payload.ref").alias("ref"))


FIND_DOCUMENTS_SQL = """
SELECT user_id, created_at, payload.ref AS ref FROM user_events
WHERE type = 'purchase' AND payload.ok AND payload.val >= 50.0
"""


def sql_query(spark: SparkSession, root: str, query: str, args: dict | None = None) -> DataFrame:
    """Run parameterized SQL (``:name`` markers) over the fleet tables as temporary views."""
    for name in FLEET_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


DEFAULT_SQL = """
SELECT d.device_id, d.name, count(*) AS readings, avg(r.reading_value) AS avg_value
FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id JOIN devices d ON s.device_id = d.device_id
WHERE r.reading_time >= :start
GROUP BY d.device_id, d.name
"""

SQL_QUERY_SQL = """
SELECT d.device_id, d.name, count(*) AS readings, avg(r.reading_value) AS avg_value
FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id JOIN devices d ON s.device_id = d.device_id
WHERE r.reading_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY d.device_id, d.name
"""


# -------------------------------------------------------------------------- jobs


def iot_load_job(spark: SparkSession, root: str) -> DataFrame:
    return iot_load(spark, root, new_work_dir(spark, "iot_load"))


def segment_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_ingest(read_table(spark, root, "user_events"), new_work_dir(spark, "segments"))


def event_document_load_job(spark: SparkSession, root: str) -> DataFrame:
    return event_document_load(spark, root, new_work_dir(spark, "event_documents"))


def csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_export(read_table(spark, root, "sensor_readings"), new_work_dir(spark, "csv_export"))


def points_export_job(spark: SparkSession, root: str) -> DataFrame:
    return points_export(read_table(spark, root, "sensor_readings"), new_work_dir(spark, "points_export"))


def metadata_points_export_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name in METADATA_POINTS}
    return metadata_points_export(tables, new_work_dir(spark, "metadata_points"))


def time_partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    return time_partitioned_write(read_table(spark, root, "sensor_readings"), new_work_dir(spark, "readings_by_month"))


def sensor_shard_load_job(spark: SparkSession, root: str, shards: int = 32) -> DataFrame:
    return sensor_shard_load(read_table(spark, root, "sensor_readings"), new_work_dir(spark, "sensor_shards"), shards)


def reading_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_upsert(read_table(spark, root, "sensor_readings"), new_work_dir(spark, "readings_upserted"))


def retention_expire_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return retention_expire(
        read_table(spark, root, "sensor_readings"), read_table(spark, root, "alerts"),
        new_work_dir(spark, "retention"), as_of,
    )


def find_documents_job(spark: SparkSession, root: str, event_type: str = "purchase", min_val: float = 50.0):
    return find_documents(read_table(spark, root, "user_events"), event_type, min_val)


def sql_query_job(spark: SparkSession, root: str) -> DataFrame:
    return sql_query(spark, root, DEFAULT_SQL, {"start": utc("2024-03-01")})


def generate_iot_tables_job(spark: SparkSession, root: str, copies: int = 4, seed: int = 7) -> DataFrame:
    """The fleet under ``root`` scaled to ``copies`` times its size, written as new tables."""
    tables = generate.scale_fleet(*[read_table(spark, root, n) for n in generate.FLEET_TABLES], copies, seed)
    return generate.write_fleet(tables, new_work_dir(spark, "generated_fleet"))
