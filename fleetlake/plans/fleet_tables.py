"""Sensor-fleet table checks, lookups and row-level reports.

Checks (counts, orphans, missing required fields, repeated keys, distinct values) are
anti joins and group-bys, so they run as one scan per table plus a shuffle on the
checked key. Row-level reports (ranks, gaps, newest rows, top rows per group) avoid
windows partitioned by a low-cardinality key: a device or sensor type can hold a large
share of all rows, so ranks come from per-value counts, gaps from range-partitioned
ordering, and per-group tops from a limit applied before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc
from fleetlake.operators.ordering import previous_values, running_sums
from fleetlake.sources.tables import read_table

FLEET_TABLES = ("devices", "sensors", "sensor_readings", "alerts")

# Columns that must be filled in each sensor-fleet table (data-quality rule set).
REQUIRED_FIELDS = {
    "devices": ["device_id"],
    "sensors": ["sensor_id", "device_id"],
    "sensor_readings": ["reading_id", "sensor_id", "reading_time"],
    "alerts": ["alert_id", "device_id", "alert_time"],
}

# The first column of each table, used as the row key in reports.
ROW_KEY = {"devices": "device_id", "sensors": "sensor_id", "sensor_readings": "reading_id", "alerts": "alert_id"}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -------------------------------------------------------------------------- checks


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table (repeated rows count each time)."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


TABLE_COUNTS_SQL = """
SELECT 'devices' AS table_name, count(*) AS row_count FROM devices
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'alerts', count(*) FROM alerts
"""


def avg_value_by_sensor(readings: DataFrame) -> DataFrame:
    """Mean non-NULL value per sensor, sorted by sensor id."""
    return readings.groupBy("sensor_id").agg(F.avg("reading_value").alias("avg_value")).orderBy("sensor_id")


AVG_VALUE_BY_SENSOR_SQL = """
SELECT sensor_id, avg(reading_value) AS avg_value FROM sensor_readings GROUP BY sensor_id ORDER BY sensor_id
"""


def _orphans(child: DataFrame, name: str, key: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
    return (
        child.where(F.col(ref).isNotNull())
        .select(key, ref)
        .join(parents, ref, "left_anti")
        .select(F.lit(name).alias("child_table"), F.col(key).alias("row_key"), F.col(ref).alias("missing_key"))
    )


def orphan_rows(devices: DataFrame, sensors: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (exact text match)."""
    return _union_all([
        _orphans(sensors, "sensors", "sensor_id", "device_id", devices, "device_id"),
        _orphans(readings, "sensor_readings", "reading_id", "sensor_id", sensors, "sensor_id"),
        _orphans(alerts, "alerts", "alert_id", "device_id", devices, "device_id"),
    ])


ORPHAN_ROWS_SQL = """
SELECT 'sensors' AS child_table, s.sensor_id AS row_key, s.device_id AS missing_key FROM sensors s
WHERE s.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = s.device_id)
UNION ALL
SELECT 'sensor_readings', r.reading_id, r.sensor_id FROM sensor_readings r
WHERE r.sensor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
UNION ALL
SELECT 'alerts', a.alert_id, a.device_id FROM alerts a
WHERE a.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = a.device_id)
"""


def null_violations(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per input row and required column that is NULL (empty text is not NULL).

    Each table is scanned once: the failed columns of a row are gathered into an array
    and exploded, so a row missing two columns yields two rows.
    """
    rules = required or REQUIRED_FIELDS
    parts = []
    for name, cols in rules.items():
        df = tables[name]
        failed = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        parts.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(F.lit(name).alias("table_name"), F.col(ROW_KEY[name]).alias("row_key"),
                    F.explode(failed).alias("column_name"))
        )
    return _union_all(parts)


NULL_VIOLATIONS_SQL = """
SELECT 'devices' AS table_name, device_id AS row_key, 'device_id' AS column_name FROM devices WHERE device_id IS NULL
UNION ALL SELECT 'sensors', sensor_id, 'sensor_id' FROM sensors WHERE sensor_id IS NULL
UNION ALL SELECT 'sensors', sensor_id, 'device_id' FROM sensors WHERE device_id IS NULL
UNION ALL SELECT 'sensor_readings', reading_id, 'reading_id' FROM sensor_readings WHERE reading_id IS NULL
UNION ALL SELECT 'sensor_readings', reading_id, 'sensor_id' FROM sensor_readings WHERE sensor_id IS NULL
UNION ALL SELECT 'sensor_readings', reading_id, 'reading_time' FROM sensor_readings WHERE reading_time IS NULL
UNION ALL SELECT 'alerts', alert_id, 'alert_id' FROM alerts WHERE alert_id IS NULL
UNION ALL SELECT 'alerts', alert_id, 'device_id' FROM alerts WHERE device_id IS NULL
UNION ALL SELECT 'alerts', alert_id, 'alert_time' FROM alerts WHERE alert_time IS NULL
"""


def _event_key(events: DataFrame) -> Column:
    """User events have no id: the whole row rendered as text is the key (NULL parts as '')."""
    parts = [
        F.col("user_id").cast("string"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        F.col("type"),
        F.col("payload.ref"),
        F.col("payload.val").cast("string"),
        F.col("payload.ok").cast("string"),
        F.when(F.col("payload").isNull(), F.lit("null")).otherwise(F.lit("")),
    ]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def duplicate_keys(readings: DataFrame, requests: DataFrame, spans: DataFrame, events: DataFrame) -> DataFrame:
    """Key values stored more than once where they should be unique, with their counts."""
    keyed = [
        ("sensor_readings", readings.select(F.col("reading_id").alias("key_value"))),
        ("request_log", requests.select(F.col("request_id").cast("string").alias("key_value"))),
        ("spans", spans.select(F.col("span_id").alias("key_value"))),
    ]
    counted = [(name, df.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))) for name, df in keyed]
    # Grouped by the columns themselves: as text, NULL and '' would look alike.
    same = events.groupBy("user_id", "created_at", "type", "payload").agg(F.count(F.lit(1)).alias("occurrences"))
    counted.append(("user_events", same.select(_event_key(same).alias("key_value"), "occurrences")))
    return _union_all([
        df.where(F.col("occurrences") > 1).select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, df in counted
    ])


DUPLICATE_KEYS_SQL = """
SELECT 'sensor_readings' AS table_name, reading_id AS key_value, count(*) AS occurrences
FROM sensor_readings GROUP BY reading_id HAVING count(*) > 1
UNION ALL SELECT 'request_log', CAST(request_id AS VARCHAR), count(*) FROM request_log GROUP BY request_id HAVING count(*) > 1
UNION ALL SELECT 'spans', span_id, count(*) FROM spans GROUP BY span_id HAVING count(*) > 1
UNION ALL
SELECT 'user_events', any_value(k), count(*) FROM (
  SELECT *, concat_ws('|', coalesce(CAST(user_id AS VARCHAR), ''),
                   coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(type, ''),
                   coalesce(payload.ref, ''), coalesce(CAST(payload.val AS VARCHAR), ''),
                   coalesce(CAST(payload.ok AS VARCHAR), ''),
                   CASE WHEN payload IS NULL THEN 'null' ELSE '' END) AS k
  FROM user_events) GROUP BY user_id, created_at, type, payload HAVING count(*) > 1
"""


def distinct_values(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct values (NULL is one value) of chosen columns with the rows holding each."""
    return _union_all([
        df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(label).alias("column_name"), "value", "row_count")
        for label, df, col in columns
    ])


DISTINCT_VALUES_SQL = """
SELECT 'devices.status' AS column_name, status AS value, count(*) AS row_count FROM devices GROUP BY status
UNION ALL SELECT 'devices.location', location, count(*) FROM devices GROUP BY location
UNION ALL SELECT 'sensors.type', type, count(*) FROM sensors GROUP BY type
"""


def alert_device_counts(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Alerts per device and type with first and last time; unknown devices keep a NULL name.

    Alerts are reduced per (device, type) before the join, so the join sees one row per
    group rather than one per alert.
    """
    per = alerts.groupBy("device_id", "alert_type").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )
    names = devices.select("device_id", F.col("name").alias("device_name"))
    return per.join(names, "device_id", "left").select(
        "device_id", "alert_type", "device_name", "alert_count", "first_alert", "last_alert"
    )


ALERT_DEVICE_COUNTS_SQL = """
SELECT a.device_id, a.alert_type, d.name AS device_name, count(*) AS alert_count,
       min(a.alert_time) AS first_alert, max(a.alert_time) AS last_alert
FROM alerts a LEFT JOIN devices d ON a.device_id = d.device_id
GROUP BY a.device_id, a.alert_type, d.name
"""


# ------------------------------------------------------------------------- lookups


def device_sensor_lookup(devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each device with the sorted array of its (sensor_id, type); empty when none.

    A device's sensors are a small, bounded set (its own hardware), so gathering them
    into one array per device is safe at any fleet size.
    """
    arrays = sensors.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.array_sort(F.collect_list(F.struct("sensor_id", "type"))).alias("sensors")
    )
    empty = F.array().cast("array<struct<sensor_id:string,type:string>>")
    return devices.select("device_id", "name").join(arrays, "device_id", "left").select(
        "device_id", "name", F.coalesce(F.col("sensors"), empty).alias("sensors")
    )


def unwind_sensors(lookup: DataFrame) -> DataFrame:
    """One row per element of each device's sensor array; devices without sensors drop."""
    return lookup.select("device_id", "name", F.explode("sensors").alias("s")).select(
        "device_id", "name", "s.sensor_id", "s.type"
    )


UNWIND_SENSORS_SQL = """
SELECT d.device_id, d.name, s.sensor_id, s.type FROM devices d JOIN sensors s ON d.device_id = s.device_id
"""


# --------------------------------------------------------------------- row reports


def rank_readings(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per device, rank of each non-NULL reading by value both ways (ties share, gaps).

    ``max_rank = 1 + #greater`` and ``min_rank = 1 + #smaller`` are computed on the
    per-(device, value) counts with a skew-safe running sum, then joined back on
    (device, value), a key with many values even inside one busy device.
    """
    vals = readings.where(F.col("reading_value").isNotNull())
    counts = vals.groupBy("device_id", "reading_value").agg(F.count(F.lit(1)).alias("k"))
    cum = running_sums(counts, ["device_id"], ["reading_value"], ["k"], partitions, whole="_total")
    ranks = cum.select(
        "device_id",
        "reading_value",
        (F.col("k_total") - F.col("k_cum") + 1).cast("int").alias("max_rank"),
        (F.col("k_cum") - F.col("k") + 1).cast("int").alias("min_rank"),
    )
    return vals.select("reading_id", "device_id", "reading_value").join(
        ranks, ["device_id", "reading_value"]
    ).select("reading_id", "device_id", "reading_value", "max_rank", "min_rank")


RANK_READINGS_SQL = """
SELECT reading_id, device_id, reading_value,
       CAST(rank() OVER (PARTITION BY device_id ORDER BY reading_value DESC) AS INTEGER) AS max_rank,
       CAST(rank() OVER (PARTITION BY device_id ORDER BY reading_value ASC) AS INTEGER) AS min_rank
FROM sensor_readings WHERE reading_value IS NOT NULL
"""


def reading_gaps(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Previous reading time of the same sensor (by time, then id) and the gap in seconds."""
    base = readings.select("reading_id", "sensor_id", "reading_time")
    prev = previous_values(base, ["sensor_id"], ["reading_time", "reading_id"], ["reading_time"], partitions)
    return prev.select(
        "reading_id", "sensor_id", "reading_time",
        F.col("prev_reading_time").alias("prev_time"),
        ((F.unix_micros("reading_time") - F.unix_micros("prev_reading_time")) / F.lit(1e6)).alias("gap_seconds"),
    )


READING_GAPS_SQL = """
SELECT reading_id, sensor_id, reading_time,
       lag(reading_time) OVER w AS prev_time,
       (epoch_us(reading_time) - epoch_us(lag(reading_time) OVER w)) / 1e6 AS gap_seconds
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id)
"""


def recent_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest readings (ties by greater id), newest first: a top-k, not a sort."""
    return (
        readings.select("reading_id", "sensor_id", "reading_time", "reading_value")
        .orderBy(F.col("reading_time").desc(), F.col("reading_id").desc())
        .limit(n)
    )


RECENT_READINGS_SQL = """
SELECT reading_id, sensor_id, reading_time, reading_value FROM sensor_readings
ORDER BY reading_time DESC, reading_id DESC LIMIT 100
"""


def top_per_group(readings: DataFrame, sensors: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest non-NULL readings per sensor type (ties: earlier, then smaller id).

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle, so each
    task forwards at most ``n`` rows per type and a huge type never lands on one task.
    """
    joined = (
        readings.where(F.col("reading_value").isNotNull())
        .select("reading_id", "sensor_id", "reading_value", "reading_time")
        .join(sensors.select("sensor_id", F.col("type").alias("sensor_type")), "sensor_id")
    )
    w = Window.partitionBy("sensor_type").orderBy(
        F.col("reading_value").desc(), F.col("reading_time").asc(), F.col("reading_id").asc()
    )
    return joined.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "sensor_type", "position", "reading_id", "sensor_id", "reading_value", "reading_time"
    )


TOP_PER_GROUP_SQL = """
SELECT sensor_type, CAST(position AS INTEGER) AS position, reading_id, sensor_id, reading_value, reading_time FROM (
  SELECT s.type AS sensor_type, r.reading_id, r.sensor_id, r.reading_value, r.reading_time,
         row_number() OVER (PARTITION BY s.type ORDER BY r.reading_value DESC, r.reading_time, r.reading_id) AS position
  FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
  WHERE r.reading_value IS NOT NULL
) WHERE position <= 3
"""


def time_range(readings: DataFrame, start, stop=None) -> DataFrame:
    """Readings with ``start <= reading_time`` (and ``< stop`` when given); a pushed filter."""
    cond = F.col("reading_time") >= F.lit(utc(start))
    if stop is not None:
        cond = cond & (F.col("reading_time") < F.lit(utc(stop)))
    return readings.where(cond)


DEFAULT_RANGE = ("2024-02-01 00:00:00", "2024-03-01 00:00:00")

TIME_RANGE_SQL = """
SELECT * FROM sensor_readings
WHERE reading_time >= TIMESTAMP '2024-02-01 00:00:00' AND reading_time < TIMESTAMP '2024-03-01 00:00:00'
"""


def union_tagged(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Alerts and out-of-range readings (value > 100 or < 0) as one tagged event list."""
    a = alerts.select(
        F.lit("alert").alias("source"), "device_id", F.col("alert_time").alias("event_time"),
        F.col("alert_type").alias("detail"),
    )
    s = readings.where((F.col("reading_value") > 100) | (F.col("reading_value") < 0)).select(
        F.lit("spike").alias("source"), "device_id", F.col("reading_time").alias("event_time"),
        F.col("sensor_id").alias("detail"),
    )
    return a.unionByName(s)


UNION_TAGGED_SQL = """
SELECT 'alert' AS source, device_id, alert_time AS event_time, alert_type AS detail FROM alerts
UNION ALL
SELECT 'spike', device_id, reading_time, sensor_id FROM sensor_readings WHERE reading_value > 100 OR reading_value < 0
"""


# -------------------------------------------------------------------------- jobs


def _fleet_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in FLEET_TABLES}


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(_fleet_tables(spark, root))


def avg_value_by_sensor_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_value_by_sensor(read_table(spark, root, "sensor_readings"))


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _fleet_tables(spark, root)
    return orphan_rows(t["devices"], t["sensors"], t["sensor_readings"], t["alerts"])


def null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return null_violations(_fleet_tables(spark, root))


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(*(read_table(spark, root, t) for t in ("sensor_readings", "request_log", "spans", "user_events")))


def distinct_values_job(spark: SparkSession, root: str) -> DataFrame:
    devices, sensors = read_table(spark, root, "devices"), read_table(spark, root, "sensors")
    return distinct_values([
        ("devices.status", devices, "status"),
        ("devices.location", devices, "location"),
        ("sensors.type", sensors, "type"),
    ])


def alert_device_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_device_counts(read_table(spark, root, "alerts"), read_table(spark, root, "devices"))


def device_sensor_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return device_sensor_lookup(read_table(spark, root, "devices"), read_table(spark, root, "sensors"))


def unwind_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    return unwind_sensors(device_sensor_lookup_job(spark, root))


def rank_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_readings(read_table(spark, root, "sensor_readings"))


def reading_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_gaps(read_table(spark, root, "sensor_readings"))


def recent_readings_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return recent_readings(read_table(spark, root, "sensor_readings"), n)


def top_per_group_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return top_per_group(read_table(spark, root, "sensor_readings"), read_table(spark, root, "sensors"), n)


def time_range_job(spark: SparkSession, root: str, start=DEFAULT_RANGE[0], stop=DEFAULT_RANGE[1]) -> DataFrame:
    return time_range(read_table(spark, root, "sensor_readings"), start, stop)


def union_tagged_job(spark: SparkSession, root: str) -> DataFrame:
    return union_tagged(read_table(spark, root, "alerts"), read_table(spark, root, "sensor_readings"))
