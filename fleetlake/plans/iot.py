"""Sensor-fleet analytics: daily averages, rollups, extremes and reading gaps.

The fact table is ``sensor_readings``; ``sensors`` maps a sensor to its device and
``devices`` carries names and status. Three families of questions are answered, each
in the variants users rely on, because the variants differ in cutoffs, ties and labels:

* daily averages per device (from raw readings, from a rollup of partials, all-time,
  since an instant, and in tumbling windows),
* extreme readings per device (all ties once, all ties as a union, exactly one each),
* time between readings per sensor (exact, whole-second, and across a sensor subset).

Plans aggregate before they join wherever the result allows it: readings are reduced
to per-sensor partials first, so the join to ``sensors`` sees one row per sensor and
day instead of one per reading, and a device holding a large share of the readings is
absorbed by map-side partial aggregation instead of landing on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc
from fleetlake.operators.ordering import previous_values
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table

# Default cutoff of the time-bounded queries: a midday instant, so rows after it exist.
DEFAULT_AS_OF = "2024-03-25 12:00:00"
# Default arrival cutoff splitting readings into an existing rollup and a new batch.
DEFAULT_MERGE_CUTOFF = "2024-03-01 00:00:00"


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _sensor_dim(sensors: DataFrame) -> DataFrame:
    return sensors.select("sensor_id", "device_id", F.col("type").alias("sensor_type"))


def _device_dim(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", F.col("name").alias("device_name"), "location", "status")


# --------------------------------------------------------------------------- joins


def enrich_readings(readings: DataFrame, sensors: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings with their sensor's type and device's name, location and status.

    Inner joins: readings of unregistered sensors, and sensors naming unknown devices,
    drop out. The device comes from the sensor. Catalyst broadcasts the dimension tables
    while their measured size is under the broadcast threshold and sort-merges otherwise.
    """
    r = readings.select("reading_id", "sensor_id", "reading_time", "reading_value")
    return (
        r.join(_sensor_dim(sensors), "sensor_id")
        .join(_device_dim(devices), "device_id")
        .select(
            "reading_id", "sensor_id", "device_id", "reading_time", "reading_value",
            "sensor_type", "device_name", "location", "status",
        )
    )


ENRICH_READINGS_SQL = """
SELECT r.reading_id, r.sensor_id, s.device_id, r.reading_time, r.reading_value,
       s.type AS sensor_type, d.name AS device_name, d.location, d.status
FROM sensor_readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
JOIN devices d ON s.device_id = d.device_id
"""


# ------------------------------------------------------------------ daily averages


def _sensor_day_partials(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: count and sum of non-NULL values (mergeable partials)."""
    return readings.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(
        F.count("reading_value").alias("n"), F.sum("reading_value").alias("s")
    )


def _avg_from_partials(n: str = "n", s: str = "s") -> Column:
    total = F.sum(n)
    return F.when(total > 0, F.sum(s) / total)


def daily_device_avg(
    readings: DataFrame,
    sensors: DataFrame,
    devices: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """Average reading per device and UTC day from midnight of ``as_of - days`` on.

    There is no upper bound, so readings after ``as_of`` count. The cutoff reaches the
    Parquet scan as a pushed filter; readings are reduced per sensor and day before the
    joins.
    """
    start = dt.datetime.combine((utc(as_of) - dt.timedelta(days=days)).date(), dt.time(), dt.UTC)
    part = _sensor_day_partials(readings.where(F.col("reading_time") >= F.lit(start)))
    return (
        part.join(sensors.select("sensor_id", "device_id"), "sensor_id")
        .join(devices.select("device_id", F.col("name").alias("device_name"), "status"), "device_id")
        .groupBy("device_id", "device_name", "status", "day")
        .agg(_avg_from_partials().alias("avg_reading"))
    )


DAILY_DEVICE_AVG_SQL = """
SELECT d.device_id, d.name AS device_name, d.status,
       CAST(r.reading_time AS DATE) AS day, avg(r.reading_value) AS avg_reading
FROM sensor_readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
JOIN devices d ON s.device_id = d.device_id
WHERE r.reading_time >= CAST(CAST(TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 7 DAY AS DATE) AS TIMESTAMP)
GROUP BY d.device_id, d.name, d.status, CAST(r.reading_time AS DATE)
"""


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Mergeable partials per device (the reading's own) and UTC day, over all readings."""
    return readings.groupBy("device_id", F.to_date("reading_time").alias("day")).agg(
        F.count("reading_value").alias("reading_count"),
        F.sum("reading_value").alias("value_sum"),
    )


DAILY_ROLLUP_SQL = """
SELECT device_id, CAST(reading_time AS DATE) AS day,
       CAST(count(reading_value) AS BIGINT) AS reading_count, sum(reading_value) AS value_sum
FROM sensor_readings
GROUP BY device_id, CAST(reading_time AS DATE)
"""


def rollup_merge(rollup: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Fold new (or late) readings into an existing rollup without rescanning history."""
    return add_rollups(rollup, daily_rollup(new_readings))


def add_rollups(first: DataFrame, second: DataFrame) -> DataFrame:
    """One rollup of the readings of both."""
    merged = first.select("device_id", "day", "reading_count", "value_sum").unionByName(second)
    return merged.groupBy("device_id", "day").agg(
        F.sum("reading_count").cast("long").alias("reading_count"),
        F.sum("value_sum").alias("value_sum"),
    )


def daily_device_avg_from_rollup(
    rollup: DataFrame,
    devices: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """The daily per-device average answered from rollup partials, not raw readings."""
    first_day = (utc(as_of) - dt.timedelta(days=days)).date()
    return (
        rollup.where(F.col("day") >= F.lit(first_day))
        .groupBy("device_id", "day")
        .agg(_avg_from_partials("reading_count", "value_sum").alias("avg_reading"))
        .join(devices.select("device_id", F.col("name").alias("device_name"), "status"), "device_id")
        .select("device_id", "device_name", "status", "day", "avg_reading")
    )


DAILY_DEVICE_AVG_FROM_ROLLUP_SQL = """
WITH rollup AS (
  SELECT device_id, CAST(reading_time AS DATE) AS day,
         count(reading_value) AS reading_count, sum(reading_value) AS value_sum
  FROM sensor_readings GROUP BY 1, 2
)
SELECT r.device_id, d.name AS device_name, d.status, r.day,
       CASE WHEN sum(r.reading_count) > 0 THEN sum(r.value_sum) / sum(r.reading_count) END AS avg_reading
FROM rollup r JOIN devices d ON r.device_id = d.device_id
WHERE r.day >= CAST(TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 7 DAY AS DATE)
GROUP BY r.device_id, d.name, d.status, r.day
"""


def daily_device_avg_all_time(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Average per device (the sensor's) and UTC day over all history; no device attributes."""
    return (
        _sensor_day_partials(readings)
        .join(sensors.select("sensor_id", "device_id"), "sensor_id")
        .groupBy("device_id", "day")
        .agg(_avg_from_partials().alias("avg_value"))
    )


DAILY_DEVICE_AVG_ALL_TIME_SQL = """
SELECT s.device_id, CAST(r.reading_time AS DATE) AS day, avg(r.reading_value) AS avg_value
FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
GROUP BY s.device_id, CAST(r.reading_time AS DATE)
"""


def daily_device_avg_rolling(
    readings: DataFrame,
    sensors: DataFrame,
    devices: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """As :func:`daily_device_avg`, but from the instant ``as_of - days``; day as text."""
    start = utc(as_of) - dt.timedelta(days=days)
    part = _sensor_day_partials(readings.where(F.col("reading_time") >= F.lit(start)))
    return (
        part.join(sensors.select("sensor_id", "device_id"), "sensor_id")
        .join(devices.select("device_id", F.col("name").alias("device_name"), "status"), "device_id")
        .groupBy("device_id", "device_name", "status", "day")
        .agg(_avg_from_partials().alias("avg_reading"))
        .select(
            "device_id", "device_name", "status",
            F.date_format("day", "yyyy-MM-dd").alias("day"), "avg_reading",
        )
    )


DAILY_DEVICE_AVG_ROLLING_SQL = """
SELECT d.device_id, d.name AS device_name, d.status,
       strftime(CAST(r.reading_time AS DATE), '%Y-%m-%d') AS day, avg(r.reading_value) AS avg_reading
FROM sensor_readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
JOIN devices d ON s.device_id = d.device_id
WHERE r.reading_time >= TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 7 DAY
GROUP BY d.device_id, d.name, d.status, CAST(r.reading_time AS DATE)
"""


def device_window_mean(
    readings: DataFrame,
    devices: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
    every: str = "1 day",
) -> DataFrame:
    """Tumbling-window mean per device over ``[as_of - days, as_of)``.

    Windows are aligned to the Unix epoch, labelled by their end clipped to ``as_of``;
    windows without a non-NULL value are omitted.
    """
    end = utc(as_of)
    start = end - dt.timedelta(days=days)
    win = (
        readings.where((F.col("reading_time") >= F.lit(start)) & (F.col("reading_time") < F.lit(end)))
        .groupBy("device_id", F.window("reading_time", every).alias("w"))
        .agg(F.avg("reading_value").alias("mean_value"))
        .where(F.col("mean_value").isNotNull())
        .select("device_id", F.least(F.col("w.end"), F.lit(end)).alias("window_end"), "mean_value")
    )
    return win.join(_device_dim(devices), "device_id").select(
        "device_id", "device_name", "location", "status", "window_end", "mean_value"
    )


DEVICE_WINDOW_MEAN_SQL = """
WITH w AS (
  SELECT device_id,
         to_timestamp((floor(epoch_us(reading_time) / 86400000000) + 1) * 86400) AS wend,
         avg(reading_value) AS mean_value
  FROM sensor_readings
  WHERE reading_time >= TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 7 DAY
    AND reading_time < TIMESTAMP '2024-03-25 12:00:00'
  GROUP BY 1, 2
)
SELECT w.device_id, d.name AS device_name, d.location, d.status,
       least(w.wend, TIMESTAMPTZ '2024-03-25 12:00:00+00') AS window_end, w.mean_value
FROM w JOIN devices d ON w.device_id = d.device_id
WHERE w.mean_value IS NOT NULL
"""


# ------------------------------------------------------------------------ extremes


def _extremes(readings: DataFrame, sensors: DataFrame, devices: DataFrame, both: bool) -> DataFrame:
    """Readings equal to their device's maximum or minimum.

    Each sensor's extremes come first, so only one row a sensor is joined to its device. The readings are then
    met on sensor and value by the few rows that hold a device's extreme.
    """
    values = readings.where(F.col("reading_value").isNotNull()).select("sensor_id", "reading_time", "reading_value")
    per_sensor = values.groupBy("sensor_id").agg(F.max("reading_value").alias("hi"), F.min("reading_value").alias("lo"))
    placed = per_sensor.join(_sensor_dim(sensors), "sensor_id")
    bounds = placed.groupBy("device_id").agg(F.max("hi").alias("top"), F.min("lo").alias("bottom"))
    ends = placed.join(bounds, "device_id").join(
        devices.select("device_id", F.col("name").alias("device_name")), "device_id")
    lowest = F.col("lo") == F.col("bottom")
    if not both:
        lowest &= F.col("bottom") != F.col("top")

    def end(value: str, kind: str) -> Column:
        return F.struct(F.col(value).alias("reading_value"), F.lit(kind).alias("extreme_type"))

    found = F.filter(F.array(
        F.when(F.col("hi") == F.col("top"), end("top", "MAX")), F.when(lowest, end("bottom", "MIN"))), lambda e: e.isNotNull())
    targets = ends.select("sensor_id", "device_id", "device_name", "sensor_type", F.explode(found).alias("e")).select("*", "e.*").drop("e")
    return values.join(targets, ["sensor_id", "reading_value"]).select(
        "device_id", "device_name", "sensor_id", "sensor_type", "reading_value", "reading_time", "extreme_type")


def device_extremes_ranked(readings: DataFrame, sensors: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading tied for its device's max or min; a reading that is both is one MAX row."""
    return _extremes(readings, sensors, devices, both=False)


def device_extremes_union(readings: DataFrame, sensors: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings tied for the device's max, plus those tied for its min (both -> two rows)."""
    return _extremes(readings, sensors, devices, both=True)


_EXTREMES_BASE_SQL = """
WITH e AS (
  SELECT s.device_id, d.name AS device_name, r.sensor_id, s.type AS sensor_type,
         r.reading_value, r.reading_time
  FROM sensor_readings r
  JOIN sensors s ON r.sensor_id = s.sensor_id
  JOIN devices d ON s.device_id = d.device_id
  WHERE r.reading_value IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY device_id ORDER BY reading_value DESC) AS max_rank,
            rank() OVER (PARTITION BY device_id ORDER BY reading_value ASC) AS min_rank
  FROM e
)
"""

DEVICE_EXTREMES_RANKED_SQL = _EXTREMES_BASE_SQL + """
SELECT device_id, device_name, sensor_id, sensor_type, reading_value, reading_time,
       CASE WHEN max_rank = 1 THEN 'MAX' ELSE 'MIN' END AS extreme_type
FROM ranked WHERE max_rank = 1 OR min_rank = 1
"""

DEVICE_EXTREMES_UNION_SQL = _EXTREMES_BASE_SQL + """
SELECT device_id, device_name, sensor_id, sensor_type, reading_value, reading_time, 'MAX' AS extreme_type
FROM ranked WHERE max_rank = 1
UNION ALL
SELECT device_id, device_name, sensor_id, sensor_type, reading_value, reading_time, 'MIN' AS extreme_type
FROM ranked WHERE min_rank = 1
"""


def device_extremes_single(
    readings: DataFrame,
    sensors: DataFrame,
    devices: DataFrame,
    as_of: str | dt.datetime | None = None,
    days: int | None = None,
) -> DataFrame:
    """Exactly one MAX and one MIN reading per device.

    Ties go to the earliest time, then the smallest sensor id, then the smallest reading
    id. Each pick is a ``min`` over a struct whose leading fields are the sort key, so it
    is an ordinary partially-aggregated group-by with no window and no sort of a device.
    """
    r = readings
    if as_of is not None and days is not None:
        end = utc(as_of)
        r = r.where(F.col("reading_time").between(F.lit(end - dt.timedelta(days=days)), F.lit(end)))
    order = ["k", "reading_time", "sensor_id", "reading_id", "reading_value"]
    keys = {"hi": -F.col("reading_value"), "lo": F.col("reading_value")}
    # One row a sensor is joined to its device, not every reading.
    per_sensor = r.where(F.col("reading_value").isNotNull()).groupBy("sensor_id").agg(*[
        F.min(F.struct(key.alias("k"), "reading_time", "reading_id", "reading_value")).alias(end) for end, key in keys.items()])
    placed = per_sensor.join(_sensor_dim(sensors), "sensor_id")
    picks = placed.groupBy("device_id").agg(*[
        F.min(F.struct(*[F.col("sensor_id") if c == "sensor_id" else F.col(f"{end}.{c}").alias(c) for c in order], "sensor_type")).alias(end)
        for end in keys])
    both = picks.select(
        "device_id",
        F.explode(
            F.array(
                F.struct(F.col("hi").alias("r"), F.lit("MAX").alias("extreme_type")),
                F.struct(F.col("lo").alias("r"), F.lit("MIN").alias("extreme_type")),
            )
        ).alias("x"),
    )
    return both.join(devices.select("device_id", F.col("name").alias("device_name")), "device_id").select(
        "device_id", "device_name",
        F.col("x.r.sensor_id").alias("sensor_id"),
        F.col("x.r.sensor_type").alias("sensor_type"),
        F.col("x.r.reading_id").alias("reading_id"),
        F.col("x.r.reading_value").alias("reading_value"),
        F.col("x.r.reading_time").alias("reading_time"),
        F.col("x.extreme_type").alias("extreme_type"),
    )


DEVICE_EXTREMES_SINGLE_SQL = """
WITH e AS (
  SELECT s.device_id, d.name AS device_name, r.sensor_id, s.type AS sensor_type,
         r.reading_id, r.reading_value, r.reading_time
  FROM sensor_readings r
  JOIN sensors s ON r.sensor_id = s.sensor_id
  JOIN devices d ON s.device_id = d.device_id
  WHERE r.reading_value IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY device_id ORDER BY reading_value DESC, reading_time, sensor_id, reading_id) AS hi,
    row_number() OVER (PARTITION BY device_id ORDER BY reading_value ASC, reading_time, sensor_id, reading_id) AS lo
  FROM e
)
SELECT device_id, device_name, sensor_id, sensor_type, reading_id, reading_value, reading_time, 'MAX' AS extreme_type
FROM ranked WHERE hi = 1
UNION ALL
SELECT device_id, device_name, sensor_id, sensor_type, reading_id, reading_value, reading_time, 'MIN' AS extreme_type
FROM ranked WHERE lo = 1
"""


def sensor_min_max(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Max and min value per sensor with the sensor's device, over all history."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.max("reading_value").alias("max_value"), F.min("reading_value").alias("min_value")
    )
    return per_sensor.join(sensors.select("sensor_id", "device_id"), "sensor_id").select(
        "device_id", "sensor_id", "max_value", "min_value"
    )


SENSOR_MIN_MAX_SQL = """
SELECT s.device_id, r.sensor_id, max(r.reading_value) AS max_value, min(r.reading_value) AS min_value
FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
GROUP BY s.device_id, r.sensor_id
"""


# ---------------------------------------------------------------------------- gaps


def _in_lookback(readings: DataFrame, as_of, days) -> DataFrame:
    if as_of is None or days is None:
        return readings
    end = utc(as_of)
    return readings.where(F.col("reading_time").between(F.lit(end - dt.timedelta(days=days)), F.lit(end)))


def sensor_avg_gap(readings: DataFrame, as_of=None, days=None) -> DataFrame:
    """Mean seconds between consecutive readings per sensor.

    Consecutive gaps telescope: their mean is ``(last - first) / (count - 1)``, so this
    is one aggregate with no sort and no window. Sensors with one reading are absent.
    """
    t = _micros("reading_time")
    agg = _in_lookback(readings, as_of, days).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(t).alias("hi"), F.min(t).alias("lo")
    )
    return agg.where(F.col("n") > 1).select(
        "sensor_id",
        ((F.col("hi") - F.col("lo")) / (F.col("n") - 1) / F.lit(1e6)).alias("avg_seconds_between_readings"),
    )


SENSOR_AVG_GAP_SQL = """
WITH g AS (
  SELECT sensor_id,
         epoch_us(reading_time) - lag(epoch_us(reading_time)) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS gap
  FROM sensor_readings
)
SELECT sensor_id, avg(gap) / 1e6 AS avg_seconds_between_readings
FROM g GROUP BY sensor_id HAVING count(gap) > 0
"""


def sensor_avg_gap_seconds(readings: DataFrame, as_of=None, days=None) -> DataFrame:
    """As :func:`sensor_avg_gap`, with each time first truncated to the whole second."""
    t = F.unix_seconds(F.date_trunc("second", F.col("reading_time")))
    agg = _in_lookback(readings, as_of, days).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(t).alias("hi"), F.min(t).alias("lo")
    )
    return agg.where(F.col("n") > 1).select(
        "sensor_id", ((F.col("hi") - F.col("lo")) / (F.col("n") - 1)).cast("double").alias("avg_seconds")
    )


SENSOR_AVG_GAP_SECONDS_SQL = """
WITH g AS (
  SELECT sensor_id,
         epoch(date_trunc('second', reading_time))
           - lag(epoch(date_trunc('second', reading_time))) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS gap
  FROM sensor_readings
)
SELECT sensor_id, CAST(avg(gap) AS DOUBLE) AS avg_seconds
FROM g GROUP BY sensor_id HAVING count(gap) > 0
"""


def sensor_subset(readings: DataFrame, n: int = 100) -> DataFrame:
    """Every reading of the ``n`` smallest distinct sensor ids (byte order).

    The id list is a top-n of distinct ids, bounded by ``n``, so it is broadcast for the
    semi join.
    """
    ids = readings.select("sensor_id").distinct().orderBy("sensor_id").limit(n)
    return readings.join(F.broadcast(ids), "sensor_id", "left_semi").select(*readings.columns)


SENSOR_SUBSET_SQL = """
SELECT * FROM sensor_readings
WHERE sensor_id IN (SELECT DISTINCT sensor_id FROM sensor_readings ORDER BY sensor_id LIMIT 100)
"""


def fleet_avg_gap(readings: DataFrame, max_sensors: int = 100, partitions: int | None = None) -> DataFrame:
    """Per selected sensor, the mean gap to the previous reading of any selected sensor.

    The selected readings are put in one global order (time, sensor, reading id) by
    range partitioning; the previous time is found inside each range and carried over
    range boundaries, so no single task sorts the whole subset.
    """
    chosen = sensor_subset(readings, max_sensors).select("sensor_id", "reading_id", "reading_time")
    ordered = previous_values(chosen, [], ["reading_time", "sensor_id", "reading_id"], ["reading_time"], partitions)
    gaps = ordered.where(F.col("prev_reading_time").isNotNull()).select(
        "sensor_id", ((_micros("reading_time") - _micros("prev_reading_time")) / F.lit(1e6)).alias("gap")
    )
    return gaps.groupBy("sensor_id").agg(F.avg("gap").alias("avg_gap_seconds"))


FLEET_AVG_GAP_SQL = """
WITH chosen AS (
  SELECT * FROM sensor_readings
  WHERE sensor_id IN (SELECT DISTINCT sensor_id FROM sensor_readings ORDER BY sensor_id LIMIT 100)
), g AS (
  SELECT sensor_id,
         epoch_us(reading_time) - lag(epoch_us(reading_time)) OVER (ORDER BY reading_time, sensor_id, reading_id) AS gap
  FROM chosen
)
SELECT sensor_id, avg(gap / 1e6) AS avg_gap_seconds FROM g WHERE gap IS NOT NULL GROUP BY sensor_id
"""


# -------------------------------------------------------------------------- jobs


def _fleet(spark: SparkSession, root: str):
    return (read_table(spark, root, t) for t in ("sensor_readings", "sensors", "devices"))


def enrich_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_readings(*_fleet(spark, root))


def daily_device_avg_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return daily_device_avg(*_fleet(spark, root), as_of=as_of, days=days)


def daily_device_avg_rolling_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return daily_device_avg_rolling(*_fleet(spark, root), as_of=as_of, days=days)


def daily_device_avg_all_time_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_device_avg_all_time(read_table(spark, root, "sensor_readings"), read_table(spark, root, "sensors"))


def daily_device_avg_from_rollup_job(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7, rollup: DataFrame | None = None
) -> DataFrame:
    """Answer from a stored ``rollup`` (``stored_tables.read_rollup``), or from one built here where none is given."""
    rollup = rollup if rollup is not None else daily_rollup(read_table(spark, root, "sensor_readings"))
    return daily_device_avg_from_rollup(rollup, read_table(spark, root, "devices"), as_of=as_of, days=days)


def device_window_mean_job(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7, every: str = "1 day"
) -> DataFrame:
    return device_window_mean(
        read_table(spark, root, "sensor_readings"), read_table(spark, root, "devices"), as_of, days, every
    )


def device_extremes_ranked_job(spark: SparkSession, root: str) -> DataFrame:
    return device_extremes_ranked(*_fleet(spark, root))


def device_extremes_union_job(spark: SparkSession, root: str) -> DataFrame:
    return device_extremes_union(*_fleet(spark, root))


def device_extremes_single_job(spark: SparkSession, root: str, as_of=None, days=None) -> DataFrame:
    return device_extremes_single(*_fleet(spark, root), as_of=as_of, days=days)


def sensor_min_max_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_min_max(read_table(spark, root, "sensor_readings"), read_table(spark, root, "sensors"))


def sensor_avg_gap_job(spark: SparkSession, root: str, as_of=None, days=None) -> DataFrame:
    return sensor_avg_gap(read_table(spark, root, "sensor_readings"), as_of, days)


def sensor_avg_gap_seconds_job(spark: SparkSession, root: str, as_of=None, days=None) -> DataFrame:
    return sensor_avg_gap_seconds(read_table(spark, root, "sensor_readings"), as_of, days)


def sensor_subset_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return sensor_subset(read_table(spark, root, "sensor_readings"), n)


def fleet_avg_gap_job(spark: SparkSession, root: str, max_sensors: int = 100) -> DataFrame:
    return fleet_avg_gap(read_table(spark, root, "sensor_readings"), max_sensors)


def daily_rollup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the rollup and write it as a table; the result is read back from the write."""
    path = out or new_work_dir(spark, "daily_rollup")
    daily_rollup(read_table(spark, root, "sensor_readings")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rollup_merge_job(
    spark: SparkSession, root: str, cutoff=DEFAULT_MERGE_CUTOFF, out: str | None = None
) -> DataFrame:
    """Split readings by arrival at ``cutoff``: the earlier part is the stored rollup, the
    later part the new batch, merged into a new rollup snapshot."""
    readings = read_table(spark, root, "sensor_readings")
    base = out or new_work_dir(spark, "rollup_merge")
    cut = F.lit(utc(cutoff))
    daily_rollup(readings.where(F.col("ingested_at") < cut)).write.parquet(f"{base}/rollup_v1")
    stored = spark.read.parquet(f"{base}/rollup_v1")
    merged = rollup_merge(stored, readings.where(F.col("ingested_at") >= cut))
    merged.write.parquet(f"{base}/rollup_v2")
    return spark.read.parquet(f"{base}/rollup_v2")
