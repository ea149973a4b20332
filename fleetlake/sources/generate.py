"""Fleet tables of any size, for load and query benchmarks.

Two generators, both fully distributed (every row is a function of its row number or
of a source row and a copy number, through a seeded 64-bit hash, so any task can make
its share without coordination and a rerun gives the same rows):

* ``scale_fleet`` multiplies a given fleet: each copy is the whole fleet under new
  ids, with fresh reading values and the same time shape, so skew, gaps and NULLs of
  the original survive at ``copies`` times the size.
* ``generate_fleet`` builds a fleet from sizes alone with the benchmark distributions:
  device statuses online, offline or unknown; sensor types temp, hum or press; reading
  values uniform in [0, 100) with two decimals, reading k of a sensor aged 0 to
  ``days`` whole days plus 5 * k * u minutes; alerts within 24 hours of ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import use_utc

# Values the benchmark fleet draws from.
DEVICE_STATUSES = ("online", "offline", "unknown")
SENSOR_TYPES = ("temp", "hum", "press")
ALERT_TYPES = ("overheat", "disconnect", "low-battery")
CITIES = ("Berlin", "Paris", "London", "Madrid", "Rome", "Vienna", "Warsaw", "Prague", "Oslo", "Lisbon")
FLEET_TABLES = ("devices", "sensors", "sensor_readings", "alerts")


def uniform(seed: int, *cols: Column | str) -> Column:
    """A repeatable uniform double in [0, 1) from the hash of ``cols`` under ``seed``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def pick(values: tuple[str, ...], u: Column) -> Column:
    """One of ``values`` chosen by a uniform ``u``."""
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def _copy_id(c: str, k: Column) -> Column:
    """The id of copy ``k``: copy 0 keeps the original, others get a ``~k`` suffix."""
    return F.when(k == 0, F.col(c)).otherwise(F.concat(F.col(c), F.lit("~"), k.cast("string")))


def scale_fleet(
    devices: DataFrame, sensors: DataFrame, readings: DataFrame, alerts: DataFrame, copies: int, seed: int = 7,
) -> dict[str, DataFrame]:
    """``copies`` copies of the fleet; copy 0 is the fleet itself.

    Each row is repeated by a generator over the copy numbers (no join), references are
    renamed within their copy, and copies past the first draw new reading values
    (uniform [0, 100), two decimals; a NULL value stays NULL).
    """
    k = F.col("_copy")

    def copied(df: DataFrame) -> DataFrame:
        return df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(int(copies) - 1))))

    dev = copied(devices).select(
        _copy_id("device_id", k).alias("device_id"), _copy_id("name", k).alias("name"), "location", "status",
        "registered_at",
    )
    sen = copied(sensors).select(
        _copy_id("sensor_id", k).alias("sensor_id"), _copy_id("device_id", k).alias("device_id"), "type",
    )
    fresh = F.round(uniform(seed, "reading_id", "_copy") * 100, 2)
    rd = copied(readings).select(
        _copy_id("reading_id", k).alias("reading_id"), _copy_id("sensor_id", k).alias("sensor_id"),
        _copy_id("device_id", k).alias("device_id"), "reading_time",
        F.when((k == 0) | F.col("reading_value").isNull(), F.col("reading_value")).otherwise(fresh)
        .alias("reading_value"),
        "ingested_at",
    )
    al = copied(alerts).select(
        _copy_id("alert_id", k).alias("alert_id"), _copy_id("device_id", k).alias("device_id"), "alert_time",
        "alert_type", "description",
    )
    return {"devices": dev, "sensors": sen, "sensor_readings": rd, "alerts": al}


def generate_fleet(
    spark: SparkSession, n_devices: int, sensors_per_device: int = 10, readings_per_sensor: int = 1000,
    alerts_per_device: int = 5, days: int = 10, as_of: str | dt.datetime = "2024-03-25 12:00:00", seed: int = 7,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """A fleet built from sizes: ``spark.range`` row numbers turned into rows by hashing."""
    use_utc(spark)
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    now = F.lit(as_of).cast("timestamp")
    n_sensors = n_devices * sensors_per_device
    n_readings = n_sensors * readings_per_sensor
    parts = partitions or max(1, min(100_000, n_readings // 2_000_000))

    def dev_id(i: Column) -> Column:
        return F.concat(F.lit("dev-"), F.lpad(i.cast("string"), 9, "0"))

    def sen_id(i: Column) -> Column:
        return F.concat(F.lit("sen-"), F.lpad(i.cast("string"), 11, "0"))

    devices = spark.range(n_devices).select(
        dev_id(F.col("id")).alias("device_id"), F.concat(F.lit("dev"), F.col("id").cast("string")).alias("name"),
        pick(CITIES, uniform(seed, "id", F.lit("city"))).alias("location"),
        pick(DEVICE_STATUSES, uniform(seed, "id", F.lit("status"))).alias("status"),
        (now - F.make_interval(days=F.floor(uniform(seed, "id", F.lit("reg")) * 365).cast("int")))
        .alias("registered_at"),
    )
    sensors = spark.range(n_sensors).select(
        sen_id(F.col("id")).alias("sensor_id"), dev_id(F.floor(F.col("id") / sensors_per_device)).alias("device_id"),
        pick(SENSOR_TYPES, uniform(seed, "id", F.lit("type"))).alias("type"),
    )
    sensor = F.floor(F.col("id") / readings_per_sensor)
    kth = F.pmod(F.col("id"), F.lit(readings_per_sensor))
    age_us = (
        F.floor(uniform(seed, "id", F.lit("day")) * (days + 1)) * 86_400_000_000
        + F.floor(kth * uniform(seed, "id", F.lit("min")) * 5 * 60_000_000)
    ).cast("long")
    at = F.timestamp_micros(F.unix_micros(now) - age_us)
    readings = spark.range(0, n_readings, 1, parts).select(
        F.concat(F.lit("rd-"), F.col("id").cast("string")).alias("reading_id"), sen_id(sensor).alias("sensor_id"),
        dev_id(F.floor(sensor / sensors_per_device)).alias("device_id"), at.alias("reading_time"),
        F.round(uniform(seed, "id", F.lit("value")) * 100, 2).alias("reading_value"),
        (at + F.make_interval(secs=F.round(uniform(seed, "id", F.lit("lag")) * 5, 6))).alias("ingested_at"),
    )
    alerts = spark.range(n_devices * alerts_per_device).select(
        F.concat(F.lit("al-"), F.col("id").cast("string")).alias("alert_id"),
        dev_id(F.floor(F.col("id") / alerts_per_device)).alias("device_id"),
        F.timestamp_micros(F.unix_micros(now) - F.floor(uniform(seed, "id", F.lit("at")) * 86_400_000_000)
                           .cast("long")).alias("alert_time"),
        pick(ALERT_TYPES, uniform(seed, "id", F.lit("alert"))).alias("alert_type"),
        F.lit("generated alert").alias("description"),
    )
    return {"devices": devices, "sensors": sensors, "sensor_readings": readings, "alerts": alerts}


def write_fleet(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table to ``<target>/<name>.parquet``; rows per table, counted from the files."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    counts = [
        spark.read.parquet(f"{target}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Event types of the generated user events.
EVENT_TYPES = ("click", "view", "purchase", "signup", "scroll")


def generate_sensor_data(
    spark: SparkSession, n: int, sensors: int = 100, days: int = 365, as_of: str | dt.datetime = "2024-03-25 12:00:00",
    seed: int = 7,
) -> DataFrame:
    """``n`` rows of ``id, sensor_id, timestamp, value``: sensors 1..``sensors``, times over
    the ``days`` before ``as_of``, values uniform in [0, 100)."""
    use_utc(spark)
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    span_us = int(days) * 86_400_000_000
    return spark.range(1, n + 1).select(
        F.col("id"),
        (F.floor(uniform(seed, "id", F.lit("sensor")) * sensors) + 1).cast("int").alias("sensor_id"),
        F.timestamp_micros(F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
                           - F.floor(uniform(seed, "id", F.lit("t")) * span_us).cast("long")).alias("timestamp"),
        (uniform(seed, "id", F.lit("value")) * 100).alias("value"),
    )


def generate_events(
    spark: SparkSession, n: int, users: int = 1000, days: int = 30, as_of: str | dt.datetime = "2024-03-25 12:00:00",
    seed: int = 7,
) -> DataFrame:
    """``n`` user events over the ``days`` before ``as_of`` with a nested payload
    (reference text, a value in [0, 100) and a flag)."""
    use_utc(spark)
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    span_us = int(days) * 86_400_000_000
    return spark.range(n).select(
        (F.floor(uniform(seed, "id", F.lit("user")) * users) + 1).cast("long").alias("user_id"),
        F.timestamp_micros(F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
                           - F.floor(uniform(seed, "id", F.lit("t")) * span_us).cast("long")).alias("created_at"),
        pick(EVENT_TYPES, uniform(seed, "id", F.lit("type"))).alias("type"),
        F.struct(
            F.concat(F.lit("ref-"), F.col("id").cast("string")).alias("ref"),
            F.round(uniform(seed, "id", F.lit("val")) * 100, 2).alias("val"),
            (uniform(seed, "id", F.lit("ok")) < 0.5).alias("ok"),
        ).alias("payload"),
    )
