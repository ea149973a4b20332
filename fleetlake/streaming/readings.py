"""Readings arriving as files: an exactly-once load and a live per-device daily rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.iot import daily_rollup
from fleetlake.schemas import LANDED_READINGS, SENSOR_READINGS
from fleetlake.streaming.files import BatchLimit, file_stream, require_present, run_until_caught_up, write_batch_part

# Columns a stored reading must carry.
REQUIRED_READING_COLUMNS = ("reading_id", "sensor_id", "device_id", "reading_time", "ingested_at")
DEFAULT_LIMIT = BatchLimit(files=1)


def reading_stream(spark: SparkSession, landing: str, fmt: str = "parquet", limit: BatchLimit | None = None) -> DataFrame:
    """Readings landed in ``landing``, typed and checked; a bad row fails its batch."""
    raw = file_stream(spark, landing, SENSOR_READINGS, fmt, limit or DEFAULT_LIMIT)
    return require_present(raw, REQUIRED_READING_COLUMNS, "sensor_readings")


def stream_reading_load(
    spark: SparkSession, landing: str, table: str, checkpoint: str, fmt: str = "parquet",
    limit: BatchLimit | None = None,
) -> DataFrame:
    """Append every landed reading to the Parquet table ``table`` exactly once.

    The file sink records each committed batch in the table's metadata log, and a batch
    replayed from the checkpoint is recognised there and not written again; readers of
    ``table`` see only committed files. Returns the loaded table.
    """
    stream = reading_stream(spark, landing, fmt, limit)
    run_until_caught_up(stream.writeStream.format("parquet").outputMode("append"), checkpoint, table)
    return spark.read.schema(SENSOR_READINGS).parquet(table)


def stream_daily_rollup(
    spark: SparkSession, landing: str, partials: str, checkpoint: str, fmt: str = "parquet",
    limit: BatchLimit | None = None,
) -> DataFrame:
    """Keep the per-device daily rollup current as readings land.

    Each micro-batch is reduced to its (device, day) partial counts and sums (map-side
    combined, so the shuffle carries one row per key per task) and written as its own
    partition of ``partials``; a replay rewrites that partition. No watermark is set,
    so a reading counts however late it arrives. Returns the merged rollup.
    """
    stream = reading_stream(spark, landing, fmt, limit)

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(daily_rollup(batch), batch_id, partials)

    run_until_caught_up(stream.writeStream.foreachBatch(write_partials), checkpoint)
    return merged_rollup(spark, partials)


def merged_rollup(spark: SparkSession, partials: str) -> DataFrame:
    """The rollup served from the per-batch partials: one partial aggregation over them."""
    parts = spark.read.schema("device_id string, day date, reading_count long, value_sum double").parquet(partials)
    return parts.groupBy("device_id", "day").agg(
        F.sum("reading_count").cast("long").alias("reading_count"),
        F.sum("value_sum").alias("value_sum"),
    )


# A time with blank or T between day and hour, and up to six digits of a second; a plain decimal number.
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
NUMBER_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Comma-separated reading lines as typed columns, or with the first ``reason`` why a line is malformed."""
    parts = F.split(F.coalesce("line", F.lit("")), ",")
    reading_id, sensor_id, at, value = (F.get(parts, i) for i in range(4))
    time = F.when(at.rlike(TIME_TEXT), F.concat(at, F.lit("Z")).try_cast("timestamp"))
    number = F.when(value.rlike(NUMBER_TEXT), value.try_cast("double"))
    reason = (
        F.when(F.size(parts) != 4, "fields").when((reading_id == "") | (sensor_id == ""), "id").when(time.isNull(), "time")
        .when((value != "") & (number.isNull() | (F.abs(number) == float("inf"))), "value")
    )
    fields = {"reading_id": reading_id, "sensor_id": sensor_id, "reading_time": time, "reading_value": number}
    return lines.select("line_id", "file_name", "line", reason.alias("reason"), *[c.alias(n) for n, c in fields.items()])


def stream_reading_quarantine(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, limit: BatchLimit | None = None
) -> DataFrame:
    """Load landed reading lines; malformed ones go to ``quarantine`` with file and reason, and the rest of the batch still loads.

    Each batch writes its own partition of both tables, and a replay rewrites it. Returns the rows of both.
    """
    stream = file_stream(spark, landing, LANDED_READINGS, limit=limit or DEFAULT_LIMIT)
    columns = ["line_id", "file_name", "line", "reason"]

    def divert(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reading_lines(batch)
        write_batch_part(parsed.where("reason is null").drop("reason"), batch_id, table)
        write_batch_part(parsed.where("reason is not null").select(*columns), batch_id, quarantine)

    run_until_caught_up(stream.writeStream.foreachBatch(divert), checkpoint)
    reading = "reading_id string, sensor_id string, reading_time timestamp, reading_value double"
    good = spark.read.schema(f"line_id long, file_name string, line string, {reading}").parquet(table)
    bad = spark.read.schema("line_id long, file_name string, line string, reason string").parquet(quarantine)
    return bad.drop("batch_id").unionByName(good.drop("batch_id"), allowMissingColumns=True)
