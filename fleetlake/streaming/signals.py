"""Telemetry streams: per-service window counts of spans, and fan-out of signals to sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import COUNTER_SAMPLES, REQUEST_LOG, SPANS
from fleetlake.streaming.files import BatchLimit, file_stream, replace_partitions, run_until_caught_up, write_batch_part

# Each signal's landing schema.
SIGNAL_SCHEMAS = {"traces": SPANS, "metrics": COUNTER_SAMPLES, "logs": REQUEST_LOG}
# Where each signal goes by default; traces also go to the debugging store.
DEFAULT_ROUTES = {"traces": ("trace_store", "debug_store"), "metrics": ("metric_store",), "logs": ("log_store",)}

# Spans that were counted, and the counts of each day up to its last batch.
STORED_SPANS = "span_id string, service string, is_error boolean, w struct<start:timestamp,end:timestamp>, day date, batch_id long"
COUNTS = "last_batch long, service string, w struct<start:timestamp,end:timestamp>, request_count long, error_count long, day date"


def stream_counters(
    spark: SparkSession, landing: str, table: str, checkpoint: str, every: int = 60, limit: BatchLimit | None = None,
) -> DataFrame:
    """Requests and errors per service and epoch-aligned window of ``every`` seconds.

    Each micro-batch adds its distinct spans to ``<table>/spans``, laid out by day. Once the run has caught up, every day with
    batches that ``<table>/counts`` has not seen is counted anew, once. A span delivered again, however much later, falls on
    the same day and counts once. No span is too late, a replayed batch changes nothing, and the stream keeps no state.
    """
    spans = file_stream(spark, landing, SPANS, limit=limit or BatchLimit(files=1))
    window = F.window("start_time", f"{int(every)} seconds")
    spans = spans.select("span_id", "service", "is_error", window.alias("w")).withColumn("day", F.to_date("w.start"))

    def add_spans(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch.dropDuplicates(["span_id"]), batch_id, f"{table}/spans", "day")

    run_until_caught_up(spans.writeStream.foreachBatch(add_spans), checkpoint)
    stored = spark.read.schema(STORED_SPANS).parquet(f"{table}/spans")
    spark.createDataFrame([], COUNTS).write.mode("append").partitionBy("day").parquet(f"{table}/counts")
    counted = spark.read.schema(COUNTS).parquet(f"{table}/counts")
    newest = stored.groupBy("day").agg(F.max("batch_id").alias("last_batch"))
    days = [r["day"] for r in newest.join(counted, ["day", "last_batch"], "left_anti").collect()]
    of_day = stored.where(F.col("day").isin(days)).join(F.broadcast(newest), "day")  # one row for each day
    counts = of_day.groupBy("day", "last_batch", "service", "w", "span_id").agg(F.any_value("is_error").alias("is_error")).groupBy(
        "day", "last_batch", "service", "w").agg(F.count(F.lit(1)).alias("request_count"), F.count_if("is_error").alias("error_count"))
    replace_partitions(counts, f"{table}/counts", "day")
    return spark.read.schema(COUNTS).parquet(f"{table}/counts").select(
        "service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "request_count", "error_count"
    )


def route_signals(
    spark: SparkSession, landings: Mapping[str, str], sinks: str, checkpoints: str,
    routes: Mapping[str, Sequence[str]] = DEFAULT_ROUTES, limit: BatchLimit | None = None,
) -> DataFrame:
    """Copy every row of each signal's stream, unchanged, to each sink on its route.

    Each (sink, signal) pair is its own file-sink query with its own checkpoint, written
    to ``<sinks>/<sink>/<signal>``; the sink's metadata log keeps a replayed batch from
    landing twice. All pairs run concurrently and stop once caught up. Returns the rows
    written per (sink, signal), counted from the sinks themselves.
    """
    started = []
    for signal, targets in routes.items():
        stream = file_stream(spark, landings[signal], SIGNAL_SCHEMAS[signal], limit=limit or BatchLimit(files=1))
        for sink in targets:
            started.append((
                sink, signal,
                stream.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{checkpoints}/{sink}/{signal}")
                .trigger(availableNow=True).start(f"{sinks}/{sink}/{signal}"),
            ))
    for _, _, query in started:
        query.awaitTermination()
    counts = [
        spark.read.schema(SIGNAL_SCHEMAS[signal]).parquet(f"{sinks}/{sink}/{signal}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(sink).alias("sink"), F.lit(signal).alias("signal"), "row_count")
        for sink, signal, _ in started
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
