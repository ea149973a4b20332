"""Service telemetry: trace summaries, service dependencies and counter series.

Spans may be stored more than once (rows equal in ``span_id`` are copies). Aggregates
that are insensitive to copies (min, max, sets, any) run on the raw rows; counts use
distinct span ids, and the dependency join deduplicates both sides first. Counter
series are small per key, but every per-series pick (latest sample, pivot cell) is a
``max`` over a struct whose leading fields are the ordering, so it aggregates
map-side with no window and no sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc
from fleetlake.operators.ordering import running_sums
from fleetlake.sources.tables import read_table


def unique_spans(spans: DataFrame) -> DataFrame:
    """One row per span id (stored copies are identical, so any copy will do)."""
    return spans.dropDuplicates(["span_id"])


# ------------------------------------------------------------------------- traces


def trace_summary(spans: DataFrame) -> DataFrame:
    """Per trace: root service, distinct span count, sorted services, span and error flags.

    The root is the earliest span without a parent (NULL when the root was lost). Every
    aggregate ignores copies, so the raw rows are aggregated in one shuffle on trace id.
    """
    end_us = F.unix_micros("start_time") + F.col("duration_us")
    root = F.min(F.when(F.col("parent_span_id").isNull(), F.struct("start_time", "service")))
    return spans.groupBy("trace_id").agg(
        root["service"].alias("root_service"),
        F.size(F.collect_set("span_id")).cast("long").alias("span_count"),
        F.array_sort(F.collect_set("service")).alias("services"),
        F.min("start_time").alias("start_time"),
        (F.max(end_us) - F.unix_micros(F.min("start_time"))).alias("duration_us"),
        F.bool_or("is_error").alias("has_error"),
    )


TRACE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM spans),
root AS (
  SELECT trace_id, arg_min(service, start_time) AS root_service FROM s
  WHERE parent_span_id IS NULL GROUP BY trace_id
)
SELECT s.trace_id, r.root_service, count(DISTINCT span_id) AS span_count,
       list_sort(list(DISTINCT service)) AS services, min(start_time) AS start_time,
       max(epoch_us(start_time) + duration_us) - epoch_us(min(start_time)) AS duration_us,
       bool_or(is_error) AS has_error
FROM s LEFT JOIN root r ON s.trace_id = r.trace_id
GROUP BY s.trace_id, r.root_service
"""


def service_dependencies(spans: DataFrame) -> DataFrame:
    """Caller -> callee edges: a child span whose parent is another span of its trace.

    Joining on (trace_id, span id) spreads the work over traces, so no service pair
    lands on one task; the per-edge totals aggregate map-side.
    """
    s = unique_spans(spans)
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    children = s.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", "parent_span_id", F.col("service").alias("callee"), "is_error", "duration_us"
    )
    edges = children.join(parents, ["trace_id", "parent_span_id"])
    return edges.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("is_error"), 1)).alias("errors"),
        (F.count(F.when(F.col("is_error"), 1)) / F.count(F.lit(1))).alias("error_rate"),
        F.avg("duration_us").alias("mean_duration_us"),
    )


SERVICE_DEPENDENCIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM spans)
SELECT p.service AS caller, c.service AS callee, count(*) AS calls,
       count(*) FILTER (WHERE c.is_error) AS errors,
       count(*) FILTER (WHERE c.is_error) / count(*) AS error_rate,
       avg(c.duration_us) AS mean_duration_us
FROM s c JOIN s p ON c.parent_span_id = p.span_id AND c.trace_id = p.trace_id
GROUP BY p.service, c.service
"""


def counter_totals(spans: DataFrame, every_seconds: int = 60, partitions: int | None = None) -> DataFrame:
    """Cumulative requests and errors per service at the end of each epoch-aligned period.

    Spans are counted per (service, period) first; the running totals are then taken
    over those counts with a range-partitioned running sum, so a service with many
    periods is spread over several tasks.
    """
    step = int(every_seconds) * 1_000_000
    micros = F.unix_micros("start_time")
    period = F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
    per = unique_spans(spans).groupBy("service", period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_error"), 1)).alias("errors"),
    )
    cum = running_sums(per, ["service"], ["period_start"], ["requests", "errors"], partitions)
    return cum.select(
        "service", "period_start",
        F.col("requests_cum").cast("long").alias("request_count"),
        F.col("errors_cum").cast("long").alias("error_count"),
    )


COUNTER_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM spans),
p AS (
  SELECT service, make_timestamp(CAST(floor(epoch_us(start_time) / 60000000) * 60000000 AS BIGINT)) AS period_start,
         count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors
  FROM s GROUP BY 1, 2
)
SELECT service, period_start,
       CAST(sum(requests) OVER w AS BIGINT) AS request_count, CAST(sum(errors) OVER w AS BIGINT) AS error_count
FROM p WINDOW w AS (PARTITION BY service ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ------------------------------------------------------------------------- counters


def latest_per_series(samples: DataFrame) -> DataFrame:
    """The latest sample of each (metric, service, instance); ties by greater sample id."""
    last = F.max(F.struct("sample_time", "sample_id", "value"))
    return samples.groupBy("metric", "service", "instance").agg(last.alias("l")).select(
        "metric", "service", "instance",
        F.col("l.sample_time").alias("last_time"), F.col("l.value").alias("last_value"),
    )


LATEST_PER_SERIES_SQL = """
SELECT metric, service, instance,
       arg_max(sample_time, (sample_time, sample_id)) AS last_time,
       arg_max_null(value, (sample_time, sample_id)) AS last_value
FROM counter_samples GROUP BY metric, service, instance
"""


def _label(col: str):
    return F.coalesce(F.col(col), F.lit(""))


def series_select(samples: DataFrame, metric: str, matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of one metric whose labels satisfy every ``(label, '='|'!=', value)`` matcher.

    A missing (NULL) label compares as the empty string.
    """
    cond = F.col("metric") == F.lit(metric)
    for label, op, value in matchers:
        if op == "=":
            cond = cond & (_label(label) == F.lit(value))
        elif op == "!=":
            cond = cond & (_label(label) != F.lit(value))
        else:
            raise ValueError(f"unsupported matcher operator {op!r}")
    return samples.where(cond)


DEFAULT_MATCHERS = (("service", "!=", "gateway"),)

SERIES_SELECT_SQL = """
SELECT * FROM counter_samples WHERE metric = 'request_count' AND coalesce(service, '') <> 'gateway'
"""


def requests_per_service(
    samples: DataFrame, as_of=None, lookback_seconds: int = 300
) -> DataFrame:
    """Last request counter per non-gateway series and its percent change over the range.

    ``as_of`` defaults to the newest sample time in the table (one scalar aggregate).
    """
    selected = series_select(samples, "request_count", DEFAULT_MATCHERS).where(F.col("value").isNotNull())
    if as_of is None:
        as_of = selected.agg(F.max("sample_time")).first()[0]
        if as_of is None:
            return selected.select(
                F.coalesce("service", F.lit("")).alias("service"), "instance",
                F.col("value").alias("first_value"), F.col("value").alias("last_value"),
                F.col("value").alias("percent_change"),
            ).limit(0)
    end = utc(as_of)
    start = end - dt.timedelta(seconds=lookback_seconds)
    inrange = selected.where(F.col("sample_time").between(F.lit(start), F.lit(end)))
    per = inrange.groupBy(F.coalesce("service", F.lit("")).alias("service"), "instance").agg(
        F.min(F.struct("sample_time", "sample_id", "value"))["value"].alias("first_value"),
        F.max(F.struct("sample_time", "sample_id", "value"))["value"].alias("last_value"),
    )
    return per.select(
        "service", "instance", "first_value", "last_value",
        F.when(F.col("first_value") != 0,
               F.lit(100.0) * (F.col("last_value") - F.col("first_value")) / F.col("first_value"))
        .alias("percent_change"),
    )


REQUESTS_PER_SERVICE_SQL = """
WITH s AS (
  SELECT coalesce(service, '') AS service, instance, sample_time, sample_id, value FROM counter_samples
  WHERE metric = 'request_count' AND coalesce(service, '') <> 'gateway' AND value IS NOT NULL
), b AS (SELECT max(sample_time) AS as_of FROM s), r AS (
  SELECT s.* FROM s, b WHERE s.sample_time BETWEEN b.as_of - INTERVAL 300 SECOND AND b.as_of
), a AS (
  SELECT service, instance, arg_min(value, (sample_time, sample_id)) AS first_value,
         arg_max(value, (sample_time, sample_id)) AS last_value FROM r GROUP BY 1, 2
)
SELECT service, instance, first_value, last_value,
       CASE WHEN first_value <> 0 THEN 100.0 * (last_value - first_value) / first_value END AS percent_change
FROM a
"""


PIVOT_METRICS = ("request_count", "error_count")


def fields_pivot(samples: DataFrame, metrics: Sequence[str] = PIVOT_METRICS) -> DataFrame:
    """One row per (service, instance, sample_time), one column per metric.

    Each cell is the value of the metric's sample with the greatest sample id there.
    The metric list is fixed up front, so the pivot needs no distinct-values pass.
    """
    cells = [
        F.max(F.when(F.col("metric") == m, F.struct("sample_id", "value")))["value"].alias(m)
        for m in metrics
    ]
    return samples.groupBy("service", "instance", "sample_time").agg(*cells)


FIELDS_PIVOT_SQL = """
SELECT service, instance, sample_time,
       arg_max_null(value, sample_id) FILTER (WHERE metric = 'request_count') AS request_count,
       arg_max_null(value, sample_id) FILTER (WHERE metric = 'error_count') AS error_count
FROM counter_samples GROUP BY service, instance, sample_time
"""


def service_self_time(spans: DataFrame) -> DataFrame:
    """Per service and operation: spans, errors, total time, and time not spent in the calls that the spans make.

    Each span sends its duration to its parent, so one aggregation by span replaces a join of spans to their children.
    """
    calls = unique_spans(spans).select("trace_id", F.explode(F.array(
        F.struct(F.col("span_id").alias("id"), F.struct("service", "operation", "is_error", "duration_us").alias("own"),
                 F.lit(0).cast("long").alias("child_us")),
        F.struct(F.col("parent_span_id").alias("id"), F.lit(None).alias("own"), F.col("duration_us").alias("child_us")),
    )).alias("c")).select("trace_id", "c.*").where("id is not null")
    per_span = calls.groupBy("trace_id", "id").agg(F.max("own").alias("own"), F.sum("child_us").alias("child_us"))
    per_operation = per_span.where("own is not null").select(
        "own.*", F.greatest(F.col("own.duration_us") - F.col("child_us"), F.lit(0)).alias("self_us")
    ).groupBy("service", "operation").agg(
        F.count(F.lit(1)).alias("span_count"), F.count_if("is_error").alias("error_count"),
        F.sum("duration_us").alias("total_us"), F.sum("self_us").alias("self_us"),
    )
    everything = F.sum("self_us").over(Window.partitionBy())  # one row per operation
    return per_operation.select("*", F.try_divide("self_us", everything).alias("self_share"))


SERVICE_SELF_TIME_SQL = """
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans),
c AS (SELECT trace_id, parent_span_id, sum(duration_us) AS us FROM s GROUP BY ALL),
t AS (SELECT s.*, greatest(s.duration_us - coalesce(c.us, 0), 0) AS own_us
      FROM s LEFT JOIN c ON c.trace_id = s.trace_id AND c.parent_span_id = s.span_id)
SELECT service, operation, count(*) AS span_count, count(*) FILTER (WHERE is_error) AS error_count,
       CAST(sum(duration_us) AS BIGINT) AS total_us, CAST(sum(own_us) AS BIGINT) AS self_us,
       sum(own_us) / nullif(sum(sum(own_us)) OVER (), 0) AS self_share
FROM t GROUP BY service, operation
"""


# -------------------------------------------------------------------------- jobs


def service_self_time_job(spark: SparkSession, root: str) -> DataFrame:
    return service_self_time(read_table(spark, root, "spans"))


def trace_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return trace_summary(read_table(spark, root, "spans"))


def service_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return service_dependencies(read_table(spark, root, "spans"))


def counter_totals_job(spark: SparkSession, root: str, every_seconds: int = 60) -> DataFrame:
    return counter_totals(read_table(spark, root, "spans"), every_seconds)


def latest_per_series_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_series(read_table(spark, root, "counter_samples"))


def series_select_job(
    spark: SparkSession, root: str, metric: str = "request_count", matchers=DEFAULT_MATCHERS
) -> DataFrame:
    return series_select(read_table(spark, root, "counter_samples"), metric, matchers)


def requests_per_service_job(spark: SparkSession, root: str, as_of=None, lookback_seconds: int = 300) -> DataFrame:
    return requests_per_service(read_table(spark, root, "counter_samples"), as_of, lookback_seconds)


def fields_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return fields_pivot(read_table(spark, root, "counter_samples"))
