"""Row-level derivations on events, readings, transactions and request logs.

Each job maps every stored row to derived columns with built-in expressions (one scan,
no shuffle), except the per-client branch of nested values, which is one group-by.
The long-form unpivot emits one row per present numeric field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import columns as C
from fleetlake.operators.quantiles import present
from fleetlake.sources.tables import read_table


def date_functions(events: DataFrame) -> DataFrame:
    t = C.or_epoch("created_at")
    return events.select(
        "user_id", F.to_date(t).alias("day"), C.month_key(t).alias("month_key"),
        F.date_format(t, "yyyy-MM-dd").alias("day_text"), C.iso_text(t).alias("iso_text"),
        C.epoch_seconds(t).alias("epoch_seconds"),
    )


DATE_FUNCTIONS_SQL = """
WITH e AS (SELECT user_id, coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS t FROM user_events)
SELECT user_id, CAST(t AS DATE) AS day, CAST(year(t) * 100 + month(t) AS INTEGER) AS month_key,
       strftime(t, '%Y-%m-%d') AS day_text, strftime(t, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_text,
       CAST(floor(epoch_us(t) / 1000000) AS BIGINT) AS epoch_seconds
FROM e
"""


def interval_functions(readings: DataFrame) -> DataFrame:
    return readings.select(
        "reading_id",
        (F.col("reading_time") - F.expr("INTERVAL 7 DAYS")).alias("week_before"),
        C.seconds_between("ingested_at", "reading_time").alias("lag_seconds"),
        C.whole_seconds_between("ingested_at", "reading_time").alias("lag_whole_seconds"),
        C.bucket_start("reading_time", 300).alias("five_min_bucket"),
    )


INTERVAL_FUNCTIONS_SQL = """
SELECT reading_id, reading_time - INTERVAL 7 DAY AS week_before,
       (epoch_us(ingested_at) - epoch_us(reading_time)) / 1e6 AS lag_seconds,
       CAST(floor(epoch_us(ingested_at) / 1000000) - floor(epoch_us(reading_time) / 1000000) AS BIGINT) AS lag_whole_seconds,
       make_timestamp(CAST(floor(epoch_us(reading_time) / 300000000) * 300000000 AS BIGINT)) AS five_min_bucket
FROM sensor_readings
"""


def math_functions(tx: DataFrame) -> DataFrame:
    dt_ = F.col("TransactionDT")
    return tx.select(
        "TransactionID",
        C.floor_div(dt_, 86400).alias("day_index"),
        F.pmod(C.floor_div(dt_, 3600), F.lit(24)).cast("long").alias("hour"),
        F.bround("TransactionAmt", 2).alias("amt_rounded"),
        F.col("TransactionAmt").cast("long").alias("amt_int"),
        C.safe_divide("TransactionAmt", "C1").alias("per_c1"),
        F.when(F.col("TransactionAmt") > 500, 1).otherwise(0).cast("int").alias("is_large"),
    )


MATH_FUNCTIONS_SQL = """
SELECT TransactionID, CAST(floor(TransactionDT / 86400) AS BIGINT) AS day_index,
       CAST(floor(TransactionDT / 3600) % 24 AS BIGINT) AS hour, CAST(round_even(CAST(TransactionAmt AS DECIMAL(38, 12)), 2) AS DOUBLE) AS amt_rounded,
       CAST(trunc(TransactionAmt) AS BIGINT) AS amt_int,
       CASE WHEN C1 <> 0 THEN TransactionAmt / C1 END AS per_c1,
       CASE WHEN TransactionAmt > 500 THEN 1 ELSE 0 END AS is_large
FROM card_transactions
"""


def string_functions(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        F.concat("client_id", F.lit("/"), "path").alias("label"),
        F.concat(F.lit("HTTP"), F.col("status").cast("string")).alias("code_text"),
        F.col("path").contains("/api/").alias("is_api"),
        F.lower(C.trim_space("cookie")).alias("cookie_norm"),
        F.substring("body", 1, 20).alias("body_head"),
    )


STRING_FUNCTIONS_SQL = """
SELECT request_id, client_id || '/' || path AS label, 'HTTP' || CAST(status AS VARCHAR) AS code_text,
       contains(path, '/api/') AS is_api,
       lower(trim(cookie, ' ' || chr(9) || chr(13) || chr(10))) AS cookie_norm, substr(body, 1, 20) AS body_head
FROM request_log
"""


def nested_functions(events: DataFrame, requests: DataFrame) -> DataFrame:
    none_s, none_b, none_n = F.lit(None).cast("string"), F.lit(None).cast("boolean"), F.lit(None).cast("long")
    ev = events.select(
        F.lit("event").alias("branch"), F.col("user_id").cast("string").alias("key"),
        F.col("payload.ref").alias("first"), none_s.alias("last"), F.col("payload.ok").alias("flag"),
        none_n.alias("n_items"),
    )
    rq = requests.select(
        F.lit("request").alias("branch"), F.col("request_id").cast("string").alias("key"),
        C.json_key_or("body", "instance", "unknown").alias("first"), none_s.alias("last"), none_b.alias("flag"),
        none_n.alias("n_items"),
    )
    cl = requests.groupBy("client_id").agg(
        F.min(F.struct("n", "backend"))["backend"].alias("first"),
        F.max(F.struct("n", "backend"))["backend"].alias("last"),
        F.count(F.lit(1)).alias("n_items"),
    ).select(
        F.lit("client").alias("branch"), F.col("client_id").alias("key"), "first", "last", none_b.alias("flag"),
        "n_items",
    )
    return ev.unionByName(rq).unionByName(cl)


NESTED_FUNCTIONS_SQL = """
SELECT 'event' AS branch, CAST(user_id AS VARCHAR) AS key, payload.ref AS first, NULL AS last, payload.ok AS flag,
       NULL AS n_items FROM user_events
UNION ALL
SELECT 'request', CAST(request_id AS VARCHAR),
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.instance') IS NOT NULL
            THEN json_extract_string(body, '$.instance') ELSE 'unknown' END, NULL, NULL, NULL FROM request_log
UNION ALL
SELECT 'client', client_id, arg_min_null(backend, n), arg_max_null(backend, n), NULL, count(*) FROM request_log
GROUP BY client_id
"""

# Numeric transaction fields emitted as points.
UNPIVOT_FIELDS = ("TransactionAmt", "C1", "C2", "C3", "C4", "C5", "C6", "D1", "D2", "D3", "D4")


def fields_unpivot(tx: DataFrame, fields=UNPIVOT_FIELDS) -> DataFrame:
    points = F.array(*[
        F.struct(F.lit(f).alias("field"), F.when(present(f), F.col(f).cast("double")).alias("value")) for f in fields
    ])
    return tx.select("TransactionID", "card1", F.explode(points).alias("p")).where(F.col("p.value").isNotNull()).select(
        "TransactionID", "card1", "p.field", "p.value"
    )


FIELDS_UNPIVOT_SQL = """
SELECT TransactionID, card1, field, value FROM (
  UNPIVOT (SELECT TransactionID, card1, TransactionAmt, C1, C2, C3, C4, C5, C6, D1, D2, D3, D4 FROM card_transactions)
  ON TransactionAmt, C1, C2, C3, C4, C5, C6, D1, D2, D3, D4 INTO NAME field VALUE value
) WHERE NOT isnan(value)
"""


def date_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return date_functions(read_table(spark, root, "user_events"))


def interval_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return interval_functions(read_table(spark, root, "sensor_readings"))


def math_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return math_functions(read_table(spark, root, "card_transactions"))


def string_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return string_functions(read_table(spark, root, "request_log"))


def nested_functions_job(spark: SparkSession, root: str) -> DataFrame:
    return nested_functions(read_table(spark, root, "user_events"), read_table(spark, root, "request_log"))


def fields_unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    return fields_unpivot(read_table(spark, root, "card_transactions"))
