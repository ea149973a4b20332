"""Declared schemas of the tables the jobs read.

Reading with a declared schema keeps types stable across files, fails fast on a
mismatch, and lets the Parquet reader prune columns without schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("type", T.StringType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("reading_time", T.TimestampType()),
    T.StructField("reading_value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ALERTS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("description", T.StringType()),
])

PAYLOAD = T.StructType([
    T.StructField("ref", T.StringType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("ok", T.BooleanType()),
])

USER_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("payload", PAYLOAD),
])

CARD_TRANSACTIONS = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("TransactionDT", T.LongType()),
        T.StructField("TransactionAmt", T.DoubleType()),
        T.StructField("ProductCD", T.StringType()),
        T.StructField("card1", T.LongType()),
        T.StructField("card2", T.DoubleType()),
        T.StructField("card3", T.DoubleType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card5", T.DoubleType()),
        T.StructField("card6", T.StringType()),
        T.StructField("addr1", T.DoubleType()),
        T.StructField("addr2", T.DoubleType()),
        T.StructField("dist1", T.DoubleType()),
        T.StructField("dist2", T.DoubleType()),
        T.StructField("P_emaildomain", T.StringType()),
        T.StructField("R_emaildomain", T.StringType()),
    ]
    + [T.StructField(f"C{i}", T.DoubleType()) for i in range(1, 7)]
    + [T.StructField(f"D{i}", T.DoubleType()) for i in range(1, 5)]
    + [T.StructField(f"M{i}", T.StringType()) for i in range(1, 4)]
    + [T.StructField(f"V{i}", T.DoubleType()) for i in range(1, 9)]
)

CARD_IDENTITY = T.StructType([
    T.StructField("TransactionID", T.LongType()),
    T.StructField("DeviceType", T.StringType()),
    T.StructField("DeviceInfo", T.StringType()),
    T.StructField("id_01", T.DoubleType()),
    T.StructField("id_02", T.DoubleType()),
    T.StructField("id_12", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("backend", T.StringType()),
    T.StructField("cookie", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HEALTH_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("backend", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
])

SPANS = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("parent_span_id", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
])

COUNTER_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("sample_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

STREAM_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

LANDED_READINGS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "devices": DEVICES,
    "sensors": SENSORS,
    "sensor_readings": SENSOR_READINGS,
    "alerts": ALERTS,
    "user_events": USER_EVENTS,
    "card_transactions": CARD_TRANSACTIONS,
    "card_identity": CARD_IDENTITY,
    "request_log": REQUEST_LOG,
    "health_probes": HEALTH_PROBES,
    "spans": SPANS,
    "counter_samples": COUNTER_SAMPLES,
    "stream_messages": STREAM_MESSAGES,
    "sensor_data": SENSOR_DATA,
    "landed_readings": LANDED_READINGS,
}

# Required (NOT NULL) columns of the sensor-fleet tables, checked on load.
REQUIRED = {
    "devices": ["device_id"],
    "sensors": ["sensor_id"],
    "sensor_readings": ["reading_id", "sensor_id", "reading_time"],
    "alerts": ["alert_id"],
}
