"""Stream jobs on small landed files: results, resumption, replay of a batch, bad input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.plans.iot import daily_rollup
from fleetlake.schemas import SENSOR_READINGS, SPANS
from fleetlake.streaming import readings, signals


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit record so the next start replays that batch, as after a crash."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def multiset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


READINGS_1 = [
    ("r1", "s1", "d1", t("2024-03-01 10:00:00"), 1.5, t("2024-03-01 10:00:05")),
    ("r1", "s1", "d1", t("2024-03-01 10:00:00"), 1.5, t("2024-03-01 10:00:05")),  # a copy stays a copy
    ("r2", "s2", "d1", t("2024-03-01 23:59:59"), None, t("2024-03-02 00:00:01")),
]
READINGS_2 = [
    ("r3", "s1", "d1", t("2024-03-02 00:00:00"), 2.0, t("2024-03-02 00:00:02")),
    ("r4", "s3", "d2", t("2023-01-01 00:00:00"), -4.0, t("2024-03-02 00:00:03")),  # a year late
]


def test_reading_load_is_exactly_once_across_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="reading-load-")
    landing, table, ck = f"{base}/landing", f"{base}/table", f"{base}/ck"
    land(spark, READINGS_1, SENSOR_READINGS, landing)
    readings.stream_reading_load(spark, landing, table, ck)
    land(spark, READINGS_2, SENSOR_READINGS, landing)
    readings.stream_reading_load(spark, landing, table, ck)
    forget_last_commit(ck)
    out = readings.stream_reading_load(spark, landing, table, ck)
    cols = SENSOR_READINGS.fieldNames()
    want = sorted(READINGS_1 + READINGS_2, key=lambda r: tuple((x is None, x) for x in r))
    assert sorted(multiset(out, cols), key=lambda r: tuple((x is None, x) for x in r)) == want


def test_reading_load_fails_on_a_row_without_required_fields(spark):
    base = tempfile.mkdtemp(prefix="reading-bad-")
    # made up for the test: a reading without its id
    bad = [(None, "s1", "d1", t("2024-03-01 10:00:00"), 1.0, t("2024-03-01 10:00:01"))]
    land(spark, bad, SENSOR_READINGS, f"{base}/landing")
    with pytest.raises(StreamingQueryException):
        readings.stream_reading_load(spark, f"{base}/landing", f"{base}/table", f"{base}/ck")


def test_daily_rollup_counts_late_rows_and_replays_once(spark):
    base = tempfile.mkdtemp(prefix="rollup-")
    landing, parts, ck = f"{base}/landing", f"{base}/partials", f"{base}/ck"
    land(spark, READINGS_1, SENSOR_READINGS, landing)
    readings.stream_daily_rollup(spark, landing, parts, ck)
    land(spark, READINGS_2, SENSOR_READINGS, landing)
    readings.stream_daily_rollup(spark, landing, parts, ck)
    forget_last_commit(ck)
    out = readings.stream_daily_rollup(spark, landing, parts, ck)
    want = daily_rollup(spark.createDataFrame(READINGS_1 + READINGS_2, SENSOR_READINGS))
    cols = ["device_id", "day", "reading_count", "value_sum"]
    assert multiset(out, cols) == multiset(want, cols)


def span(span_id, service, start, err):
    return (span_id, "tr", None, service, "op", t(start), 10, err, 200)


def test_counters_count_each_span_once_and_keep_late_spans(spark):
    base = tempfile.mkdtemp(prefix="counters-")
    landing, upd, ck = f"{base}/landing", f"{base}/updates", f"{base}/ck"
    land(spark, [span("a", "api", "2024-01-01 00:00:10", True), span("b", "api", "2024-01-01 00:00:50", False)],
         SPANS, landing)
    signals.stream_counters(spark, landing, upd, ck)
    # a redelivered span, a later window, and a span older than anything seen so far
    land(spark, [span("a", "api", "2024-01-01 00:00:10", True), span("c", "api", "2024-01-01 00:05:00", False),
                 span("d", "db", "2023-12-31 23:00:00", True)], SPANS, landing)
    signals.stream_counters(spark, landing, upd, ck)
    forget_last_commit(ck)
    out = signals.stream_counters(spark, landing, upd, ck)
    got = {(r["service"], r["window_start"]): (r["request_count"], r["error_count"]) for r in out.collect()}
    assert got == {
        ("api", t("2024-01-01 00:00:00")): (2, 1),
        ("api", t("2024-01-01 00:05:00")): (1, 0),
        ("db", t("2023-12-31 23:00:00")): (1, 1),
    }


def test_malformed_csv_fails_the_load(spark, tmp_path):
    # made up for the test: the value of the second reading is no number
    (tmp_path / "landing").mkdir()
    lines = ["r1,s1,d1,2024-03-01T10:00:00Z,1.5,2024-03-01T10:00:05Z", "r2,s1,d1,2024-03-01T10:00:00Z,warm,2024-03-01T10:00:05Z"]
    (tmp_path / "landing" / "a.csv").write_text(lines[0] + "\n")
    args = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/ck")
    assert readings.stream_reading_load(spark, *args, fmt="csv").count() == 1
    (tmp_path / "landing" / "b.csv").write_text("\n".join(lines) + "\n")
    with pytest.raises(StreamingQueryException):
        readings.stream_reading_load(spark, *args, fmt="csv")
    assert spark.read.parquet(args[1]).count() == 1


def test_route_signals_fans_out_every_row_once(spark):
    base = tempfile.mkdtemp(prefix="route-")
    rows = [span("a", "api", "2024-01-01 00:00:10", True)] * 2 + [span("b", "db", "2024-01-01 00:00:20", False)]
    land(spark, rows, SPANS, f"{base}/traces")
    landings = {"traces": f"{base}/traces"}
    routes = {"traces": ("trace_store", "debug_store")}
    signals.route_signals(spark, landings, f"{base}/sinks", f"{base}/ck", routes)
    out = signals.route_signals(spark, landings, f"{base}/sinks", f"{base}/ck", routes)
    assert multiset(out, ["sink", "signal", "row_count"]) == [("debug_store", "traces", 3), ("trace_store", "traces", 3)]
