"""Reports, layouts and stored tables: against SQL over the same files, by reading back, and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fleet_reports, fraud, iot, layouts, loads, stored_tables, telemetry
from fleetlake.sources.tables import read_table
from fleetlake.streaming.readings import parse_reading_lines
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (fleet_reports.fleet_health_report_job, fleet_reports.FLEET_HEALTH_REPORT_SQL),
    (fleet_reports.alert_reading_context_job, fleet_reports.ALERT_READING_CONTEXT_SQL),
    (fleet_reports.sensor_data_avg_by_day_job, fleet_reports.SENSOR_DATA_AVG_BY_DAY_SQL),
    (stored_tables.stored_reading_merge_job, stored_tables.STORED_READING_MERGE_SQL),
    (stored_tables.daily_avg_restatements_job, stored_tables.DAILY_AVG_RESTATEMENTS_SQL),
    (layouts.reading_chunk_layout_job, layouts.READING_CHUNK_LAYOUT_SQL),
    (layouts.keyrange_event_load_job, layouts.KEYRANGE_EVENT_LOAD_SQL),
    (loads.metadata_points_export_job, loads.METADATA_POINTS_EXPORT_SQL),
    (telemetry.service_self_time_job, telemetry.SERVICE_SELF_TIME_SQL),
    (fraud.rarity_features_job, fraud.RARITY_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_merged_readings_equal_a_full_upsert(spark, sf, tmp_path):
    table = str(tmp_path / "readings")
    before, batch = stored_tables._before_and_after(spark, sf, "2024-03-20")
    stored_tables.create_readings(before, table)
    first = stored_tables.month_folders(spark, table)
    stored_tables.merge_readings(batch, table)
    whole = loads.reading_upsert(read_table(spark, sf, "sensor_readings"), str(tmp_path / "upserted"))
    merged = stored_tables.read_readings(spark, table)
    assert rows_of_spark(merged) == rows_of_spark(whole)

    months = {r[0] for r in batch.select(loads.month_of("reading_time")).distinct().collect()}
    second = stored_tables.month_folders(spark, table)
    assert {m for m, folder in second.items() if first.get(m) != folder} == months and set(first) - months
    again = stored_tables.merge_readings(batch, table).agg(F.sum("inserted"), F.sum("keys_after") - F.sum("keys_before")).first()
    assert tuple(again) == (0, 0)
    assert rows_of_spark(stored_tables.read_readings(spark, table)) == rows_of_spark(whole)
    assert stored_tables.merge_readings(batch.limit(0), table).count() == 0
    assert stored_tables.month_folders(spark, table).keys() == second.keys()


def test_expiry_rewrites_one_month(spark, odd, tmp_path):
    table, limit = str(tmp_path / "readings"), dt.datetime(2024, 2, 10, 6, tzinfo=dt.UTC)
    stored_tables.create_readings(read_table(spark, odd, "sensor_readings"), table)
    whole, first = stored_tables.read_readings(spark, table), stored_tables.month_folders(spark, table)
    stored_tables.expire_readings(spark, table, limit)
    second = stored_tables.month_folders(spark, table)
    assert rows_of_spark(stored_tables.read_readings(spark, table)) == rows_of_spark(whole.where(F.col("reading_time") >= F.lit(limit)))
    assert min(second) == 202402 and {m for m in second if second[m] != first[m]} == {202402}
    stored_tables.expire_readings(spark, table, "2100-01-01")
    assert stored_tables.read_readings(spark, table).count() == 0


def test_restated_rollup_equals_a_full_one(spark, sf, tmp_path):
    table = str(tmp_path / "rollup")
    before, batch = stored_tables._before_and_after(spark, sf, "2024-03-01")
    stored_tables.publish_rollup(before, table)
    stored_tables.restate_daily_averages(batch, table)
    assert_same(stored_tables.read_rollup(spark, table), duck(sf), iot.DAILY_ROLLUP_SQL)


def test_layouts_keep_every_row(spark, odd, tmp_path):
    readings, events = read_table(spark, odd, "sensor_readings"), read_table(spark, odd, "user_events")
    layouts.write_chunks(readings, str(tmp_path / "chunks"))
    assert rows_of_spark(layouts.read_chunks(spark, str(tmp_path / "chunks")), readings.columns) == rows_of_spark(readings)
    layouts.write_key_ranges(events, str(tmp_path / "ranges"))
    back = layouts.read_key_ranges(spark, str(tmp_path / "ranges"))
    text = [F.to_json(F.struct(*events.columns)).alias("row")]
    assert rows_of_spark(back.select(*text)) == rows_of_spark(events.select(*text))


def test_key_ranges_keep_users_in_time_order(spark, sf, tmp_path):
    layouts.write_key_ranges(read_table(spark, sf, "user_events"), str(tmp_path / "ranges"))
    back = layouts.read_key_ranges(spark, str(tmp_path / "ranges"))
    stored = back.select("user_id", "created_at", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    rows = sorted(stored.collect(), key=lambda r: (r.file, r.at))  # a stable sort keeps the order within a file
    last: dict[int, dt.datetime] = {}
    for r in rows:
        at = r.created_at or dt.datetime.min
        assert last.get(r.user_id, dt.datetime.min) <= at
        last[r.user_id] = at


def test_every_copy_of_a_shard_counts_on_its_node(spark):
    shards = spark.createDataFrame([(0, 6), (1, 2)], "shard int, row_count long")
    placement = spark.createDataFrame([(0, "a"), (0, "b"), (1, "a"), (2, "c")], "shard int, node string")
    found = {r.node: tuple(r)[1:] for r in layouts.node_distribution(shards, placement).collect()}
    assert found == {"a": (2, 8, 8 / 14), "b": (1, 6, 6 / 14), "c": (1, 0, 0.0)}
    empty = layouts.node_distribution(shards.limit(0), placement).collect()
    assert {r.share for r in empty} == {None}


def test_readings_on_the_edges_of_the_look_back(spark):
    noon = dt.datetime(2024, 1, 1, 12, tzinfo=dt.UTC)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    times = {"at start": noon - hour, "too early": noon - hour - tick, "last": noon - tick, "at alert": noon}
    readings = spark.createDataFrame(
        [(name, "d", t, float(i)) for i, (name, t) in enumerate(times.items())] * 2 + [("null", "d", noon - tick, None), ("other", None, noon - tick, 9.0)],
        "reading_id string, device_id string, reading_time timestamp, reading_value double",
    )
    alerts = spark.createDataFrame(
        [("a", "d", "x", noon), ("b", "d", "x", noon), ("c", None, "x", noon), ("e", "d", None, noon + 3 * hour)],
        "alert_id string, device_id string, alert_type string, alert_time timestamp",
    )
    found = {r.alert_id: tuple(r)[4:] for r in fleet_reports.alert_reading_context(alerts, readings).collect()}
    assert found == {"a": (2, 0.0, 2.0, 1.0), "b": (2, 0.0, 2.0, 1.0), "c": (0, None, None, None), "e": (0, None, None, None)}


def test_malformed_lines_get_their_first_reason(spark):
    # Lines made up for the test, good and damaged.
    lines = {
        "r,s,2024-01-31 10:00:00,1.5": None, "r,s,2024-01-31T10:00:00.123456,": None, "r,s,2024-01-31 10:00:00,-1e-05": None,
        "r,s,2024-01-31 10:00:00,1,5": "fields", "": "fields", "# comment": "fields", None: "fields", ",s,x,y": "id", "r,,x,y": "id",
        "reading_id,sensor_id,reading_time,reading_value": "time", "r,s,2024-02-30 10:00:00,1": "time", "r,s,2024-01-31 24:00:00,1": "time",
        "r,s,2024-01-31 10:00,1": "time", "r,s,2024-01-31 10:00:00.1234567,1": "time", "r,s,2024-01-31 10:00:00Z,1": "time",
        "r,s,2024-01-31 10:00:00,nan": "value", "r,s,2024-01-31 10:00:00,1e999": "value", "r,s,2024-01-31 10:00:00, 1": "value",
        "r,s,2024-01-31 10:00:00,1.": "value", "r,s,2024-01-31 10:00:00,1d": "value",
    }
    rows = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, file_name string, line string")
    assert {r.line: r.reason for r in parse_reading_lines(rows).collect()} == lines


def test_self_time_of_a_small_trace(spark):
    spans = spark.createDataFrame(
        [("a", "t", None, "web", "get", 100, False), ("b", "t", "a", "db", "read", 30, True), ("b", "t", "a", "db", "read", 30, True),
         ("c", "t", "a", "db", "read", 90, False), ("d", "t", "lost", "db", "write", 20, False)],
        "span_id string, trace_id string, parent_span_id string, service string, operation string, duration_us long, is_error boolean",
    )
    found = {r.operation: (r.span_count, r.error_count, r.total_us, r.self_us) for r in telemetry.service_self_time(spans).collect()}
    assert found == {"get": (1, 0, 100, 0), "read": (2, 1, 120, 120), "write": (1, 0, 20, 20)}
