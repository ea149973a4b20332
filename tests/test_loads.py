"""Loads, exports, layouts and snapshots: counts against SQL, round trips and failure cases."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import loads as ld
from fleetlake.schemas import SENSOR_READINGS
from fleetlake.sources import formats
from tests.oracle import assert_same, duck


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-load-")


def _bag(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(ld.time_partitioned_write_job(spark, root), con, ld.TIME_PARTITIONED_WRITE_SQL)
    assert_same(ld.sensor_shard_load_job(spark, root), con, ld.SENSOR_SHARD_LOAD_SQL)
    assert_same(ld.reading_upsert_job(spark, root), con, ld.READING_UPSERT_SQL)
    assert_same(ld.retention_expire_job(spark, root), con, ld.RETENTION_EXPIRE_SQL)
    assert_same(ld.find_documents_job(spark, root), con, ld.FIND_DOCUMENTS_SQL)
    assert_same(ld.segment_ingest_job(spark, root), con, ld.SEGMENT_INGEST_SQL)
    assert_same(ld.sql_query_job(spark, root), con, ld.SQL_QUERY_SQL)


def test_iot_load_counts_and_quarantine(spark, odd):
    target = os.path.join(_fresh(), "fleet")
    first = {r["table_name"]: r for r in ld.iot_load(spark, odd, target).collect()}
    con = duck(odd)
    for name, cols in ld.REQUIRED.items():
        cond = " OR ".join(f"{c} IS NULL" for c in cols)
        n, bad = con.sql(f"SELECT count(*), count(*) FILTER (WHERE {cond}) FROM {name}").fetchall()[0]
        assert (first[name]["rows_in"], first[name]["rows_quarantined"]) == (n, bad)
        assert first[name]["rows_loaded"] == n - bad
    loaded = spark.read.parquet(f"{target}/sensor_readings")
    src = spark.read.parquet(f"{odd}/sensor_readings.parquet").where(
        F.col("reading_id").isNotNull() & F.col("sensor_id").isNotNull() & F.col("reading_time").isNotNull())
    assert _bag(loaded, SENSOR_READINGS.names) == _bag(src, SENSOR_READINGS.names)
    assert "month" in loaded.columns
    q = spark.read.parquet(f"{target}/quarantine")
    assert q.count() == sum(r["rows_quarantined"] for r in first.values())


def test_csv_round_trip(spark, odd):
    target = os.path.join(_fresh(), "csv")
    lines = ld.csv_export(spark.read.parquet(f"{odd}/sensor_readings.parquet"), target)
    src = spark.read.schema(SENSOR_READINGS).parquet(f"{odd}/sensor_readings.parquet")
    assert lines.count() == src.count()
    back = formats.read_csv(spark, target, SENSOR_READINGS)
    assert _bag(back) == _bag(src)
    for f in os.listdir(target):
        if f.endswith(".csv"):
            with open(os.path.join(target, f)) as fh:
                assert fh.readline().strip() == ",".join(ld.READING_COLUMNS)


def test_delimited_load_round_trip_and_failure(spark, odd):
    src = spark.read.schema(SENSOR_READINGS).parquet(f"{odd}/sensor_readings.parquet")
    base = _fresh()
    formats.write_delimited(src, f"{base}/tsv")
    loaded = ld.delimited_load(spark, f"{base}/tsv", f"{base}/table")
    assert _bag(loaded) == _bag(src)
    # A made-up malformed file: one line with too few fields, one with a bad timestamp.
    os.makedirs(f"{base}/bad")
    with open(f"{base}/bad/part-0.tsv", "w") as fh:
        fh.write("r1\ts1\td1\t2024-01-01 00:00:00.000000\t1.5\t2024-01-01 00:00:00.000000\n")
        fh.write("r2\ts1\td1\tnot-a-time\t1.5\t2024-01-01 00:00:00.000000\n")
        fh.write("r3\ts1\n")
    with pytest.raises(Exception):
        ld.delimited_load(spark, f"{base}/bad", f"{base}/bad_table")
    assert not os.path.exists(f"{base}/bad_table") or spark.read.schema(SENSOR_READINGS).parquet(
        f"{base}/bad_table").count() == 0


def test_points_round_trip_and_rejects(spark, odd):
    src = spark.read.schema(SENSOR_READINGS).parquet(f"{odd}/sensor_readings.parquet")
    base = _fresh()
    lines = ld.points_export(src, f"{base}/points_txt")
    assert lines.count() == src.where(F.col("reading_value").isNotNull()).count()
    pts = ld.points_ingest(spark, f"{base}/points_txt", f"{base}/ingested")
    got = collections.Counter(
        (r["measurement"], r["tags"]["sensor_id"], r["tags"]["device_id"], r["field"], r["value_double"], r["time"])
        for r in pts.collect())
    want = collections.Counter(
        ("sensor_readings", r["sensor_id"], r["device_id"], "value", r["reading_value"], r["reading_time"])
        for r in src.where(F.col("reading_value").isNotNull()).collect())
    assert got == want
    # Made-up lines: escaped tag text, then three malformed lines.
    bad = spark.createDataFrame(
        [("m,k=a\\ b\\,c f=1.5 1000",), ("m,k=a 1000",), (",k=a f=1 10",), ("m f=1 soon",)], "line string")
    ok, rej = formats.parse_points(bad)
    rows = ok.collect()
    assert [(r["tags"]["k"], r["value_double"]) for r in rows] == [("a b,c", 1.5)]
    assert sorted(r["reason"] for r in rej.collect()) == ["no field set", "no measurement", "no numeric time"]


def test_event_documents_equal_input(spark, odd):
    docs = ld.event_document_load(spark, odd, _fresh())
    src = spark.read.parquet(f"{odd}/user_events.parquet")
    assert _bag(docs) == _bag(src)


def test_shard_distribution_matches_sql(spark, sf):
    assert_same(ld.shard_distribution_job(spark, sf), duck(sf), ld.SHARD_DISTRIBUTION_SQL)


def test_plain_text_is_cut_without_patterns_and_as_escaped_text_is(spark):
    texts = ["", " ", "a", "a b", " a  b ", "a=b c==d", "=", "a\nb c"]
    plain = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    # A backslash before x escapes no sign, so these are cut at the same places.
    both = plain.select("t", F.concat(F.lit("\\x"), "t").alias("e"))
    cut = both.select("t", *[formats.parts_between(F.col(c), " ").alias(f"{c}_parts") for c in "te"], *[formats.kv(F.col(c)).alias(f"{c}_kv") for c in "te"])
    for row in cut.collect():
        if row.t is not None:
            assert row.t_parts == row.t.split(" ") and row.t_kv == row.t.split("=", 1)
            assert row.e_parts == ("\\x" + row.t).split(" ") and row.e_kv == ("\\x" + row.t).split("=", 1)
        else:
            assert row.t_parts is None and row.t_kv == [None]
    assert "split(t" in cut._jdf.queryExecution().toString()
