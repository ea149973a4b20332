"""Text formats: CSV with a header, headerless tab-separated files, and line protocol.

All parsing and rendering is done with built-in column expressions (splits on
unescaped separators, regex replacement, casts), so it runs inside whole-stage
codegen on the executors; nothing is parsed row by row in Python.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text form used by the CSV and tab-separated formats (UTC).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


# ------------------------------------------------------------------------- CSV/TSV


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header; NULL as an empty field; UTC ISO timestamps."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Headerless delimited text: fields in column order, NULL as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", False)
        .option("sep", sep)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Headerless delimited text with names and types from ``schema``.

    FAILFAST turns a line with a wrong field count or an unparsable value into an error
    of the job that consumes the rows, so a load built on it commits nothing.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


# -------------------------------------------------------------------- line protocol


def escape_tag(c: Column) -> Column:
    """Backslash-escape comma, space, equals sign and backslash in a tag key or value."""
    return F.regexp_replace(c, r"([, =\\])", r"\\$1")


def unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"\\([, =\\])", "$1")


def to_points(
    df: DataFrame, measurement: str, tags: list[str], field: str, time: str, field_name: str | None = None
) -> DataFrame:
    """One line-protocol line per row with a non-NULL ``field``: measurement,tags name=v ns. NULL tags are left out."""
    tag_text = [F.coalesce(F.concat(F.lit(f",{t}="), escape_tag(F.col(t))), F.lit("")) for t in tags]
    ns = (F.unix_micros(F.col(time)) * F.lit(1000)).cast("string")
    line = F.concat(
        F.lit(measurement), *tag_text, F.lit(f" {field_name or field}="), F.col(field).cast("string"), F.lit(" "), ns
    )
    present = F.col(field).isNotNull() & F.col(time).isNotNull()
    return df.where(present).select(line.alias("line"))


def to_text_points(
    df: DataFrame, measurement: str, tags: list[str], fields: list[str], time: str | None = None,
    omit_empty: Collection[str] = (),
) -> DataFrame:
    """One line-protocol line with quoted text fields per row that has any field: measurement,tags name="text",... ns.

    NULL fields, NULL or empty tags, and empty fields named in ``omit_empty`` are left out. Without ``time``, or where it
    is NULL, the line ends after the fields.
    """
    tag_text = [F.coalesce(F.when(F.col(t) != "", F.concat(F.lit(f",{t}="), escape_tag(F.col(t)))), F.lit("")) for t in tags]

    def quoted(name: str) -> Column:
        text = F.nullif(F.col(name), F.lit("")) if name in omit_empty else F.col(name)
        return F.concat(F.lit(f'{name}="'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))

    field_text = F.concat_ws(",", *[quoted(f) for f in fields])
    ns = F.concat(F.lit(" "), (F.unix_micros(F.col(time)) * F.lit(1000)).cast("string")) if time else F.lit("")
    line = F.concat(F.lit(measurement), *tag_text, F.lit(" "), field_text, F.coalesce(ns, F.lit("")))
    return df.where(field_text != "").select(line.alias("line"))


def parts_between(text: Column, sign: str) -> Column:
    """``text`` cut at every ``sign`` that no backslash escapes. Each part is matched from its start, escaped pairs first."""
    # The sign added at the end closes the last part, so a backslash there escapes nothing.
    part = rf"(?s)\G((?:[^\\{sign}]++|\\.(?!\z)|\\(?=.\z))*+){sign}"
    escaped = F.regexp_extract_all(F.concat(text, F.lit(sign)), F.lit(part), 1)
    return F.when(~text.contains("\\"), F.split(text, sign)).otherwise(escaped)


def kv(pair: Column) -> Column:
    """``key=value`` split at the first unescaped equals sign; the pair alone where there is none."""
    key = r"(?s)^((?:[^\\=]++|\\.)*+)="
    both = F.array(F.regexp_extract(pair, key, 1), F.regexp_extract(pair, f"{key}(.*)$", 2))
    escaped = F.when(pair.rlike(key), both).otherwise(F.array(pair))
    return F.when(~pair.contains("\\"), F.split(pair, "=", 2)).otherwise(escaped)


def parse_points(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse line protocol into (points, rejects).

    ``points``: one row per field of each valid line with measurement, unescaped tag map,
    field name, numeric value and time (nanoseconds truncated to microseconds).
    ``rejects``: lines without a measurement, without a field set, or without a numeric
    time, with the reason.
    """
    parts = parts_between(F.col(line), " ")
    head = parts_between(parts[0], ",")
    fields = parts_between(F.try_element_at(parts, F.lit(2)), ",")
    raw_time = F.try_element_at(parts, F.lit(3))
    parsed = lines.select(
        F.col(line).alias("line"),
        unescape(head[0]).alias("measurement"),
        F.slice(head, F.lit(2), F.size(head)).alias("tag_parts"),
        F.when(F.size(parts) >= 2, fields).alias("field_parts"),
        F.size(parts).alias("n_parts"),
        raw_time.alias("raw_time"),
    )
    reason = (
        F.when(F.col("measurement").isNull() | (F.col("measurement") == ""), F.lit("no measurement"))
        .when(
            F.col("field_parts").isNull()
            | F.exists("field_parts", lambda p: (F.size(kv(p)) < 2) | (kv(p)[0] == "")),
            F.lit("no field set"),
        )
        .when((F.col("n_parts") != 3) | ~F.col("raw_time").rlike(r"^-?[0-9]+$"), F.lit("no numeric time"))
    )
    checked = parsed.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("line", "reason")
    good = checked.where(F.col("reason").isNull())
    tags = F.map_from_entries(F.transform(
        "tag_parts", lambda p: F.struct(unescape(kv(p)[0]).alias("k"), unescape(F.try_element_at(kv(p), F.lit(2))).alias("v"))
    ))
    micros = F.floor(F.col("raw_time").cast("decimal(38,0)") / 1000).cast("long")
    exploded = good.select(
        "measurement", tags.alias("tags"), F.timestamp_micros(micros).alias("time"),
        F.explode("field_parts").alias("fp"),
    )
    value = F.try_element_at(kv(F.col("fp")), F.lit(2))
    numeric = F.regexp_replace(value, r"[iu]$", "")
    points = exploded.select(
        "measurement", "tags", unescape(kv(F.col("fp"))[0]).alias("field"),
        numeric.try_cast("double").alias("value_double"),
        "time",
    )
    return points, rejects
