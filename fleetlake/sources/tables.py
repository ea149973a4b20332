"""Typed scans of the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import TABLES
from fleetlake.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (UTC session)."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def catalog_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The tables and views of a catalog database (the current one by default)."""
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


def reshape_columns(
    df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
    constants: dict[str, object] | None = None,
) -> DataFrame:
    """Keep some columns (all by default), rename some and add constant columns, in one projection."""
    rename = rename or {}
    cols = [F.col(c).alias(rename.get(c, c)) for c in (keep or df.columns)]
    return df.select(*cols, *[F.lit(v).alias(k) for k, v in (constants or {}).items()])
