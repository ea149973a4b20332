"""Shared handling of text columns: table scans, bounded batches for Python workers, and stored intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import new_work_dir, use_utc

#: Rows a Python worker holds at a time. Texts can be long, so this bounds a worker's memory, not the row count of a job.
BATCH_ROWS = 1000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, with small batches set for the Python steps that read it."""
    use_utc(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) != BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
    return spark.read.parquet(f"{root}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; NULL is empty."""
    return [text or "" for text in column.to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as Parquet in the shared work folder.

    Later steps read the file, so a lost executor costs a reread and not a recomputation,
    and row numbers given before the write stay the same for every reader.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
