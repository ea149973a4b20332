"""Session conventions shared by every job: UTC time and a shared working folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every date and window in the library is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON text may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write snapshots and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset in a local
    session, a folder under the SQL warehouse is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` and the snapshots agree. On a
    cluster the setting is required, as machines do not share their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path for one run of one job."""
    return f"{work_root(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:16]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared checkpoint folder, lineage cut.

    A reliable checkpoint survives a lost executor (unlike a local one), so a step that
    many later steps read is neither recomputed by each nor lost with a machine.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as Parquet in the shared work folder.

    Later steps read only the columns they need, a lost executor costs a reread and not a
    recomputation, and row or range numbers stay the same for every reader.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
