"""User events stored so that the events of a few users can be read without everyone else's."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import USER_EVENTS
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table

#: Ids in one pushed-down filter (Parquet turns longer lists into a range), and ids beyond which the list is joined instead.
FILTER_IDS, PUSHED_IDS = 10, 1000
#: Distinct users that a Bloom filter expects in one row group.
FILTER_USERS = 100_000


def store_events(events: DataFrame, target: str, row_group_bytes: int = 16 << 20) -> None:
    """Append events ordered by user, with a Bloom filter of the users in every row group.

    The bounds of a row group leave out users below and above, its filter those in between. Later appends keep both.
    """
    writer = events.repartitionByRange("user_id", "created_at").sortWithinPartitions("user_id", "created_at").write.mode("append")
    options = {"parquet.bloom.filter.enabled#user_id": "true", "parquet.bloom.filter.expected.ndv#user_id": str(FILTER_USERS),
               "parquet.enable.dictionary#user_id": "false", "parquet.block.size": str(row_group_bytes)}
    writer.options(**options).parquet(target)


def lookup_events(spark: SparkSession, target: str, user_ids: Sequence[int]) -> DataFrame:
    """All stored events of the users on the list, as stored. An id named twice counts once.

    A longer list than PUSHED_IDS reads the users between its least and greatest id and joins them with the list.
    """
    events, ids = spark.read.schema(USER_EVENTS).parquet(target), sorted(set(user_ids))
    if len(ids) > PUSHED_IDS:
        listed = spark.createDataFrame([(i,) for i in ids], "user_id long")
        return events.where(F.col("user_id").between(ids[0], ids[-1])).join(listed, "user_id", "left_semi")
    groups = [F.col("user_id").isin(ids[i : i + FILTER_IDS]) for i in range(0, len(ids), FILTER_IDS)]
    return events.where(reduce(lambda a, b: a | b, groups, F.lit(False)))


def document_lookup_job(spark: SparkSession, root: str, user_ids: Sequence[int] = (1, 999, 1001, 1002)) -> DataFrame:
    """Store the events, then answer the list from the store."""
    target = new_work_dir(spark, "event_store")
    store_events(read_table(spark, root, "user_events"), target)
    return lookup_events(spark, target, user_ids)


DOCUMENT_LOOKUP_SQL = "SELECT * FROM user_events WHERE user_id IN (1, 999, 1001, 1002)"
