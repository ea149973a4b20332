"""Order-dependent operators that stay balanced under key skew.

A window partitioned by a key sends every row of that key to one task, so a key
holding a third of the rows makes one task do a third of the work. The helpers here
instead cut ``by + order`` into ranges (a hot key spans several ranges) and run an
ordinary window inside each (range, key). What earlier ranges hold of the same key
enters as one extra row in front: the sum so far, or the last values. These rows come
from a summary with at most one row per (range, key).

All order columns are ascending. Ties in ``order`` are broken arbitrarily, so callers
include a unique column (or accept any order among exact copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.session import stored

PART = "_range_part"
#: Rows in one range, where a caller knows how many rows it has.
RANGE_ROWS = 50_000


def ranges_for(spark: SparkSession, rows: int) -> int:
    """Ranges for so many rows: a small table needs few, and each costs a task and a file. Never more than shuffle partitions."""
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // RANGE_ROWS)))


def cut_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows with the number of their range of ``by + order``, written once to the shared work folder.

    Spark samples a bounded number of keys to balance the ranges. The numbers are stored with
    the rows, so all readers and all retries agree on them. The operators below cut their
    input themselves, unless it has been cut before: steps in the same order can share one cut.
    """
    if PART in df.columns:
        return df
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *by, *order).withColumn(PART, F.spark_partition_id()), "ranges")


def _after_carry(rows: DataFrame, carry: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``rows`` and the ``carry`` rows that go before them; ``_v_<col>`` holds the values of both."""
    own = rows.select("*", F.lit(True).alias("_own"), *[F.col(c).alias(f"_v_{c}") for c in cols])
    return own.unionByName(carry.withColumn("_own", F.lit(False)), allowMissingColumns=True)


def _add(df: DataFrame, merged: DataFrame, new: Sequence[Column]) -> DataFrame:
    """The input's own columns and rows with the ``new`` window columns."""
    return merged.select(*df.columns, "_own", *new).where("_own").drop("_own")


def _earlier(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)


def _within(by: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(PART, *by).orderBy("_own", *order)


def _running(
    aggregate, df: DataFrame, by: Sequence[str], order: Sequence[str], cols: Sequence[str], partitions: int | None, suffix: str,
    whole: str | None = None,
) -> DataFrame:
    """A running aggregate whose value over several ranges is that of its values in each.

    ``whole`` is the suffix of further columns with the aggregate over all rows of ``by``.
    """
    ranged = cut_ranges(df, by, order, partitions)
    totals = ranged.groupBy(PART, *by).agg(*[aggregate(c).alias(f"_v_{c}") for c in cols])
    carry = totals.select(
        PART, *by, *[aggregate(f"_v_{c}").over(_earlier(by)).alias(f"_v_{c}") for c in cols],
        *[aggregate(f"_v_{c}").over(Window.partitionBy(*by)).alias(f"_w_{c}") for c in cols if whole],
    )
    upto = _within(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = [aggregate(f"_v_{c}").over(upto).alias(f"{c}{suffix}") for c in cols]
    new += [F.first(f"_w_{c}").over(upto).alias(f"{c}{whole}") for c in cols if whole]
    return _add(df, _after_carry(ranged, carry, cols), new)


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    partitions: int | None = None,
    suffix: str = "_cum",
    whole: str | None = None,
) -> DataFrame:
    """Add ``<col><suffix>``: the inclusive running sum of each col within ``by``, in ``order``.

    With ``whole``, also add ``<col><whole>``: the sum over all rows of ``by``.
    """
    return _running(F.sum, df, by, order, cols, partitions, suffix, whole)


def running_minima(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    partitions: int | None = None,
    suffix: str = "_min",
) -> DataFrame:
    """Add ``<col><suffix>``: the least value of each col up to the row within ``by``, in ``order``."""
    return _running(F.min, df, by, order, cols, partitions, suffix)


def previous_values(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    partitions: int | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><col>``: the col of the previous row within ``by`` in ``order`` (NULL on the first)."""
    ranged = cut_ranges(df, by, order, partitions)
    values = F.struct(*[F.col(c).alias(f"_v_{c}") for c in cols])
    last = ranged.groupBy(PART, *by).agg(F.max_by(values, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*by).orderBy(PART))
    carry = last.select(PART, *by, before.alias("_last")).where("_last is not null").select(PART, *by, "_last.*")
    return _add(df, _after_carry(ranged, carry, cols),
                [F.lag(f"_v_{c}").over(_within(by, order)).alias(f"{prefix}{c}") for c in cols])


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    partitions: int | None = None,
    prefix: str = "last_",
) -> DataFrame:
    """Add ``<prefix><col>``: the latest non-NULL col at or before each row within ``by``."""
    ranged = cut_ranges(df, by, order, partitions)
    last = ranged.groupBy(PART, *by).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_v_{c}") for c in cols]
    )
    carry = last.select(
        PART, *by, *[F.last(f"_v_{c}", ignorenulls=True).over(_earlier(by)).alias(f"_v_{c}") for c in cols]
    )
    upto = _within(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _add(df, _after_carry(ranged, carry, cols),
                [F.last(f"_v_{c}", ignorenulls=True).over(upto).alias(f"{prefix}{c}") for c in cols])


def positions(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n within ``by`` in ``order`` without funnelling a group into one task."""
    one = "_one"
    counted = running_sums(df.withColumn(one, F.lit(1).cast("long")), by, order, [one], partitions)
    return counted.withColumnRenamed(f"{one}_cum", name).drop(one)


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A portable 32-bit hash of the columns and a seed: the first 8 hex digits of an MD5."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(p, F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
