"""Ordered operators on a hot key that spans many ranges, against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import ordering


def hot_rows(spark, tasks=6):
    """Made-up rows: one key holds most of them, another is NULL, and a third of the values are missing."""
    key = F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 == 7, None).otherwise(F.concat(F.lit("k"), F.col("id") % 50))
    value = F.when(F.col("id") % 3 > 0, F.col("id") * 7 % 11)
    return spark.range(0, 3000, 1, tasks).select(key.alias("k"), (F.col("id") * 7919 % 3001).alias("t"), value.alias("v"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_match_plain_windows(spark):
    rows = hot_rows(spark)
    w = Window.partitionBy("k").orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cases = [
        (ordering.running_sums(rows, ["k"], ["t"], ["v"], 7), F.sum("v").over(upto)),
        (ordering.previous_values(rows, ["k"], ["t"], ["v"], 7), F.lag("v").over(w)),
        (ordering.forward_fill(rows, ["k"], ["t"], ["v"], 7), F.last("v", ignorenulls=True).over(upto)),
        (ordering.positions(rows, ["t"], ["k"], partitions=7), F.row_number().over(w)),
    ]
    for found, plain in cases:
        assert rows_of(found) == rows_of(rows.select("*", plain.alias("x")))
    summed = ordering.running_sums(rows, ["k"], ["t"], ["v"], 7, whole="_all")
    assert rows_of(summed) == rows_of(rows.select("*", F.sum("v").over(upto).alias("x"), F.sum("v").over(Window.partitionBy("k")).alias("y")))
    assert ordering.positions(rows.limit(0), ["t"]).count() == 0


def test_hot_keys_are_cut_and_no_task_gets_all_rows(spark):
    cut = ordering.cut_ranges(hot_rows(spark, tasks=40), ["k"], ["t"], 8)
    sizes = [r["count"] for r in cut.groupBy(ordering.PART).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 3000 / 8
    plan = ordering.running_sums(cut, ["k"], ["t"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "TakeOrdered" not in plan


def test_few_rows_need_few_ranges(spark):
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [ordering.ranges_for(spark, n) for n in (0, 1, ordering.RANGE_ROWS, ordering.RANGE_ROWS + 1, 10**12)] == [1, 1, 1, 2, most]
