"""Row-level derivations checked against SQL over the same files, plus an unpivot round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import field_functions as ff
from fleetlake.plans import telemetry
from tests.oracle import assert_same, duck

CASES = [
    (ff.date_functions_job, ff.DATE_FUNCTIONS_SQL),
    (ff.interval_functions_job, ff.INTERVAL_FUNCTIONS_SQL),
    (ff.math_functions_job, ff.MATH_FUNCTIONS_SQL),
    (ff.string_functions_job, ff.STRING_FUNCTIONS_SQL),
    (ff.nested_functions_job, ff.NESTED_FUNCTIONS_SQL),
    (ff.fields_unpivot_job, ff.FIELDS_UNPIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_unpivot_pivots_back(spark, odd):
    tx = spark.read.parquet(f"{odd}/card_transactions.parquet")
    long = ff.fields_unpivot(tx).withColumnRenamed("field", "metric").withColumn("sample_id", F.lit(1))
    wide = long.groupBy("TransactionID").agg(*[
        F.max(F.when(F.col("metric") == f, F.struct("sample_id", "value")))["value"].alias(f) for f in ff.UNPIVOT_FIELDS
    ])
    want = tx.select("TransactionID", *[F.when(~F.isnan(f), F.col(f)).alias(f) for f in ff.UNPIVOT_FIELDS])
    got = {r["TransactionID"]: tuple(r[f] for f in ff.UNPIVOT_FIELDS) for r in wide.collect()}
    exp = {r["TransactionID"]: tuple(r[f] for f in ff.UNPIVOT_FIELDS) for r in want.collect()}
    assert got == exp
    assert telemetry.fields_pivot is not None
