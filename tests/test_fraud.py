"""Fraud features, splits and metrics checked against SQL, brute force and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fraud as fr
from tests.oracle import assert_same, duck

CASES = [
    (fr.card_velocity_job, fr.CARD_VELOCITY_SQL),
    (fr.class_distribution_job, fr.CLASS_DISTRIBUTION_SQL),
    (fr.roc_auc_job, fr.ROC_AUC_SQL),
    (fr.confusion_matrix_job, fr.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def test_auc_and_confusion_example(spark):
    s = _scored(spark, [(0.1, 0), (0.3, 0), (0.3, 1), (0.9, 1)])
    assert fr.roc_auc(s, partitions=3).first()["auc"] == pytest.approx(0.875)
    cm = {r["actual"]: (r["pred_0"], r["pred_1"]) for r in fr.confusion_matrix(s, 0.3).collect()}
    assert cm == {"actual_0": (2, 0), "actual_1": (1, 1)}
    rep = {r["label"]: r for r in fr.classification_report(s, 0.3).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert rep["accuracy"]["f1"] == 0.75 and rep["macro avg"]["support"] == 4
    assert fr.roc_auc(_scored(spark, [(0.5, 0)])).first()["auc"] is None


def test_velocity_example(spark):
    rows = [(1, 0, 0, 10.0, "W", 5), (2, 0, 3600, 20.0, "W", 5), (3, 0, 200000, 30.0, "W", 5),
            (4, 0, 3600, 40.0, "W", 5)]
    tx = spark.createDataFrame(rows, "TransactionID long, isFraud int, TransactionDT long, TransactionAmt double, "
                                     "ProductCD string, card1 long")
    got = {r["TransactionID"]: r for r in fr.card_velocity(tx).collect()}
    assert [got[i]["tx_count_1h"] for i in (1, 2, 3, 4)] == [0, 1, 0, 1]
    assert [got[i]["seconds_since_last"] for i in (1, 2, 4, 3)] == [None, 3600, 0, 196400]
    assert got[2]["mean_amt_24h"] == 10.0 and got[3]["mean_amt_24h"] is None


def test_stratified_split_laws(spark, sf):
    tx = spark.read.parquet(f"{sf}/card_transactions.parquet").select("TransactionID", "isFraud")
    a = fr.stratified_split(tx, 0.2, 42)
    rows = a.collect()
    n = len(rows)
    valid = [r for r in rows if r["subset"] == "valid"]
    assert len(valid) == math.ceil(0.2 * n)
    for cls in (0, 1):
        size = sum(1 for r in rows if r["isFraud"] == cls)
        got = sum(1 for r in valid if r["isFraud"] == cls)
        assert abs(got - 0.2 * size) <= 1
    b = fr.stratified_split(tx.repartition(7), 0.2, 42, partitions=5)
    assert {(r["TransactionID"], r["subset"]) for r in b.collect()} == {(r["TransactionID"], r["subset"]) for r in rows}


def test_sample_rows_superset_and_stable(spark, sf):
    tx = spark.read.parquet(f"{sf}/card_transactions.parquet")
    small = {r["TransactionID"] for r in fr.sample_rows(tx, 50).collect()}
    big = {r["TransactionID"] for r in fr.sample_rows(tx.repartition(5), 120).collect()}
    assert len(small) == 50 and len(big) == 120 and small <= big


def test_approx_medians_rank_bound(spark, sf):
    out = {r["column_name"]: r for r in fr.impute_missing_approx_job(spark, sf).collect()}
    con = duck(sf)
    for c in ("dist1", "V6", "TransactionAmt"):
        r = out[c]
        vals = [v for (v,) in con.sql(f"SELECT {c} FROM card_transactions WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall()]
        assert r["present_count"] == len(vals)
        below = sum(1 for v in vals if v < r["fill_value"])
        upto = sum(1 for v in vals if v <= r["fill_value"])
        mid, slack = len(vals) / 2, 0.001 * len(vals) + 1
        assert below - slack <= mid <= upto + slack


def test_feature_matrix_shape(spark, sf):
    fm = fr.fraud_feature_matrix_job(spark, sf)
    assert "dist2" not in fm.columns
    assert fm.columns == ["TransactionID", "subset", "isFraud", "TransactionAmt", "TransactionHour", "ProductCD_freq",
                          "TxCount_24h", "RiskyEmail", "TimeSinceLastTx", "card2", "card3", "card5", "addr1",
                          "addr2", "dist1"]
    n = spark.read.parquet(f"{sf}/card_transactions.parquet").count()
    assert fm.count() == n and fm.select("TransactionID").distinct().count() == n
    train = fm.where(F.col("subset") == "train")
    assert train.where(F.col("card2").isNull() | F.col("ProductCD_freq").isNull()).count() == 0
