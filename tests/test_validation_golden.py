"""Validation metrics on the six-loan example and other hand-checkable cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from creditspark.operators import validation as V

SIX = [(1, 0.07), (0, 0.05), (1, 0.04), (0, 0.03), (0, 0.02), (0, 0.01)]


@pytest.fixture(scope="module")
def six(spark):
    rows = [("m", i, y * 1.0, p) for i, (y, p) in enumerate(SIX)]
    return spark.createDataFrame(rows, "model string, id long, outcome double, fit double")


def test_summary_six_loans(six):
    r = V.summary(six, ["model"]).first()
    assert r.n == 6
    assert r.auc == pytest.approx(0.875)
    assert r.rmse == pytest.approx(0.5463, abs=1e-4)
    assert r.log_loss == pytest.approx(0.9984, abs=1e-4)
    assert r.r2 == pytest.approx(-0.3428, abs=1e-4)
    assert r.r2_ols == pytest.approx(0.4321, abs=1e-4)
    assert r.binomial_p == pytest.approx(0.018275, abs=1e-6)
    assert r.jeffreys_p == pytest.approx(0.004371, abs=1e-6)


def test_confusion_and_report(six):
    c = V.confusion(six, ["model"]).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (3, 1, 1, 1)
    assert c.accuracy == pytest.approx(4 / 6)
    rep = {r.label: r for r in V.classification_report(V.confusion(six, ["model"]), ["model"]).collect()}
    assert rep["0"].precision == pytest.approx(0.75) and rep["0"].recall == pytest.approx(0.75)
    assert rep["1"].precision == pytest.approx(0.5) and rep["1"].f1 == pytest.approx(0.5)
    assert rep["macro"].support == 6


def test_critical_defaults(six, spark):
    counts = six.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg("fit").alias("p"), F.sum("outcome").cast("long").alias("observed"))
    r = V.critical_defaults(counts, ["model"]).first()
    assert r.k_star == pytest.approx(1.2910, abs=1e-4)
    assert r.p_star == pytest.approx(0.2152, abs=1e-4)


def test_roc_and_auc_agree(six):
    pts = sorted((r.point, r.fpr, r.tpr) for r in V.roc_curve(six, ["model"]).collect())
    assert pts[0] == (0, 0.0, 0.0)
    assert pts[-1][1:] == (1.0, 1.0)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(0.875)


def test_auc_ties_and_monotone_invariance(spark):
    rows = [("a", float(y), p) for y, p in [(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1), (0, 0.5)]]
    df = spark.createDataFrame(rows, "model string, outcome double, fit double")
    a = V.auc(df, ["model"]).first().auc
    # pairs: (0.5 vs 0.5 tie x2 -> 1), (0.5 > 0.1) -> 1, (0.9 > all three) -> 3 ; total 5 of 6
    assert a == pytest.approx(5 / 6)
    b = V.auc(df.withColumn("fit", F.exp("fit") * 3), ["model"]).first().auc
    assert a == pytest.approx(b)


def test_perfect_model(spark):
    rows = [("m", float(y), float(y)) for y in [0, 1, 0, 1, 1]]
    r = V.summary(spark.createDataFrame(rows, "model string, outcome double, fit double"), ["model"]).first()
    assert r.auc == 1.0 and r.r2 == pytest.approx(1.0) and r.rmse == 0.0


def test_threshold_sweep_matches_brute_force(six):
    got = {round(r.threshold, 2): (r.sensitivity, r.one_minus_specificity) for r in V.threshold_sweep(six, ["model"]).collect()}
    assert len(got) == 101
    for j in range(101):
        t = j / 100
        tp = sum(1 for y, p in SIX if y == 1 and p >= t)
        fp = sum(1 for y, p in SIX if y == 0 and p >= t)
        assert got[round(t, 2)] == (pytest.approx(tp / 2), pytest.approx(fp / 4))


def test_histogram_last_bin_closed(six):
    h = sorted((r["bin"], r["count"]) for r in V.histogram(six, ["model"], bins=20).collect())
    assert len(h) == 20 and sum(c for _, c in h) == 6 and h[-1][1] == 1


def test_normal_cdf_column(spark):
    from creditspark.functions.columns import normal_cdf

    xs = [-40.0, -8.0, -3.3, -1.0, -0.2, 0.0, 0.7, 2.5, 7.5, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.p for r in df.select(normal_cdf("x").alias("p")).collect()]
    for x, p in zip(xs, got):
        rel = 1e-12 if abs(x) < 7.07 else 1e-7
        assert p == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2)), rel=rel, abs=1e-300)
