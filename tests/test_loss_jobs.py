"""Provisions and capital against loans worked out quarter by quarter."""

from __future__ import annotations

from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from creditspark.functions.columns import normal_quantile
from creditspark.plans import loss_jobs


def test_normal_quantile_column(spark):
    values = [1e-12, 1e-4, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-9]
    frame = spark.createDataFrame([(v,) for v in [*values, 0.0, 1.0, None]], "p double")
    got = [r[0] for r in frame.select(normal_quantile("p")).collect()]
    assert got[: len(values)] == pytest.approx([NormalDist().inv_cdf(v) for v in values], rel=1e-8, abs=1e-12)
    assert got[len(values) :] == [None, None, None]


def test_capital_of_a_one_percent_loan(spark):
    got = spark.createDataFrame([(0.01,), (0.0,), (1.0,)], "p double").select(loss_jobs.worst_case_pd(F.col("p"))).collect()
    assert [r[0] for r in got] == pytest.approx([0.110265, 0.0, 1.0], abs=1e-6)


def test_worst_case_works_out_each_quantile_once(spark):
    rows = spark.createDataFrame([(0.01,)], "p double").select(loss_jobs.worst_case_pd(F.col("p")).alias("w"))
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert plan.count("aggregate(") == 2  # one for each side of the median


def test_discounted_losses_equal_the_sum_over_quarters(spark):
    loans = [(0.02, 0.4, 100_000.0, 0.015, 8, h) for h in (4, 8)]
    loans += [(0.05, 0.3, 10.0, 0.0, 5, 5), (0.0, 0.3, 10.0, 0.01, 5, 5), (1.0, 1.0, 10.0, 0.02, 3, 3), (0.3, 0.5, 7.0, 0.01, 1, 1), (0.0, 0.5, 7.0, 0.0, 4, 4)]
    frame = spark.createDataFrame(loans, "pd double, lgd double, balance double, rate double, quarters int, horizon int")
    got = [r[0] for r in frame.select(loss_jobs.discounted_losses(*map(F.col, frame.columns))).collect()]
    want = []
    for pd, lgd, balance, r, m, horizon in loans:
        left = [balance * (((1 + r) ** m - (1 + r) ** j) / ((1 + r) ** m - 1) if r else 1 - j / m) for j in range(m)]
        want.append(sum(pd * (1 - pd) ** j * lgd * left[j] / (1 + r) ** (j + 1) for j in range(horizon)))
    assert got == pytest.approx(want) and got[:2] == pytest.approx([2471.36, 3329.28], abs=0.01)


def test_jobs_keep_their_laws(spark, odd_dir):
    loans = loss_jobs.credit_loss_provision(spark, odd_dir).toPandas().dropna()
    assert len(loans) and ((loans["loss_year"] >= 0) & (loans["loss_year"] <= loans["loss_lifetime"] * (1 + 1e-9))).all()
    periods = loss_jobs.capital_adequacy(spark, odd_dir).toPandas().sort_values("time")
    assert periods["realised_loss"].isna().sum() == 3 and (periods["capital"] >= 0).all() and (periods["loans"] > 0).all()
