"""Model fitting: golden values, a NumPy Newton cross-check and likelihood laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditspark.operators import glm


def test_logit_without_intercept(spark):
    df = spark.createDataFrame([(400.0, 0), (300.0, 0), (200.0, 1), (100.0, 1)], "x double, d int")
    fit = glm.fit_binary(df, "d", ["x"], intercept=False)
    assert fit.coef[0] == pytest.approx(-0.0029, abs=5e-5)
    assert fit.std_errors()[0] == pytest.approx(0.004094, abs=1e-6)


def test_ols_through_origin(spark):
    df = spark.createDataFrame(list(zip([.35, .80, .55, 1.10], [.30, .55, .50, .85])), "x double, y double")
    fit = glm.fit_ols(df, "y", ["x"], intercept=False)
    assert fit.coef[0] == pytest.approx(0.771429, abs=1e-6)


def _numpy_newton(X, y, link="logit", iters=100):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        eta = X @ b
        if link == "logit":
            mu = 1 / (1 + np.exp(-eta))
            g = X.T @ (y - mu)
            H = (X * (mu * (1 - mu))[:, None]).T @ X
        else:
            Phi = np.array([0.5 * math.erfc(-e / math.sqrt(2)) for e in eta])
            phi = np.exp(-eta ** 2 / 2) / math.sqrt(2 * math.pi)
            lam = np.where(y == 1, phi / Phi, -phi / (1 - Phi))
            g = X.T @ lam
            H = (X * (lam * (eta + lam))[:, None]).T @ X
        step = np.linalg.solve(H, g)
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, np.linalg.inv(H)


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_matches_numpy_newton(spark, link):
    rng = np.random.default_rng(7)
    n = 3000
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 50 + 600
    eta = -1 + 0.8 * x1 - 0.004 * (x2 - 600)
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y int")
    fit = glm.fit_binary(df, "y", ["x1", "x2"], link=link)
    X = np.column_stack([np.ones(n), x1, x2])
    b, cov = _numpy_newton(X, y, link)
    assert np.allclose(fit.coef, b, rtol=1e-6, atol=1e-8)
    assert np.allclose(fit.std_errors(), np.sqrt(np.diag(cov)), rtol=1e-5)
    if link == "logit":
        mean_pd = df.select(F.avg(fit.predict()).alias("m")).first().m
        assert mean_pd == pytest.approx(y.mean(), abs=1e-9)


def test_many_models_equal_single_fits(spark):
    rng = np.random.default_rng(3)
    n = 1500
    x = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(-1 + x)))).astype(int)
    df = spark.createDataFrame([(float(a), int(b), i % 3) for i, (a, b) in enumerate(zip(x, y))], "x double, y int, fold int")
    specs = [glm.Spec(mask=F.col("fold") != k) for k in range(3)]
    many = glm.fit_binary_many(df, "y", ["x"], specs=specs)
    for k in range(3):
        one = glm.fit_binary(df.where(F.col("fold") != k), "y", ["x"])
        assert np.allclose(many[k].coef, one.coef, rtol=1e-8)


def test_l2_shrinks_and_large_c_matches_mle(spark):
    rng = np.random.default_rng(11)
    n = 2000
    x = rng.normal(size=(n, 2))
    y = (rng.random(n) < 1 / (1 + np.exp(-(-1 + x[:, 0] - 0.5 * x[:, 1])))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "x1 double, x2 double, y int")
    mle = glm.fit_binary(df, "y", ["x1", "x2"])
    small = glm.fit_binary(df, "y", ["x1", "x2"], penalty="l2", C=0.001)
    big = glm.fit_binary(df, "y", ["x1", "x2"], penalty="l2", C=1e6)
    lasso = glm.fit_binary(df, "y", ["x1", "x2"], penalty="l1", C=0.0005)
    assert np.linalg.norm(small.coef[1:]) < np.linalg.norm(mle.coef[1:])
    assert np.allclose(big.coef, mle.coef, atol=1e-3)
    assert any(abs(c) < 1e-9 for c in lasso.coef[1:]) or np.linalg.norm(lasso.coef[1:]) < np.linalg.norm(mle.coef[1:])


def test_logit_sums_of_masked_rows(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 800.0, True), (0.0, 1.0, -2.0, True), (1.0, 1.0, 0.5, False), (0.0, 1.0, 3.0, None)], "y double, a double, b double, m boolean")
    (ll, score, info), (none, *_) = glm.logit_sums(rows.withColumn("off", F.lit(False)), "y", ["a", "b"], [np.array([0.0, 1.0]), np.zeros(2)], ["m", "off"])
    p = 1 / (1 + math.exp(2))
    assert ll == pytest.approx(math.log(1 - p)) and none == 0
    assert score == pytest.approx([-p, 2 * p]) and info == pytest.approx(p * (1 - p) * np.array([[1, -2], [-2, 4]]))
