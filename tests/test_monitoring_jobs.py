"""Monitoring jobs against hand-worked examples and brute force over small tables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from creditspark.operators.reconcile import reconcile
from creditspark.operators.survival import cumulative_incidence
from creditspark.plans import model_jobs
from creditspark.sources.panel import panel_current


def test_reconcile_names_every_state_and_changed_column(spark):
    schema = "id int, time int, a double, b string"
    left = spark.createDataFrame([(1, 1, 1.0, "x"), (1, 2, None, None), (2, 1, 1.0, "x"), (3, 1, None, "x")], schema)
    right = spark.createDataFrame([(1, 1, 1.0, "x"), (1, 2, None, None), (2, 1, 2.0, None), (4, 1, 0.0, "y")], schema)
    got = {(r.id, r.time): (r.status, r.changed_columns) for r in reconcile(left, right, ["id", "time"], ["a", "b"], ("tape", "panel")).collect()}
    assert got == {(1, 1): ("equal", []), (1, 2): ("equal", []), (2, 1): ("changed", ["a", "b"]), (3, 1): ("tape_only", []), (4, 1): ("panel_only", [])}


def test_incidence_curves_on_a_hand_worked_vintage(spark):
    counts = spark.createDataFrame([(1, 1, 10, 1, 1), (1, 3, 8, 2, 0), (1, 4, 2, 1, 1), (1, 5, 3, 0, 0), (2, 1, 1, 0, 0)], "g int, age int, at_risk long, defaults long, payoffs long")
    got = {(r.g, r.age): (r.cumulative_default, r.cumulative_payoff, r.surviving) for r in cumulative_incidence(counts, ["g"], "age").collect()}
    assert got[1, 1] == pytest.approx((0.1, 0.1, 0.8)) and got[1, 3] == pytest.approx((0.3, 0.1, 0.6))
    assert got[1, 4] == pytest.approx((0.6, 0.4, 0.0)) and got[1, 5] == pytest.approx((0.6, 0.4, 0.0)) and got[2, 1] == (0, 0, 1)


def test_gradient_descent_on_four_loans(spark, monkeypatch):
    rows = [(100 * x, y, 1) for x, y in ((0.35, 0.30), (0.80, 0.55), (0.55, 0.50), (1.10, 0.85))]
    monkeypatch.setattr(model_jobs, "load_panel", lambda *_: spark.createDataFrame(rows, "LTV_time double, lgd_time double, default_time int"))
    got = {r.step: r for r in model_jobs.lgd_gradient_descent(spark, "").collect()}
    assert len(got) == 1001 and got[0].beta == pytest.approx(0.1)
    assert got[1].beta == pytest.approx(0.107638, abs=1e-6) and got[1000].beta == pytest.approx(0.771421, abs=1e-6)
    assert all(got[k + 1].loss <= got[k].loss for k in range(1000))
