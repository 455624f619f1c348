"""Nearest controls, feature drift and penalised linear models against brute force and optimality conditions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditspark.operators import penalized
from creditspark.operators.drift import drift, reference_bins
from creditspark.operators.matching import _nearest_of_blocks, nearest_rows
from creditspark.plans import model_jobs


def _brute_nearest(cases, candidates, k):
    out = {}
    for _, c in cases.iterrows():
        near = candidates[(candidates.g == c.g) | (candidates.g.isna() & pd.isna(c.g))]
        found = sorted((round(abs(r.x - c.x) + abs(r.y - c.y), 9), r.id) for r in near.itertuples())[:k]
        for rank, (d, control) in enumerate(found, 1):
            out[c.id, rank] = (control, d)
    return out


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_nearest_rows_equal_a_search_of_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    n = 900  # one group holds most rows, one has few, one has a null key, and many points coincide
    groups = rng.choice(["hot", "few", None], n, p=[0.9, 0.01, 0.09])
    rows = pd.DataFrame({"id": np.arange(n), "g": groups, "x": np.round(rng.normal(size=n) * 8) / 8, "y": np.round(rng.normal(size=n) * 8) / 8})
    rows.loc[rows.id % 3 == 0, ["x", "y"]] = 0.5
    case = rows.id % 10 == 0
    frame = spark.createDataFrame(rows.astype({"g": object}).where(rows.notna(), None).values.tolist(), "id long, g string, x double, y double")
    got = nearest_rows(frame.where("id % 10 = 0"), frame.where("id % 10 <> 0"), ["g"], ["x", "y"], 5, block_rows).collect()
    want = _brute_nearest(rows[case], rows[~case], 5)
    assert {(r.id, r["rank"]): (r.control_id, round(r.distance, 9)) for r in got} == want and len(got) == len(want)


def test_a_pair_of_blocks_gives_the_nearest_within_reach():
    def block(ids, xs):
        return [{"id": i, "x": float(x)} for i, x in zip(ids, xs)]

    batch = pa.RecordBatch.from_pydict({
        "g": ["a", None], "reach": [2.0, np.inf],
        "cases": [block([1, 2], [0, 9]), block([3], [5])], "members": [block([8, 7, 6, 5], [1, 1, -1, 3]), block([4], [50])],
    })
    found = [r for part in _nearest_of_blocks(2)([batch]) for r in part.to_pylist()]
    assert [tuple(r.values()) for r in found] == [(1, "a", 1.0, 6), (1, "a", 1.0, 7), (3, None, 45.0, 4)]


def test_cases_without_candidates_or_values_have_no_rows(spark):
    schema = "id long, g string, x double"
    cases = spark.createDataFrame([(1, "a", 0.0), (2, "b", 0.0), (3, "a", None), (4, "a", float("nan"))], schema)
    others = spark.createDataFrame([(5, "a", 2.0), (6, "a", None), (7, "c", 0.0)], schema)
    assert [tuple(r) for r in nearest_rows(cases, others, ["g"], ["x"]).collect()] == [("a", 1, 1, 5, 2.0)]
    assert nearest_rows(cases, others.limit(0), ["g"], ["x"]).count() == 0


def test_drift_by_hand(spark):
    train = spark.createDataFrame([(float(v), 1.0) for v in range(10)], "x double, same double")
    reference = reference_bins(train, ["x", "same"], bins=2)  # x: edges 0, 4.5, 9
    later = spark.createDataFrame([(1, float(v), 1.0) for v in range(10)] + [(2, 20.0, 1.0), (2, -5.0, 1.0), (2, 7.0, 1.0), (2, 8.0, 1.0)], "time int, x double, same double")
    got = {(r.time, r.feature): r for r in drift(later, reference, ["x", "same"]).collect()}
    assert got[1, "x"].psi == pytest.approx(0) and got[1, "x"].mean_shift == pytest.approx(0)
    assert got[2, "x"].psi == pytest.approx(0.25 * np.log(1.5) - 0.25 * np.log(0.5)) and got[2, "x"].n == 4
    assert got[2, "x"].mean_shift == pytest.approx((7.5 - 4.5) / np.std(np.arange(10)))
    assert got[2, "same"].psi == pytest.approx(0) and got[2, "same"].mean_shift is None
    unknown = drift(later, reference_bins(train.limit(0), ["x", "same"]), ["x"]).collect()
    assert [(r.psi, r.mean_shift) for r in unknown] == [(None, None)] * 2


def test_penalised_fits_meet_their_optimality_conditions(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 3))
    y = 0.4 + X @ [1.0, -0.2, 0.0] + rng.normal(size=300)
    rows = spark.createDataFrame([(*map(float, x), float(v), i < 200) for i, (x, v) in enumerate(zip(X, y))], "a double, b double, c double, y double, train boolean")
    found = penalized.split_moments(rows, "y", {c: F.col(c) for c in "abc"}, {"train": F.col("train"), "test": ~F.col("train"), "none": F.lit(False)})
    A, b = np.column_stack([np.ones(200), X[:200]]), y[:200]
    for strength in (1.0, 60.0, 1e6):
        lasso, ridge = penalized.lasso(found["train"], strength), penalized.ridge(found["train"], strength)
        slope = 2 * A.T @ (b - A @ lasso)
        assert slope[0] == pytest.approx(0, abs=1e-6)
        for s, coef in zip(slope[1:], lasso[1:]):
            assert s == pytest.approx(strength * np.sign(coef), abs=1e-6) if coef else abs(s) <= strength + 1e-6
        assert np.allclose(2 * A.T @ (b - A @ ridge), 2 * strength * np.r_[0, ridge[1:]], atol=1e-5)
        rest = y[200:] - np.column_stack([np.ones(100), X[200:]]) @ lasso
        assert found["test"].mse(lasso) == pytest.approx(np.mean(rest**2)) and found["none"].mse(lasso) is None
    assert not penalized.lasso(found["train"], 1e6)[1:].any()


def test_penalised_loss_models_of_the_panel(spark, odd_dir):
    got = model_jobs.lgd_penalized_path(spark, odd_dir).toPandas()
    assert not got.duplicated(["penalty", "C", "term"]).any() and set(got["C"]) == {0.001, 0.01, 0.1, 1.0}
    errors = got.drop_duplicates(["penalty", "C"]).sort_values("C").groupby("penalty")["train_mse"]
    assert (errors.diff().fillna(0) <= 1e-12).all()
