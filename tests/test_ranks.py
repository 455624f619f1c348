"""Exact quantiles and running totals: both execution paths agree with NumPy on tied and skewed input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditspark.operators.ranks import exact_quantiles, running_totals
from creditspark.operators.validation import assign_quantile_bins, quantile_bin_edges


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(4)
    a = np.round(rng.lognormal(3, 1, 3000), 1)          # heavy tail with many ties
    b = np.concatenate([np.full(2000, 7.0), rng.normal(size=50)])  # one value holds most rows
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", None)]
    return spark.createDataFrame(rows, "g string, v double"), {"a": a, "b": b}


def test_exact_quantiles(values):
    df, raw = values
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.prob): (r.n, r.quantile) for r in exact_quantiles(df, ["g"], "v", probs, levels=4).collect()}
    for g, arr in raw.items():
        for p in probs:
            n, q = got[(g, p)]
            assert n == len(arr)
            assert q == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)
    assert not any(k[0] == "c" for k in got)


def test_running_totals(values):
    df, raw = values
    rt = running_totals(df.where(F.col("v").isNotNull()).withColumn("w", F.lit(1)), ["g"], "v", ["w"], levels=3)
    for r in rt.where(F.col("g") == "a").collect()[:200]:
        assert r.cum_w == int((raw["a"] <= r.v).sum())
        assert r.total_w == len(raw["a"])


def test_tied_quantile_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 1, 1, 2, 3, 4, 5]], "x double")
    edges = quantile_bin_edges(df, [], "x", 4)
    assert edges.first().edges == [1.0, 1.5, 3.25, 5.0]
    bins = [r.bin for r in assign_quantile_bins(df, edges, [], "x").orderBy("x").collect()]
    assert bins == [0, 0, 0, 0, 1, 1, 2, 2]
