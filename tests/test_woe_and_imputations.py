"""Weight of evidence and the FICO imputations on hand-worked rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from creditspark.plans import feature_jobs


def test_fico_imputations_by_hand(spark):
    # FICO = 900 - 3 LTV on every known row; rows without a score default as often as those around 600.
    known = [(600.0, 100.0, 1), (600.0, 100.0, 0), (750.0, 50.0, 0), (750.0, 50.0, 0), (690.0, 70.0, 0)]
    missing = [(None, 80.0, 1), (None, None, 0)]
    frame = spark.createDataFrame(known + missing, "FICO_orig_time double, LTV_time double, default_time int")
    got = feature_jobs.apply_fico_rules(frame, feature_jobs.fico_rules(frame)).where(F.col("FICO_orig_time").isNull()).orderBy(F.col("LTV_time").desc()).collect()
    assert [(r.fico_const, r.fico_median) for r in got] == [(600.0, 690.0)] * 2
    assert got[0].fico_ols == pytest.approx(660.0) and got[1].fico_ols is None


def test_backtest_has_every_strategy_even_when_nothing_is_masked(spark, small_dir, tmp_path):
    panel = spark.read.parquet(f"{small_dir}/loan_quarters.parquet").withColumn("FICO_orig_time", F.lit(700.0))
    panel.write.parquet(str(tmp_path / "loan_quarters.parquet"))
    got = feature_jobs.fico_imputation_backtest(spark, str(tmp_path)).collect()
    assert {(r.strategy, r.masked, r.rmse) for r in got} == {("constant", 0, None), ("median", 0, None), ("ols", 0, None)}
    full = feature_jobs.fico_imputation_backtest(spark, small_dir).collect()
    assert len(full) == 3 and all(r.masked > 0 and r.rmse >= abs(r.mean_error) for r in full)
