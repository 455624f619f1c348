"""Loan-tape parsing, loan arithmetic, scaling and loss imputation against hand or brute-force results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditspark.functions.credit import annuity, scheduled_balance
from creditspark.operators.lgd import resolution_bias
from creditspark.operators.transforms import Standardizer
from creditspark.sources.loan_tape import classify, parse_lines, quarantine

HEADER = ("id,time,orig_time,first_time,mat_time,res_time,balance_time,LTV_time,interest_rate_time,rate_time,hpi_time,gdp_time,"
          "uer_time,REtype_CO_orig_time,REtype_PU_orig_time,REtype_SF_orig_time,investor_orig_time,balance_orig_time,FICO_orig_time,"
          "LTV_orig_time,Interest_Rate_orig_time,state_orig_time,hpi_orig_time,default_time,payoff_time,status_time,lgd_time,recovery_res")
GOOD = "7,3,-2,1,100, ,1000.5,80,5.5,4.1,101.3,2.3,5.1,0,0,1,0,2000,700,75,5.5, \"ca\" ,100,0,0,0,NA,nan"


def _lines(spark, rows):
    # Loan-tape lines made up for the test, including malformed ones.
    return spark.createDataFrame([("landing/loan_tape/2001-02-03/t.csv", i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no long, line string")


def test_parse_and_quarantine(spark):
    rows = [HEADER, GOOD + "\r", "", "   ", "8,2,1", "," + GOOD.split(",", 1)[1],
            GOOD.replace("1000.5", "1e3x"), GOOD.replace("1000.5", "1.5E+3"), GOOD.replace(",3,", ",3.5,", 1)]
    lines = _lines(spark, rows)
    good = {r.line_no: r for r in parse_lines(lines).collect()}
    bad = {r.line_no: r.reason for r in quarantine(lines).collect()}
    assert set(good) == {2, 8}
    assert bad == {5: "field_count", 6: "missing_key", 7: "bad_number", 9: "bad_number"}
    r = good[2]
    assert (r.id, r.time, r.res_time, r.state_orig_time, r.lgd_time, r.recovery_res) == (7, 3, None, "CA", None, None)
    assert str(r.delivered_on) == "2001-02-03"
    assert good[8].balance_time == 1500.0
    assert classify(lines).count() == len(good) + len(bad)


def test_amortisation_golden(spark):
    df = spark.createDataFrame([(800000.0, 2.5, 120), (800000.0, 2.5, 80)], "b0 double, rate double, n int")
    r = F.col("rate") / 400.0
    a = annuity(r, F.col("b0"), F.col("n"))
    out = df.select(a.alias("a"), scheduled_balance(r, F.col("b0"), a, F.lit(40)).alias("b40")).collect()
    assert out[0].a == pytest.approx(9496.14, abs=0.01) and out[1].a == pytest.approx(12738.05, abs=0.01)
    assert out[0].b40 == pytest.approx(596395.42, abs=0.01) and out[1].b40 == pytest.approx(449588.00, abs=0.01)


def test_standardize_golden(spark):
    df = spark.createDataFrame([(x,) for x in [400.0, 300.0, 200.0, 100.0]], "x double")
    sc = Standardizer.fit(df, ["x"])
    got = [r.z_x for r in sc.transform(df).collect()]
    assert got == pytest.approx([1.3416, 0.4472, -0.4472, -1.3416], abs=1e-4)


def test_resolution_bias_brute_force(spark):
    closed = [(1, 10, 12, 0.2), (2, 10, 15, 0.4), (3, 20, 21, None), (4, 30, 60, 0.9)]
    opened = [(5, 50, None, None), (6, 10, None, None)]
    df = spark.createDataFrame(closed + opened, "id long, time int, res_time int, lgd_time double")
    got = {r.id: (r.duration, r.lgd_time, r.imputed) for r in resolution_bias(df).collect()}
    durations = {1: 2, 2: 5, 3: 1, 4: 20}
    lgd = {1: 0.2, 2: 0.4, 3: None, 4: 0.9}

    def m(k):
        k = min(k, max(durations.values()))
        vals = [lgd[i] for i, d in durations.items() if d >= k and lgd[i] is not None]
        return sum(vals) / len(vals)

    assert got[5] == (None, pytest.approx(m(min(61 - 50, 20))), True)
    assert got[6] == (None, pytest.approx(m(min(61 - 10, 20))), True)
    assert got[1] == (2, 0.2, False) and got[3] == (1, None, False)


def test_only_an_empty_state_code_is_missing(spark):
    from pyspark.sql import functions as F

    from creditspark.sources.loan_tape import _state

    codes = spark.createDataFrame([('"NA"',), ('" ca "',), ('""',), (None,)], "code string")
    assert [r[0] for r in codes.select(_state(F.col("code"))).collect()] == ["NA", "CA", None, None]
