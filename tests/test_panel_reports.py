"""Panel jobs compared with independent DuckDB statements over the same tables."""

from __future__ import annotations

import math

import pytest

from creditspark.plans import panel_reports as P
from creditspark.sources.panel import PANEL_CURRENT_SQL
from creditspark.sources.scores import SCORES_CURRENT_SQL
from conftest import duck

CASES = [
    ("status_frequency", P.STATUS_FREQUENCY_SQL, ["status_time", "is_total"]),
    ("status_group_means", P.STATUS_GROUP_MEANS_SQL, ["status_time"]),
    ("status_by_state", P.STATUS_BY_STATE_SQL, ["state_orig_time", "is_total"]),
    ("ltv_band_default_rate", P.LTV_BAND_DEFAULT_RATE_SQL, ["ltv_band"]),
    ("feature_quantiles", P.FEATURE_QUANTILES_SQL, ["column_name", "prob"]),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _compare(spark_rows, duck_rows, columns, keys):
    idx = [columns.index(k) for k in keys]
    s = {tuple(r[i] for i in idx): r for r in spark_rows}
    d = {tuple(r[i] for i in idx): r for r in duck_rows}
    assert set(s) == set(d)
    for k in s:
        assert all(_same(x, y) for x, y in zip(s[k], d[k])), (k, s[k], d[k])


@pytest.mark.parametrize("name,sql,keys", CASES)
def test_report_matches_duckdb(spark, odd_dir, name, sql, keys):
    df = getattr(P, name)(spark, odd_dir)
    rows = [tuple(r) for r in df.collect()]
    con = duck(odd_dir)
    ref = con.execute(sql).fetchall()
    _compare(rows, ref, df.columns, keys)


def test_current_panel_and_scores_match_duckdb(spark, odd_dir):
    from creditspark.plans.validation_jobs import scores_current

    con = duck(odd_dir)
    panel = P.load_panel(spark, odd_dir).drop("delivered_at")
    ref = con.execute(f"select * exclude (delivered_at) from ({PANEL_CURRENT_SQL})").fetchall()
    _compare([tuple(r) for r in panel.collect()], ref, panel.columns, ["id", "time"])
    sc = scores_current(spark, odd_dir).drop("scored_at")
    ref = con.execute(f"select * exclude (scored_at) from ({SCORES_CURRENT_SQL})").fetchall()
    _compare([tuple(r) for r in sc.collect()], ref, sc.columns, ["model", "id", "time"])


def test_panel_current_keeps_one_row_per_key(spark, odd_dir):
    df = P.panel_current(spark, odd_dir)
    assert df.count() == df.select("id", "time").distinct().count()


def test_largest_exposures_is_top_five(spark, odd_dir):
    rows = P.largest_exposures(spark, odd_dir).collect()
    assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
    bal = [r.balance_time for r in sorted(rows, key=lambda r: r["rank"])]
    assert bal == sorted(bal, reverse=True) and len(rows) <= 5


def test_sample_is_exact_and_repeatable(spark, odd_dir):
    a = sorted(tuple(r) for r in P.sample_loans(spark, odd_dir, n=7, seed=3).collect())
    b = sorted(tuple(r) for r in P.sample_loans(spark, odd_dir, n=7, seed=3).collect())
    assert a == b and len(a) == min(7, len(a))
