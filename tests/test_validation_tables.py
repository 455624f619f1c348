"""Validation of deployed models on the odd tables against a NumPy brute-force computation."""

from __future__ import annotations

import numpy as np
import pytest

from creditspark.plans import validation_jobs as V
from creditspark.sources.panel import PANEL_CURRENT_SQL
from creditspark.sources.scores import SCORES_CURRENT_SQL
from conftest import duck


def _brute_auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def test_validation_summary_matches_brute_force(spark, odd_dir):
    con = duck(odd_dir)
    rows = con.execute(f"""
        with s as ({SCORES_CURRENT_SQL}), p as ({PANEL_CURRENT_SQL})
        select s.model, s.score, p.default_time from s join p using (id, time)
        where s.model like 'pd_%' and s.score is not null and s.score between 0 and 1 and p.default_time in (0, 1)
    """).fetchall()
    got = {r.model: r for r in V.validation_summary(spark, odd_dir).collect()}
    models = {m for m, _, _ in rows}
    assert set(got) == models
    for m in models:
        p = np.array([s for mm, s, _ in rows if mm == m])
        y = np.array([d for mm, _, d in rows if mm == m], dtype=float)
        r = got[m]
        assert r.n == len(y)
        assert r.auc == pytest.approx(_brute_auc(y, p), abs=1e-12)
        assert r.rmse == pytest.approx(np.sqrt(np.mean((y - p) ** 2)), rel=1e-9)
        pc = np.clip(p, 1e-15, 1 - 1e-15)
        assert r.log_loss == pytest.approx(-np.mean(y * np.log(pc) + (1 - y) * np.log(1 - pc)), rel=1e-9)
