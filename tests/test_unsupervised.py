"""Clustering and components: brute-force linkage checks, k-means laws and PCA sign and share rules."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pandas as pd
import pytest
from creditspark.plans.model_jobs import pd_fit_rows


def _brute_single(X):
    n = len(X)
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    clusters = [{i} for i in range(n)]
    heights = []
    while len(clusters) > 1:
        best = min(((min(D[a, b] for a in A for b in B), i, j) for (i, A), (j, B) in itertools.combinations(enumerate(clusters), 2)))
        d, i, j = best
        heights.append(d)
        clusters[i] |= clusters[j]
        del clusters[j]
    return heights


def _plain_merges(ids, X, method, n_clusters):
    """Compare all pairs of clusters at each step; heights, and the clusters that are left in the end."""
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    pick = {"single": np.min, "complete": np.max, "average": np.mean}[method]
    groups, heights, left = [[i] for i in np.argsort(ids)], [], None
    while len(groups) > 1:
        if len(groups) == n_clusters:
            left = {frozenset(ids[g].tolist()) for g in groups}
        pairs = itertools.combinations(range(len(groups)), 2)
        d, i, j = min((round(float(pick(D[np.ix_(groups[i], groups[j])])), 9), i, j) for i, j in pairs)
        heights.append(d)
        groups[i] = groups[i] + groups.pop(j)
    return heights, left


def test_the_panel_is_built_once_for_a_model(spark, odd_dir):
    frames = [pd_fit_rows(spark, odd_dir), pd_fit_rows(spark, odd_dir, "train")]
    assert not [f for frame in frames for f in frame.inputFiles() if "loan_quarters" in f]
    train = frames[0].where("split = 'train'")
    assert frames[1].count() == train.count() and frames[1].exceptAll(train).isEmpty()
