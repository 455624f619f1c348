"""Stored deliveries: merging the same files again changes nothing, and a stopped scoring run resumes."""

from __future__ import annotations

import os

import pytest

from creditspark.plans import delivery_jobs as jobs
from creditspark.session import new_run_dir


def _rows(df):
    return sorted(map(repr, df.drop("delivered_at").collect()))


def test_merging_the_same_files_again_changes_nothing(spark, small_dir):
    store = jobs.PanelStore(spark, new_run_dir(spark, "deliveries"))
    first = _rows(jobs.upsert_deliveries(spark, small_dir, store))
    os.makedirs(f"{store.root.removeprefix('file:')}/v=00002-stopped")  # what an interrupted write leaves
    assert _rows(jobs.upsert_deliveries(spark, small_dir, store)) == first
    assert len(store.versions()) == 3
