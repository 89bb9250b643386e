"""Independent fits at the same time."""

from __future__ import annotations

import threading

import pytest
from widetab.plans import rhythm


def test_folds_are_fitted_at_once(spark, monkeypatch):
    barrier, fit = threading.Barrier(3, timeout=60), rhythm._fit

    def meeting(*args, **settings):
        barrier.wait()
        return fit(*args, **settings)

    monkeypatch.setattr(rhythm, "_fit", meeting)
    rows = spark.createDataFrame([(i, i % 2, [float(i % 2), float(i)]) for i in range(60)], "id long, label int, features array<double>")
    found = rhythm.cross_val_on(spark, rows, rounds=2).collect()
    assert [(r.fold, r.rows, r.micro_f1) for r in found] == [(f, 20, 1.0) for f in range(3)]
