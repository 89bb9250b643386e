"""Extremely randomised trees: thresholds, growth over tables and in tasks, and what they learn."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from widetab.models import extra_trees


def rows_of(spark, x: np.ndarray, label) -> object:
    return spark.createDataFrame([(i, float(y), [None if np.isnan(v) else float(v) for v in row]) for i, (row, y) in enumerate(zip(x, label, strict=True))],
                                 "id long, label double, features array<double>")


def is_uniform(shares: np.ndarray) -> bool:
    """The largest gap to the uniform distribution is one that a uniform sample stays below in 99.9 % of all cases."""
    ordered = np.sort(shares)
    return np.abs(ordered - (np.arange(len(ordered)) + 0.5) / len(ordered)).max() < 1.95 / np.sqrt(len(ordered))


def test_thresholds_are_uniform_in_value(spark):
    x = np.exp(np.random.default_rng(1).normal(0, 2, (200, 300)))  # most values lie close to the smallest one
    placed = extra_trees._at_roots(rows_of(spark, x, np.zeros(200)).select("id", "features"), 3)
    drawn = extra_trees.drawn_thresholds(placed, None, 5).toPandas()
    low, high = x.min(0)[drawn["pos"]], x.max(0)[drawn["pos"]]
    assert len(drawn) == 900 and is_uniform(((drawn["threshold"] - low) / (high - low)).to_numpy())
    assert len(extra_trees.drawn_thresholds(placed, 17, 5).collect()) == 3 * 17

    one = np.exp(np.random.default_rng(2).normal(0, 2, 50))
    cuts = [extra_trees.grow(one[:, None], np.arange(50.0)[:, None], 50, None, np.random.default_rng(s))[1][0] for s in range(500)]
    assert is_uniform((np.array(cuts) - one.min()) / np.ptp(one))


@pytest.mark.parametrize("local_rows", [4096, 299])
def test_pure_trees_repeat_their_rows(spark, local_rows):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 6))
    x[draw.random(x.shape) < 0.05] = np.nan
    x[:, 4] = 1.0
    label = draw.integers(0, 3, 300)
    rows = rows_of(spark, x, label)
    model = extra_trees.fit(rows, 6, trees=2, classes=3, max_features=2, seed=4, local_rows=local_rows)
    assert bool(model.splits) == (local_rows == 299)
    found = {r["id"]: r["y"] for r in model.predict(rows, classes=True).collect()}
    assert [found[i] for i in range(300)] == label.tolist()
    again = extra_trees.fit(rows.repartition(5), 6, trees=2, classes=3, max_features=2, seed=4, local_rows=local_rows)
    other = rows.withColumn("features", F.transform("features", lambda v: v + 0.3))
    assert sorted(model.predict(other, True).collect()) == sorted(again.predict(other, True).collect())


@pytest.mark.parametrize("local_rows", [4096, 599])
def test_regression_learns_a_planted_target(spark, local_rows):
    x = np.random.default_rng(6).normal(size=(900, 5))
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0, 4.0, 0.0)
    model = extra_trees.fit(rows_of(spark, x[:600], y[:600]), 5, least_rows=4, seed=1, local_rows=local_rows)
    found = {r["id"]: r["y"] for r in model.predict(rows_of(spark, x[600:], y[600:])).collect()}
    rest = y[600:] - np.array([found[i] for i in range(300)])
    assert 1 - rest.var() / y[600:].var() > 0.85


def test_large_nodes_without_a_split_become_leaves(spark):
    x = np.ones((60, 2))
    model = extra_trees.fit(rows_of(spark, x, np.arange(60)), 2, trees=2, local_rows=10)
    assert {r["y"] for r in model.predict(rows_of(spark, x[:3], np.zeros(3))).collect()} == {29.5}
