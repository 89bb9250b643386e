"""Neighbour search by cells against the exact search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from widetab.models import neighbors
from widetab.models.prepare import prepare
from widetab.sources.ingest import REGRESSION


def table(spark, points, first=0):
    return spark.createDataFrame([(first + i, float(i % 7), p.tolist()) for i, p in enumerate(points)], "id long, y double, features array<double>")


def agreement(found, exact):
    """Mean share of the exact neighbours that were found, and whether each query has as many as it should."""
    a, b = ({r.id: set(r.neighbours) for r in neighbors.listed_neighbours(f).collect()} for f in (found, exact))
    assert a.keys() == b.keys() and all(len(a[i]) == len(b[i]) for i in a)
    return np.mean([len(a[i] & b[i]) / len(b[i]) for i in a])


@pytest.mark.parametrize("groups", [1, 40])
def test_most_neighbours_are_found_in_few_cells(spark, groups):
    draw = np.random.default_rng(2)
    middles = draw.normal(size=(groups, 30)) * 4
    points = middles[draw.integers(0, groups, 6000)] + draw.normal(size=(6000, 30)) * (np.linspace(2, 0.1, 30))
    train, queries = table(spark, points[:5800]), table(spark, points[5800:], 10_000)
    index = neighbors.CellIndex.build(train, 30, cell_rows=150)
    assert index.sizes.sum() == 5800 and len(index.centres) == 39
    read = [index.sizes[c].sum() for c in index.cells_to_read(points[5800:], 50)]
    assert np.mean(read) < 5800 * (0.6 if groups == 1 else 0.2)
    assert agreement(neighbors.indexed_knn(queries, index, 50, 30, block_rows=100), neighbors.exact_knn(queries, train, 50, 30)) >= 0.9


def test_wide_dirty_features(spark, data_dir):
    p = prepare(spark, os.path.join(data_dir, "sf0.1"), REGRESSION, label_type="double")
    train = p.train.select("id", F.col("label").alias("y"), "features")
    index = neighbors.CellIndex.build(train, p.width, cell_rows=40)
    assert len(index.centres) > 1
    assert agreement(neighbors.indexed_knn(p.predict, index, 20, p.width), neighbors.exact_knn(p.predict, train, 20, p.width)) >= 0.9


def test_fewer_rows_than_neighbours(spark):
    train, queries = table(spark, np.eye(3)), table(spark, np.zeros((2, 3)), 10)
    index = neighbors.CellIndex.build(train, 3)
    assert {r.id: r.neighbours for r in neighbors.listed_neighbours(neighbors.indexed_knn(queries, index, 5, 3)).collect()} == {10: [0, 1, 2], 11: [0, 1, 2]}
    assert neighbors.indexed_knn(queries, neighbors.CellIndex.build(train.limit(0), 3), 5, 3).count() == 0
