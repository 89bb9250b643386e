"""Ensemble networks trained side by side, on planted classes."""

from __future__ import annotations

import os

import numpy as np
import pytest

from widetab.models.members import best_epoch, predict_members, train_apart
from widetab.models.network import NetSpec, init_params, output_grad, train_epochs
from widetab.plans import submissions


@pytest.fixture(scope="module")
def labelled(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):
        label = int(draw.choice(3, p=[0.15, 0.7, 0.15]))
        x = draw.normal(size=6) * [1, 100, 1, 1, 1, 1]
        x[label] += 300 if label == 1 else 3
        rows.append((i, label, [None if draw.random() < 0.05 else float(v) for v in x[:5]] + [None]))
    return spark.createDataFrame(rows, "id long, label int, features array<double>")


def test_folds_and_grid_use_every_member(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = submissions.repeated_cv_ensemble_submission(spark, folder, iterations=2, epochs=2, units=8)
    assert rows.groupBy("combination").count().filter("count > 0").count() == 2
    found = submissions.dropout_grid_search(spark, folder, triples=((0.0, 0.0, 0.0), (0.0, 0.5, 0.1)), epochs=2, units=8).toPandas()
    assert len(found) == 2 and found.pooled_test_balanced_accuracy.between(0, 1).all() and (found.folds == 10).all()

