"""Whole model jobs on the smallest tables, with few rounds: networks are saved and load again, stacks are honest."""

from __future__ import annotations

import glob
import json
import os

import numpy as np
import pytest

from widetab.models import network
from widetab.operators.metrics import r2_score
from widetab.operators.signals import zero_phase
from widetab.plans import classifiers, submissions
from widetab.sources.ingest import  prediction_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def stored(spark, pattern):
    root = spark.conf.get("spark.checkpoint.dir")
    return max(glob.glob(f"{root}/widetab/{pattern}"), key=os.path.getmtime)


def test_saved_network_predicts_the_same(spark, tmp_path):
    spec = network.NetSpec(layers=[3, 5, 3], class_weights={0: 2.0, 1: 1.0, 2: 2.0})
    net = network.Network(spec, network.flatten(network.init_params(spec)), 1.0, 2.0)
    network.save_network(spark, net, f"{tmp_path}/net")
    again = network.load_network(spark, f"{tmp_path}/net")
    x = np.random.default_rng(1).normal(size=(4, 3))
    assert again.spec == net.spec and np.array_equal(again.outputs(x), net.outputs(x))


def test_dropout_network_is_saved(spark, folder):
    rows = classifiers.dropout_net_classifier(spark, folder, epochs=1, units=16)
    assert rows.count() > 0 and {r.y for r in rows.collect()} <= {0, 1, 2}
    (net,) = spark.read.parquet(stored(spark, "dropout_net_classifier-*/best_weights")).collect()
    assert json.loads(net.settings)["layers"][1:] == [16, 16, 3]


def test_dropout_network_chooses_among_a_hundred_epochs(spark, folder):
    classifiers.dropout_net_classifier(spark, folder, units=4)
    epochs = spark.read.parquet(stored(spark, "dropout_net_classifier-*/epochs"))
    assert sorted(r.epoch for r in epochs.collect()) == list(range(100))


def test_ensemble_trains_every_member(spark, folder):
    rows = submissions.bootstrap_ensemble_submission(spark, folder, members=2, epochs=1, units=16)
    assert {r.combination for r in rows.select("combination").distinct().collect()} == {"vote", "average"}
    members = spark.read.parquet(stored(spark, "bootstrap_ensemble_submission-*/members"))
    assert [r.member for r in members.orderBy("member").collect()] == [0, 1]


def test_constant_targets_have_no_r2(spark):
    assert r2_score(spark.createDataFrame([(1.0, 2.0)], "y double, pred double"), eps=0.0).first().r2 is None


def test_short_signals_keep_their_length_and_place():
    identity = np.zeros(31)
    identity[15] = 1
    for n in range(1, 40):
        x = np.arange(n, dtype=float)
        assert np.allclose(zero_phase(x, identity), x)
