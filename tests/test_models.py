"""Learners against brute force, finite differences and planted signals."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from widetab.models import network, neighbors, trees
from widetab.models.bayes import GaussianNB
from widetab.operators import signals


def frame(spark, X, y, label_type="double"):
    rows = [(i, [float(v) for v in X[i]], (float(y[i]) if label_type == "double" else int(y[i])))
            for i in range(len(y))]
    return spark.createDataFrame(rows, f"id long, features array<double>, label {label_type}")


def test_first_split_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(60, 3))
    y = np.where(X[:, 1] > 0.3, 5.0, 0.0) + 0.01 * rng.normal(size=60)
    data = trees.HistogramData(spark, frame(spark, X, y), n_bins=64)
    model = trees.fit_forest(spark, data, 1, trees.GrowSpec(max_depth=1), classes=0)
    t = model.trees[0]
    assert t.feature[0] == 1
    best = None
    for j in range(3):
        for thr in np.unique(X[:, j])[:-1]:
            left = y[X[:, j] <= thr]
            right = y[X[:, j] > thr]
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if best is None or sse < best[0]:
                best = (sse, j)
    assert best[1] == 1


def test_driver_and_executor_split_search_grow_the_same_trees(spark):
    # 300 features span three search blocks; NaN cells exercise the missing-value bin
    rng = np.random.default_rng(3)
    X = rng.normal(size=(90, 300))
    X[rng.random(X.shape) < 0.05] = np.nan
    y = (np.nan_to_num(X[:, 7]) + np.nan_to_num(X[:, 250]) > 0).astype(int) + (np.nan_to_num(X[:, 130]) > 1.0)
    data = trees.HistogramData(spark, frame(spark, X, y, label_type="int"), n_bins=16)
    grown = []
    for spec in (trees.GrowSpec(max_depth=4, handle_missing=True),
                 trees.GrowSpec(max_depth=4, min_samples_leaf=5)):
        pair = []
        for cells in (10**12, 0):   # everything searched on the driver, then everything on the executors
            g = trees.LevelGrower(data, trees.Objective("gini", k=3), spec, classes=3, seed=5, collect_cells=cells)
            pair.append(g.grow(2))
        grown.append(pair)
    for driver_trees, executor_trees in grown:
        for a, b in zip(driver_trees, executor_trees):
            assert len(a.feature) > 1
            for u, v in zip(a.arrays(), b.arrays()):
                assert np.array_equal(u, v)
            assert np.allclose(a.values(3), b.values(3))


def test_driver_gets_splits_not_histograms(spark, monkeypatch):
    # 300 features × 17 bins are too many cells to search on the driver
    data = trees.HistogramData(spark, frame(spark, np.random.default_rng(4).normal(size=(60, 300)), np.arange(60) % 2, label_type="int"), n_bins=16)
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.toArrow", lambda df: pytest.fail("histograms went to the driver"))
    grower = trees.LevelGrower(data, trees.Objective("softmax"), trees.GrowSpec(max_depth=2), classes=4)
    assert all(len(t.feature) > 1 for t in grower.grow(2, margin_fn=lambda B, pdf: np.zeros((len(B), 4))))


def test_boosting_fits_a_step(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(80, 2))
    y = np.where(X[:, 0] > 0, 10.0, -10.0)
    df = frame(spark, X, y)
    data = trees.HistogramData(spark, df, n_bins=128)
    model = trees.fit_boosting(spark, data, 20, trees.GrowSpec(max_depth=2), "squared", learning_rate=0.3, lam=0.0)
    pred = {r["id"]: r["y"] for r in trees.predict(spark, model, df).collect()}
    err = np.mean([(pred[i] - y[i]) ** 2 for i in range(80)])
    assert err < 1.0


@pytest.mark.parametrize("kind", ["squared", "huber", "softmax"])
def test_stored_margins_give_the_same_trees(spark, monkeypatch, kind):
    X = np.random.default_rng(8).normal(size=(200, 5))
    train = frame(spark, X, np.round(X[:, 0] > 0.3) + (X[:, 1] > 1))
    grown = []
    for every in (2, 100):
        monkeypatch.setattr(trees, "STORE_EVERY", every)
        data = trees.HistogramData(spark, train, n_bins=16)
        grown.append(trees.fit_boosting(spark, data, 5, trees.GrowSpec(max_depth=2), kind, classes=3 if kind == "softmax" else 1).trees)
    assert len(grown[0]) == len(grown[1]) == (15 if kind == "softmax" else 5)
    for a, b in zip(*grown, strict=True):
        assert all(np.array_equal(u, v) for u, v in zip(a.arrays(), b.arrays(), strict=True)) and np.allclose(a.values(1), b.values(1))


def test_samples_follow_the_weights():
    weight = np.repeat([1.0, 5.0, 0.0, 2000.0], 5000)
    rows = pd.DataFrame({"id": np.arange(20_000)})
    drawn = trees.weight_drawn(lambda B, pdf: weight[pdf["id"]], weight.sum(), 10_030_000, 3, 1)
    counts = drawn(None, rows)
    assert np.array_equal(counts, drawn(None, rows)) and np.array_equal(counts[7:99], drawn(None, rows[7:99]))
    assert np.allclose(counts.reshape(4, -1).mean(1), 10_030_000 / weight.sum() * np.array([1, 5, 0, 2000]), rtol=0.05)
    assert np.allclose(counts.reshape(4, -1).var(1)[:2], [1, 5], rtol=0.1)
    assert abs(np.corrcoef(counts[:5000], trees.weight_drawn(lambda B, pdf: weight[pdf["id"]], weight.sum(), 10_030_000, 3, 2)(None, rows)[:5000])[0, 1]) < 0.05


def test_adaboost_fits_and_predicts_one_of_its_trees(spark, monkeypatch):
    monkeypatch.setattr(trees, "STORE_EVERY", 3)
    X = np.random.default_rng(9).normal(size=(300, 3))
    y = 10 * (X[:, 0] > 0) + 3 * X[:, 1]
    train = frame(spark, X, y)
    model = trees.fit_adaboost(spark, trees.HistogramData(spark, train, n_bins=32), rounds=8)
    found = {r.id: r.y for r in trees.predict(spark, model, train).collect()}
    got = np.array([found[i] for i in range(300)])
    assert 1 - ((got - y) ** 2).mean() / y.var() > 0.6
    outputs = trees.tree_outputs(model.trees, trees.apply_bins(X, model.edges, 32).astype(np.int64), 32, 1)[:, :, 0]
    assert len(model.trees) > 3 and np.isclose(outputs, got[:, None]).any(1).all()


@pytest.mark.parametrize("kind", ["squared", "huber"])
def test_boosting_does_not_collect_the_targets(spark, monkeypatch, kind):
    X = np.random.default_rng(6).integers(0, 4, size=(3_000, 2))
    train = frame(spark, X, X[:, 0] + np.arange(3_000) / 7_000)
    data, sizes, collect = trees.HistogramData(spark, train, n_bins=4), [], type(train).collect

    def counted(df):
        rows = collect(df)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(train), "collect", counted)
    trees.fit_boosting(spark, data, 1, trees.GrowSpec(max_depth=1), kind)
    assert sizes and max(sizes) < 1_000


def test_missing_values_take_a_learned_branch(spark):
    X = np.array([[v] for v in [1.0, 2.0, np.nan, np.nan, 8.0, 9.0] * 5])
    y = np.array([0, 0, 1, 1, 1, 1] * 5)
    rows = [(i, [None if np.isnan(X[i, 0]) else float(X[i, 0])], int(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int")
    data = trees.HistogramData(spark, df, n_bins=8)
    model = trees.fit_boosting(spark, data, 10, trees.GrowSpec(max_depth=1, handle_missing=True), "softmax",
                               classes=2, learning_rate=0.5, lam=1.0)
    pred = {r["id"]: r["y"] for r in trees.predict(spark, model, df, output="class").collect()}
    assert all(pred[i] == y[i] for i in range(len(y)))


def test_network_gradient_matches_finite_differences():
    spec = network.NetSpec(layers=[4, 5, 3], head="softmax", l2=0.01, class_weights=None)
    params = network.init_params(spec)
    rng = np.random.default_rng(2)
    X = rng.normal(size=(6, 4))
    y = np.array([0, 1, 2, 0, 1, 2], dtype=float)
    w = np.ones(6)

    def loss(p):
        out, _, _ = network.forward(p, X, spec)
        lo, _ = network.output_grad(out, y, w, spec)
        return lo + spec.l2 * sum((p[2 * i] ** 2).sum() for i in range(2))

    out, acts, masks = network.forward(params, X, spec)
    _, g = network.output_grad(out, y, w, spec)
    grads = network.backward(params, acts, masks, g, spec)
    eps = 1e-6
    for k in (0, 1, 2):
        idx = (0, 0) if params[k].ndim == 2 else (0,)
        p2 = [q.copy() for q in params]
        p2[k][idx] += eps
        p3 = [q.copy() for q in params]
        p3[k][idx] -= eps
        num = (loss(p2) - loss(p3)) / (2 * eps)
        assert grads[k][idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_network_does_not_depend_on_the_cluster(spark):
    X = np.random.default_rng(4).normal(size=(12_000, 2))
    train = frame(spark, X, X[:, 0] - X[:, 1])
    spec = network.NetSpec(layers=[2, 1], head="linear", batch_size=100)
    setting, nets = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("1", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            nets.append(network.train_epochs(spark, train, spec, 1).params)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert np.allclose(nets[0], nets[1], rtol=0, atol=1e-12)


def test_each_shard_is_a_partition(spark):
    sizes = [r["count"] for r in network.in_shards(spark.range(16_000), 16).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1_200


def test_exact_knn_against_brute_force(spark):
    rng = np.random.default_rng(3)
    T = rng.normal(size=(40, 3))
    Q = rng.normal(size=(5, 3))
    train = spark.createDataFrame([(i, [float(v) for v in T[i]], float(i)) for i in range(40)],
                                  "id long, features array<double>, y double")
    queries = spark.createDataFrame([(100 + i, [float(v) for v in Q[i]]) for i in range(5)],
                                    "id long, features array<double>")
    got = neighbors.knn_mean(neighbors.exact_knn(queries, train, 7, 3, block_rows=16))
    got = {r["id"]: r["y"] for r in got.collect()}
    for i in range(5):
        d = ((T - Q[i]) ** 2).sum(axis=1)
        nearest = np.lexsort((np.arange(40), d))[:7]
        assert got[100 + i] == pytest.approx(float(np.mean(nearest)))


def test_kernel_vote_is_shift_invariant(spark):
    train = spark.createDataFrame([(0, [0.0], 0), (1, [10.0], 1), (2, [10.5], 1)], "id long, features array<double>, y int")
    q = spark.createDataFrame([(9, [100.0])], "id long, features array<double>")
    r = neighbors.kernel_vote(q, train, gamma=20.0, classes=3, width=1, block_rows=2).first()
    assert r["y"] == 1 and r["share"] == pytest.approx(1.0)


def test_naive_bayes_separates_means(spark):
    X = np.array([[0.0], [0.1], [-0.1], [5.0], [5.1], [4.9]])
    y = np.array([0, 0, 0, 1, 1, 1])
    nb = GaussianNB.fit(frame(spark, X, y, "int"), 1)
    q = spark.createDataFrame([(1, [0.2]), (2, [4.0])], "id long, features array<double>")
    assert {r["id"]: r["y"] for r in nb.predict(spark, q).collect()} == {1: 0, 2: 1}


def test_planted_peaks_are_found(spark):
    rate = 300
    n = 3000
    sig = 50 * np.sin(2 * np.pi * np.arange(n) / 1000.0)
    planted = list(range(150, n - 150, 240))
    for p in planted:
        for i in range(p - 6, p + 7):
            sig[i] += 1000 * max(0.0, 1 - abs(i - p) / 6.0)
    df = spark.createDataFrame([(1, [float(v) for v in sig])], "id long, signal array<double>")
    det = signals.filter_and_detect(df).first()
    found = list(det["peaks"])
    assert len(found) == len(planted)
    assert all(abs(a - b) <= 3 for a, b in zip(found, planted))
    rates = signals.heart_rate(signals.filter_and_detect(df)).agg(F.avg("bpm")).first()[0]
    assert rates == pytest.approx(60.0 * rate / 240, rel=0.02)


def test_driver_gets_one_record_for_each_block_of_features(spark, monkeypatch):
    # 300 features are three blocks; with 17 bins they have too many cells to search on the driver
    data = trees.HistogramData(spark, frame(spark, np.random.default_rng(4).normal(size=(60, 300)), np.arange(60) % 2), n_bins=16)
    received, collect = [], type(data.blocks).collect

    def counted(rdd):
        received.append(collect(rdd))
        return received[-1]

    monkeypatch.setattr("pyspark.rdd.RDD.collect", counted)
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.collect", lambda df: pytest.fail("a level was planned as a query"))
    trees.LevelGrower(data, trees.Objective("variance"), trees.GrowSpec(max_depth=2), classes=0).grow(1)
    assert [len(records) for records in received] == [3, 6]
    assert all(np.ndim(value) == 0 for records in received for record in records for value in record.values())
