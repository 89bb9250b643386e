"""Edge cases of the stateless and fitted operators, on small frames built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from widetab.functions.columns import argmax, canonical_class, class_group, round_half_even
from widetab.operators import ensembles as ens
from widetab.operators import sampling, signals
from widetab.operators.metrics import balanced_accuracy, classification_report, micro_f1, r2_score
from widetab.operators.stats import (
    FillAndStandardize,
    MeanImputer,
    MeanMaxAbsScaler,
    equal_width_histograms,
    feature_target_correlation,
)
from widetab.sources.ingest import compact_signal


def arrays(spark, rows, schema="id long, features array<double>"):
    return spark.createDataFrame(rows, schema)


def test_standardise_population_sigma(spark):
    df = arrays(spark, [(1, [1.0]), (2, [2.0]), (3, [3.0])])
    sc = FillAndStandardize.fit(df, width=1)
    out = sorted(r["features"][0] for r in sc.transform(df).collect())
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_mean_maxabs_uses_uncentred_maximum(spark):
    df = arrays(spark, [(1, [1.0]), (2, [2.0]), (3, [3.0])])
    out = sorted(r["features"][0] for r in MeanMaxAbsScaler.fit(df, width=1).transform(df).collect())
    assert out == pytest.approx([-1 / 3, 0.0, 1 / 3], abs=1e-9)


def test_imputer_fills_and_drops_all_missing(spark):
    df = arrays(spark, [(1, [1.0, None]), (2, [None, None]), (3, [3.0, None])])
    imp = MeanImputer.fit(df, width=2)
    assert list(imp.positions) == [0]
    out = {r["id"]: r["features"] for r in imp.transform(df).collect()}
    assert out == {1: [1.0], 2: [2.0], 3: [3.0]}


def test_correlation_skips_missing_and_constant(spark):
    rows = [(1, [1.0, 5.0], 1.0), (2, [2.0, 5.0], 2.0), (3, [None, 5.0], 9.0), (4, [4.0, 5.0], 3.0)]
    df = spark.createDataFrame(rows, "id long, features array<double>, y double")
    r = {x["feature"]: x["r"] for x in feature_target_correlation(df).collect()}
    assert r[0] == pytest.approx(0.981981, abs=1e-6)
    assert r[1] is None


def test_histogram_maximum_in_last_bin_and_constant_in_first(spark):
    df = arrays(spark, [(i, [float(i), 7.0]) for i in range(11)])
    h = {(r["feature"], r["bin"]): r["count"] for r in equal_width_histograms(df).collect()}
    assert h[(0, 9)] == 2 and h[(0, 0)] == 1
    assert h[(1, 0)] == 11
    assert sum(v for (f, _), v in h.items() if f == 0) == 11


def test_vote_and_argmax_ties_go_to_lowest_class(spark):
    probs = [[0.1, 0.1, 0.8], [0.1, 0.1, 0.8], [0.8, 0.1, 0.1], [0.8, 0.1, 0.1], [0.1, 0.8, 0.1]]
    rows = [(1, m, "test", 7, p) for m, p in enumerate(probs)]
    df = spark.createDataFrame(rows, "run_id long, member int, split string, id long, probability array<double>")
    v = ens.vote_and_average(df).first()
    assert v["vote_y"] == 0 and v["votes"] == 2 and v["voters"] == 5
    one = spark.createDataFrame([([0.4, 0.4, 0.2],)], "p array<double>")
    assert one.select(argmax(F.col("p"))).first()[0] == 0


def test_diverged_member_is_left_out(spark):
    rows = [(1, 0, "test", 7, [0.9, 0.05, 0.05]), (1, 1, "test", 7, [0.0, 0.0, 1.0]),
            (1, 1, "dev", 3, [float("nan"), 0.5, 0.5])]
    df = spark.createDataFrame(rows, "run_id long, member int, split string, id long, probability array<double>")
    v = ens.vote_and_average(df).first()
    assert v["voters"] == 1 and v["vote_y"] == 0


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(70.5,), (71.5,)], "p double")
    assert [r[0] for r in df.select(round_half_even(F.col("p"))).collect()] == [70, 72]


def test_recall_metrics(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, pred int")
    rep = classification_report(df).first()
    assert rep["macro_recall"] == pytest.approx(1 / 3, abs=1e-6)
    assert balanced_accuracy(df).first()["balanced_accuracy"] == pytest.approx(0.5)
    assert micro_f1(df).first()["micro_f1"] == pytest.approx(0.75)


def test_r2_of_exact_constant_fit_is_one(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, pred double")
    assert r2_score(df).first()["r2"] == pytest.approx(1.0)


def test_fold_sizes_larger_first(spark):
    ids = spark.range(23).select(F.col("id"))
    sizes = sorted((r["fold"], r["n"]) for r in sampling.kfold(ids, 10, seed=1).groupBy("fold")
                   .agg(F.count(F.lit(1)).alias("n")).collect())
    assert [n for _, n in sizes] == [3, 3, 3] + [2] * 7


def test_holdout_exact_size_and_partition_independence(spark):
    ids = spark.range(1212).select("id")
    a = sampling.tenth_holdout(ids, seed=5)
    b = sampling.tenth_holdout(ids.repartition(7), seed=5)
    assert a.filter("role = 'dev'").count() == 121
    assert sorted(r["id"] for r in a.filter("role = 'dev'").collect()) == \
        sorted(r["id"] for r in b.filter("role = 'dev'").collect())


def test_permutation_is_complete(spark):
    ids = spark.range(500).select("id")
    pos = [r["position"] for r in sampling.shuffle_rows(ids, seed=3).collect()]
    assert sorted(pos) == list(range(500))


def test_bootstrap_dev_and_train_are_disjoint(spark):
    ids = spark.range(200).select("id")
    b = sampling.bootstrap_holdout(spark, ids, members=3, seed=2)
    for m in range(3):
        rows = b.filter(F.col("member") == m).collect()
        dev = {r["id"]: r["copies"] for r in rows if r["role"] == "dev"}
        train = {r["id"] for r in rows if r["role"] == "train"}
        assert sum(dev.values()) == 20
        assert not (set(dev) & train)
        assert len(set(dev) | train) == 200


def test_oversample_balances_classes(spark):
    rows = spark.createDataFrame([(i, 0 if i < 10 else 1) for i in range(13)], "id long, label int")
    out = sampling.oversample(spark, rows, "label", seed=0)
    totals = {r["label"]: r["s"] for r in out.groupBy("label").agg(F.sum("copies").alias("s")).collect()}
    assert totals == {0: 10, 1: 10}
    assert out.filter("label = 0 AND copies <> 1").count() == 0


def test_stratified_folds_in_id_order(spark):
    rows = spark.createDataFrame([(i, i % 2) for i in range(14)], "id long, label int")
    f = {r["id"]: r["fold"] for r in sampling.stratified_kfold(rows, 3).collect()}
    evens = [f[i] for i in range(0, 14, 2)]
    assert evens == sorted(evens) and evens.count(0) == 3


def test_compact_signal_keeps_order(spark):
    df = spark.createDataFrame([([1.0, None, 2.0, float("nan")],)], "s array<double>")
    assert df.select(compact_signal(F.col("s"))).first()[0] == [1.0, 2.0]


def test_class_spelling(spark):
    # made-up spellings of stored class labels
    df = spark.createDataFrame([(" normal ",), ("NORMAL",), ("hernia",)], "class string")
    out = df.select(canonical_class(F.col("class")).alias("c"), class_group(F.col("class")).alias("g")).collect()
    assert [(r["c"], r["g"]) for r in out] == [("Normal", "normal"), ("Normal", "normal"), ("Hernia", "abnormal")]


def test_best_epoch_earliest_maximum_and_floor(spark):
    rows = [(1, 0, 0, 0.5), (1, 0, 1, 0.7), (1, 0, 2, 0.7), (1, 0, 2, 0.7), (1, 1, 0, 0.0), (1, 1, 1, None)]
    df = spark.createDataFrame([(r, m, e, 0.1, s) for r, m, e, s in rows],
                               "run_id long, member int, epoch int, train_loss double, dev_score double")
    got = {(r["run_id"], r["member"]): (r["epoch"], r["dev_score"]) for r in ens.best_epoch(df).collect()}
    assert got == {(1, 0): (1, 0.7)}
    assert math.isclose(ens.best_member(ens.best_epoch(df)).first()["dev_score"], 0.7)
    assert np.isfinite(0.7)


def test_heartbeat_features_need_no_shuffle(spark, data_dir):
    from widetab.plans import matrices, rhythm

    folder = f"{data_dir}/sf0.01"
    table = rhythm.ecg_feature_table(spark, folder)
    for plan in (table, matrices.compact_signals(spark, folder)):
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    found = {r.id: r.features for r in table.filter("has_rate").collect()}
    parts = signals.merge_blocks(*signals.feature_blocks(rhythm.detected(spark, folder)))
    want = {r.id: r.features for r in parts.collect()}
    assert found.keys() == want.keys() and want
    assert all(len(found[i]) == 362 and np.allclose(found[i], want[i]) for i in want)
    rest = table.filter("not has_rate").collect()
    assert len(rest) + len(found) == table.count() and all(r.features == [None] * 362 for r in rest)


def test_recordings_are_filtered_a_few_at_a_time():
    batch = pd.DataFrame({"id": range(1000), "signal": [np.arange(3.0)] * 1000})
    parts = list(signals._portions(iter([batch, batch.iloc[:0], batch.iloc[:1]])))
    assert max(map(len, parts)) <= 64
    assert pd.concat(parts)["id"].tolist() == [*range(1000), 0]
