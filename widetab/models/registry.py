"""Named estimators with one interface: ``fit(spark, train, width) -> model`` and
``model.predict(spark, rows) -> DataFrame(id, y[, probability])``.

``train`` holds ``id, label, features`` (filled and scaled unless a model says otherwise);
``rows`` holds ``id, features``. The settings are the ones each model's own job uses, so a
comparison or a stack fits exactly the models the single-model jobs fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.functions.columns import argmax
from widetab.models import extra_trees, kernels, members, neighbors, network, trees
from widetab.models.bayes import GaussianNB

CLASS_WEIGHTS = {0: 6.0, 1: 1.0, 2: 6.0}


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


@dataclass
class Fitted:
    """A fitted model: ``predict_fn(spark, rows) -> DataFrame(id, y, ...)``."""
    name: str
    predict_fn: Callable
    state: object = None

    def predict(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        return self.predict_fn(spark, rows)


# --------------------------------------------------------------------------- regressors

def fit_mean(spark, train, width):
    m = float(train.agg(F.avg("label")).first()[0])
    return Fitted("mean", lambda s, rows: rows.select("id", F.lit(m).alias("y")), m)


def fit_tree_regressor(spark, train, width):
    """Variance-split tree grown until pure or single-row leaves (30 levels at most)."""
    dt = DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=30, maxBins=64, minInstancesPerNode=1)
    model = dt.fit(_vec(train))
    return Fitted("tree", lambda s, rows: model.transform(_vec(rows)).select("id", F.col("prediction").alias("y")), model)


def fit_forest_regressor(spark, train, width):
    """40 bootstrap trees, every feature considered at each split, 30 levels deep."""
    rf = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=40, featureSubsetStrategy="all",
                               maxDepth=30, maxBins=64, bootstrap=True, subsamplingRate=1.0, seed=8)
    model = rf.fit(_vec(train))
    return Fitted("forest", lambda s, rows: model.transform(_vec(rows)).select("id", F.col("prediction").alias("y")), model)


def _tree_predict(model, output):
    return lambda s, rows: trees.predict(s, model, rows, output=output)


def fit_newton_boost_regressor(spark, train, width, rounds: int = 100):
    """Squared loss, 100 depth-3 trees, rate 0.1, L2 1 and L1 0.08 on leaf weights."""
    data = trees.HistogramData(spark, train, n_bins=32)
    model = trees.fit_boosting(spark, data, rounds, trees.GrowSpec(max_depth=3), "squared",
                               learning_rate=0.1, lam=1.0, alpha=0.08)
    return Fitted("newton_boost", _tree_predict(model, "regression"), model)


def fit_huber_boost_regressor(spark, train, width, rounds: int = 100):
    """Huber loss with the 0.9 quantile of |residual| as threshold, depth-6 trees, rate 0.1."""
    data = trees.HistogramData(spark, train, n_bins=32)
    model = trees.fit_boosting(spark, data, rounds, trees.GrowSpec(max_depth=6), "huber",
                               learning_rate=0.1, lam=0.0, huber_quantile=0.9)
    return Fitted("huber_boost", _tree_predict(model, "regression"), model)


def fit_extra_trees_regressor(spark, train, width, n_trees: int = 10):
    """Ten randomised-threshold trees on all rows, nodes under 4 rows not split."""
    model = extra_trees.fit(train, width, n_trees, least_rows=4, seed=8)
    return Fitted("extra_trees", lambda s, rows: model.predict(rows), model)


def fit_adaboost_regressor(spark, train, width, rounds: int = 100):
    """AdaBoost.R2, square loss, depth-3 trees, rate 0.2, weighted-median prediction."""
    data = trees.HistogramData(spark, train, n_bins=32)
    model = trees.fit_adaboost(spark, data, rounds=rounds, learning_rate=0.2, max_depth=3, seed=2)
    return Fitted("adaboost", _tree_predict(model, "regression"), model)


def fit_knn_regressor(spark, train, width, k: int = 100):
    """Mean target of the 100 nearest labelled rows (exact blocked search)."""
    t = train.select("id", F.col("label").alias("y"), "features")

    def predict(s, rows):
        return neighbors.knn_mean(neighbors.exact_knn(rows, t, k, width))
    return Fitted("knn", predict)


def fit_kernel_svr(spark, train, width, landmarks: int = 256, epochs: int = 60):
    """ε-insensitive linear fit (ε 0.1, C 1) on sigmoid-kernel landmark features, γ = 1/d."""
    lm = kernels.sigmoid_map(train, width, gamma=1.0 / max(width, 1), m=landmarks)
    tf = lm.transform(spark, train, keep=("label",))
    n = train.count()
    m = lm.landmarks.shape[0]
    spec = network.NetSpec(layers=[m, 1], head="eps_insensitive", l2=1.0 / (2.0 * max(n, 1)),
                           learning_rate=1e-2, batch_size=30, init_std=0.0, epsilon=0.1, seed=3)
    ymean = float(train.agg(F.avg("label")).first()[0])
    centred = tf.withColumn("label", F.col("label") - F.lit(ymean))
    net = network.train_epochs(spark, centred, spec, epochs)

    def predict(s, rows):
        return net.predict(s, lm.transform(s, rows), kind="regression").select("id", (F.col("y") + F.lit(ymean)).alias("y"))
    return Fitted("kernel_svr", predict, (lm, net, ymean))


REGRESSORS: dict[str, Callable] = {
    "forest": fit_forest_regressor,
    "newton_boost": fit_newton_boost_regressor,
    "huber_boost": fit_huber_boost_regressor,
    "knn": fit_knn_regressor,
    "extra_trees": fit_extra_trees_regressor,
    "adaboost": fit_adaboost_regressor,
    "mean": fit_mean,
}


# --------------------------------------------------------------------------- classifiers

def fit_gaussian_nb(spark, train, width):
    model = GaussianNB.fit(train, width)
    return Fitted("gaussian_nb", lambda s, rows: model.predict(s, rows), model)


def fit_tree_classifier(spark, train, width):
    dt = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=30, maxBins=64,
                                minInstancesPerNode=1, seed=0)
    model = dt.fit(_vec(train).withColumn("label", F.col("label").cast("double")))
    return Fitted("tree", lambda s, rows: model.transform(_vec(rows)).select(
        "id", F.col("prediction").cast("int").alias("y")), model)


def fit_linear_svm(spark, train, width, classes: int = 3):
    """One-vs-rest hinge loss with L2 1e-4 (one MLlib LinearSVC per class, no rescaling).

    A class with no positive (or no negative) training rows gets a constant score, so a
    training set with one class still yields a model.
    """
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    vec = _vec(train)
    models = {}
    for c in range(classes):
        pos = counts.get(c, 0)
        if pos == 0 or pos == total:
            models[c] = -1e300 if pos == 0 else 1e300
            continue
        svc = LinearSVC(featuresCol="fv", labelCol="target", regParam=1e-4, standardization=False, maxIter=100)
        models[c] = svc.fit(vec.withColumn("target", (F.col("label") == c).cast("double")))

    def predict(s, rows):
        r = _vec(rows)
        for c, m in models.items():
            if isinstance(m, float):
                r = r.withColumn(f"s{c}", F.lit(m))
            else:
                r = m.transform(r).select(*r.columns, vector_to_array("rawPrediction")[1].alias(f"s{c}"))
        scores = F.array(*[F.col(f"s{c}") for c in range(classes)])
        return r.select("id", argmax(scores).alias("y"))
    return Fitted("linear_svm", predict, models)


def fit_boost_classifier(spark, train, width, rounds: int = 100):
    data = trees.HistogramData(spark, train, n_bins=32)
    model = trees.fit_boosting(spark, data, rounds, trees.GrowSpec(max_depth=3), "softmax_gb", classes=3,
                               learning_rate=0.1, lam=0.0)
    return Fitted("boost", _tree_predict(model, "class"), model)


def fit_newton_boost_classifier(spark, train, width, rounds: int = 100, classes: int = 3):
    """Second-order softmax boosting; missing values take a learned default branch."""
    data = trees.HistogramData(spark, train, n_bins=32)
    spec = trees.GrowSpec(max_depth=3, handle_missing=True)
    model = trees.fit_boosting(spark, data, rounds, spec, "softmax", classes=classes, learning_rate=0.1, lam=1.0)
    return Fitted("newton_boost", _tree_predict(model, "class"), model)


def fit_extra_trees_classifier(spark, train, width, n_trees: int = 10):
    """Ten randomised-threshold trees on all rows, grown until pure; √width features tried per node."""
    model = extra_trees.fit(train, width, n_trees, classes=3, max_features=max(1, int(math.sqrt(width))), seed=7)
    return Fitted("extra_trees", lambda s, rows: model.predict(rows, classes=True), model)


def fit_label_propagation(spark, train, width, gamma: float = 20.0):
    """RBF-weighted vote over all labelled rows (every training row is labelled)."""
    t = train.select("id", F.col("label").alias("y"), "features")
    return Fitted("label_propagation", lambda s, rows: neighbors.kernel_vote(rows, t, gamma, 3, width))


def _rbf_gamma(train, width):
    return 1.0 / (max(width, 1) * kernels.feature_variance(train))


def fit_gp_classifier(spark, train, width, landmarks: int = 256):
    """One-vs-rest GP classification approximated by Nyström RBF features and an L2
    logistic model per class (the posterior mode under a unit Gaussian prior)."""
    lm = kernels.rbf_map(train, width, _rbf_gamma(train, width), m=landmarks)
    tf = _vec(lm.transform(spark, train, keep=("label",)))
    n = max(train.count(), 1)
    models = []
    for c in range(3):
        lr = LogisticRegression(featuresCol="fv", labelCol="target", regParam=1.0 / n, standardization=False,
                                maxIter=100, family="binomial")
        models.append(lr.fit(tf.withColumn("target", (F.col("label") == c).cast("double"))))

    def predict(s, rows):
        r = _vec(lm.transform(s, rows))
        for c, m in enumerate(models):
            r = m.transform(r).select(*[x for x in r.columns], vector_to_array("probability")[1].alias(f"p{c}"))
        probs = F.array(*[F.col(f"p{c}") for c in range(3)])
        return r.select("id", argmax(probs).alias("y"), probs.alias("probability"))
    return Fitted("gp", predict, (lm, models))


def fit_kernel_svc(spark, train, width, landmarks: int = 256, C: float = 1.0):
    """RBF SVM approximated by Nyström features; one linear SVM per class pair and a vote."""
    lm = kernels.rbf_map(train, width, _rbf_gamma(train, width), m=landmarks)
    tf = _vec(lm.transform(spark, train, keep=("label",)))
    pairs = [(0, 1), (0, 2), (1, 2)]
    models = {}
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    for a, b in pairs:
        n_pair = counts.get(a, 0) + counts.get(b, 0)
        if counts.get(a, 0) == 0 or counts.get(b, 0) == 0:
            models[(a, b)] = a if counts.get(a, 0) else b
            continue
        sub = tf.filter(F.col("label").isin(a, b)).withColumn("target", (F.col("label") == b).cast("double"))
        svc = LinearSVC(featuresCol="fv", labelCol="target", regParam=1.0 / (C * n_pair), standardization=False,
                        maxIter=100)
        models[(a, b)] = svc.fit(sub)

    def predict(s, rows):
        r = _vec(lm.transform(s, rows))
        for (a, b), m in models.items():
            if isinstance(m, int):
                r = r.withColumn(f"v{a}{b}", F.lit(m))
            else:
                r = m.transform(r).select(*r.columns, F.when(F.col("prediction") > 0.5, F.lit(b)).otherwise(F.lit(a))
                                          .alias(f"v{a}{b}"))
        votes = F.array(*[sum((F.when(F.col(f"v{a}{b}") == c, 1).otherwise(0) for a, b in pairs), F.lit(0))
                          for c in range(3)])
        return r.select("id", argmax(votes.cast("array<double>")).alias("y"))
    return Fitted("kernel_svc", predict, (lm, models))


def fit_mlp_classifier(spark, train, width, epochs: int = 100, tol: float = 1e-7):
    """ReLU layers of 1024, 256 and 64 units, softmax output, Adam 1e-3, L2 1e-4; stops when
    the training loss improves by less than ``tol``.

    Many labelled rows make several such networks, whose probabilities are averaged."""
    n = max(train.count(), 1)
    batch = min(200, n)
    spec = network.NetSpec(layers=[width, 1024, 256, 64, 3], head="softmax", l2=1e-4,
                           learning_rate=1e-3, batch_size=batch, init_std=math.sqrt(2.0 / (width + 1024)), seed=1)
    networks = members.train_apart(train, spec, epochs, tol, "mlp-classifier")

    def predict(s, rows):
        chances = members.predict_members(networks, rows)
        return chances.select("id", argmax(F.col("probability")).alias("y"), "probability")
    return Fitted("mlp", predict, networks)


CLASSIFIERS: dict[str, Callable] = {
    "tree": fit_tree_classifier,
    "label_propagation": fit_label_propagation,
    "gp": fit_gp_classifier,
    "boost": fit_boost_classifier,
    "kernel_svc": fit_kernel_svc,
    "gaussian_nb": fit_gaussian_nb,
    "extra_trees": fit_extra_trees_classifier,
    "linear_svm": fit_linear_svm,
    "newton_boost": fit_newton_boost_classifier,
    "mlp": fit_mlp_classifier,
}

