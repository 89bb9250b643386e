"""Three-class classifiers: fit on labelled rows, predict every sample to predict.

All models except the missing-value-aware booster train on rows filled and standardised with
labelled-row statistics (``models.prepare``). The estimators live in ``models.registry``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.functions.columns import argmax
from widetab.models import network, registry
from widetab.models.bayes import GaussianNB
from widetab.models.members import TrainedMembers, predict_members, train_members
from widetab.models.prepare import prepare
from widetab.operators import sampling
from widetab.operators.metrics import classification_report
from widetab.operators.stats import FillAndStandardize
from widetab.sources import ingest
from widetab.sources.ingest import CLASSIFICATION
from widetab.storage import materialize, run_dir

CLASSES = 3


def _fit_predict(spark: SparkSession, table_dir: str, name: str, **kw) -> DataFrame:
    p = prepare(spark, table_dir, CLASSIFICATION, keep_empty=(name == "gaussian_nb"))
    model = registry.CLASSIFIERS[name](spark, p.train, p.width, **kw)
    return model.predict(spark, p.predict)


def gaussian_nb(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gaussian naive Bayes on standardised features: ``(id, y, score)``."""
    return _fit_predict(spark, table_dir, "gaussian_nb")


def tree_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """One Gini tree grown until pure (30 levels at most) with MLlib's distributed learner."""
    return _fit_predict(spark, table_dir, "tree")


def linear_svm_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-versus-rest hinge-loss linear classifiers with L2 penalty 1e-4."""
    return _fit_predict(spark, table_dir, "linear_svm")


def boost_classifier(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Multinomial gradient boosting: per stage one depth-3 tree per class, rate 0.1."""
    return _fit_predict(spark, table_dir, "boost", rounds=rounds)


def extra_trees_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extremely randomised Gini trees: √d random features per node, one random threshold each."""
    return _fit_predict(spark, table_dir, "extra_trees")


def label_propagation(spark: SparkSession, table_dir: str) -> DataFrame:
    """RBF (γ = 20) weighted class vote over all labelled rows: ``(id, y, share)``."""
    return _fit_predict(spark, table_dir, "label_propagation")


def gp_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-versus-rest GP classification, Nyström-approximated: ``(id, y)``."""
    return _fit_predict(spark, table_dir, "gp").select("id", "y")


def kernel_svc(spark: SparkSession, table_dir: str) -> DataFrame:
    """RBF SVM with one-versus-one voting, Nyström-approximated."""
    return _fit_predict(spark, table_dir, "kernel_svc")


def mlp_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three ReLU layers (1024, 256, 64), softmax output, adaptive moments."""
    return _fit_predict(spark, table_dir, "mlp").select("id", "y")


def newton_boost_classifier(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Softmax Newton boosting with missing-value branches, trained on unfilled features."""
    train = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    model = registry.fit_newton_boost_classifier(spark, train, CLASSIFICATION.width, rounds=rounds)
    return model.predict(spark, ingest.prediction_rows(spark, table_dir, CLASSIFICATION))


def refit_predict(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Refit the missing-value booster on every labelled row; report training micro-F1 and
    predict all unlabelled rows: ``(id, role, y, label)``."""
    train = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    model = registry.fit_newton_boost_classifier(spark, train, CLASSIFICATION.width, rounds=rounds)
    fitted = model.predict(spark, train).join(train.select("id", "label"), "id")
    scored = fitted.select("id", F.lit("train").alias("role"), "y", "label")
    to_predict = model.predict(spark, ingest.prediction_rows(spark, table_dir, CLASSIFICATION)).select(
        "id", F.lit("predict").alias("role"), "y", F.lit(None).cast("int").alias("label")
    )
    out = materialize(scored.unionByName(to_predict), spark, "refit_predict")
    report = classification_report(out.filter(F.col("role") == "train").withColumnRenamed("y", "pred"))
    materialize(report, spark, "refit_predict-training-score")
    return out


def train_dropout_network(spark: SparkSession, table_dir: str, epochs: int = 100, dropout=(0.0, 0.0, 0.0),
                          learning_rate: float = 1e-4, seed: int = 42, units: int = 1024) -> TrainedMembers:
    """The class-weighted dropout network (two ReLU layers) with its best dev epoch, as a single member.

    A random tenth of the labelled rows is the dev set. Filling and scaling are fitted on all labelled rows; a feature
    that none of them has is ignored.
    """
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    fitted = FillAndStandardize.fit(labelled, width=CLASSIFICATION.width)
    mean, scale = np.zeros(CLASSIFICATION.width), np.full(CLASSIFICATION.width, np.inf)
    mean[fitted.positions], scale[fitted.positions] = fitted.mean, fitted.scale
    roles = sampling.tenth_holdout(labelled.select("id"), seed).select(F.lit(0).alias("member"), "id", "role", F.lit(1).alias("copies"))
    spec = dropout_spec(CLASSIFICATION.width, dropout, learning_rate, units=units)
    return train_members(labelled, roles, {0: spec}, epochs, "dropout-net", seed, scaling=(mean, scale))


def dropout_net_classifier(spark: SparkSession, table_dir: str, epochs: int = 100,
                           dropout=(0.0, 0.0, 0.0), learning_rate: float = 1e-4, seed: int = 42, units: int = 1024) -> DataFrame:
    """Class-weighted dropout network (two 1024-unit ReLU layers) with the best dev epoch kept.

    Macro recall over classes 0-2 on dev is logged per epoch, and the earliest best epoch's weights are saved and used.
    """
    trained = train_dropout_network(spark, table_dir, epochs, dropout, learning_rate, seed, units)
    base = run_dir(spark, "dropout_net_classifier")
    trained.epochs.withColumnRenamed("score", "dev_macro_recall").write.parquet(f"{base}/epochs")
    trained.networks.write.parquet(f"{base}/best_weights")
    chances = predict_members(spark.read.parquet(f"{base}/best_weights"), ingest.prediction_rows(spark, table_dir, CLASSIFICATION))
    return chances.select("id", argmax(F.col("probability")).alias("y"))


def dropout_spec(width: int, dropout=(0.0, 0.0, 0.0), learning_rate: float = 1e-4, seed: int = 0,
                 units: int = 1024) -> network.NetSpec:
    """Dropout, ReLU layer, dropout, ReLU layer, dropout, softmax(3); L2 0.01; decay 1e-6."""
    return network.NetSpec(layers=[width, units, units, 3], head="softmax", dropout=list(dropout), l2=0.01,
                           learning_rate=learning_rate, decay=1e-6, batch_size=30, init_std=0.05,
                           class_weights=registry.CLASS_WEIGHTS, seed=seed)


def model_persistence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save naive Bayes with its fitted scaler, reload both in a fresh session and compare."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    scaler = FillAndStandardize.fit(labelled, width=CLASSIFICATION.width, keep_empty=True)
    train = labelled.select("id", "label", scaler.column().alias("features"))
    model = GaussianNB.fit(train, len(scaler.positions))
    rows = ingest.prediction_rows(spark, table_dir, CLASSIFICATION)
    saved = model.predict(spark, rows.select("id", scaler.column().alias("features")))
    path = f"{run_dir(spark, 'model_persistence')}/model"
    state = [(
        model.to_json(),
        [int(x) for x in scaler.positions], [float(x) for x in scaler.mean], [float(x) for x in scaler.scale],
        int(scaler.width),
    )]
    spark.createDataFrame(state, "model string, positions array<int>, mean array<double>, scale array<double>, "
                                 "width int").write.parquet(path)
    fresh = spark.newSession()
    r = fresh.read.parquet(path).first()
    loaded_scaler = FillAndStandardize(np.asarray(r["positions"]), np.asarray(r["mean"]), np.asarray(r["scale"]),
                                       r["width"])
    loaded = GaussianNB.from_json(r["model"])
    rows2 = ingest.prediction_rows(fresh, table_dir, CLASSIFICATION)
    again = loaded.predict(fresh, rows2.select("id", loaded_scaler.column().alias("features")))
    a = materialize(saved.select("id", F.col("y").alias("y_saved")), spark, "persist-saved")
    b = materialize(again.select("id", F.col("y").alias("y_loaded")), fresh, "persist-loaded")
    return a.join(spark.read.parquet(*b.inputFiles()), "id")
