"""Kernel models approximated with sampled landmarks so that they scale.

Exact kernel machines need the n × n kernel matrix. Here m landmarks (a repeatable hashed
sample of training rows, m fixed and small, collected as model-sized state) define features
k(x, z_1 … z_m) for every row, computed in Arrow batches; a linear model on them is fitted
with Spark. For the RBF kernel the features are whitened by K_mm^(-1/2) (the Nyström method,
Williams and Seeger 2001), so a linear model on them approximates the kernel model. The
sigmoid kernel is not positive definite, so its landmark values are used unwhitened.

These are approximations: predictions approach the exact model as m grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.models.trees import to_matrix
from widetab.operators.sampling import hash_key


@dataclass
class LandmarkMap:
    landmarks: np.ndarray      # (m, d)
    kind: str                  # 'rbf' or 'sigmoid'
    gamma: float
    whiten: np.ndarray | None  # (m, m) for rbf

    def features(self, X: np.ndarray) -> np.ndarray:
        if self.kind == "rbf":
            d = (X * X).sum(1)[:, None] + (self.landmarks ** 2).sum(1)[None, :] - 2.0 * X @ self.landmarks.T
            K = np.exp(-self.gamma * np.maximum(d, 0.0))
            return K @ self.whiten if self.whiten is not None else K
        return np.tanh(self.gamma * (X @ self.landmarks.T))

    def transform(self, spark: SparkSession, rows: DataFrame, keep: tuple = ()) -> DataFrame:
        mb = spark.sparkContext.broadcast(self)
        width = self.landmarks.shape[1]
        keep = list(keep)

        def run(it):
            lm = mb.value
            for pdf in it:
                if len(pdf) == 0:
                    continue
                Z = lm.features(np.nan_to_num(to_matrix(pdf["features"], width)))
                out = pdf[["id", *keep]].copy()
                out["features"] = list(Z)
                yield out

        types = dict(rows.dtypes)
        schema = ", ".join([f"id {types['id']}"] + [f"{c} {types[c]}" for c in keep] + ["features array<double>"])
        return rows.select("id", *keep, "features").mapInPandas(run, schema)


def sample_landmarks(train: DataFrame, m: int, width: int, seed: int = 0) -> np.ndarray:
    """The m training rows with the smallest hashed keys (a repeatable uniform sample)."""
    rows = train.withColumn("_k", hash_key(f"landmark:{seed}", F.col("id"))).orderBy("_k").limit(m) \
        .select("features").collect()
    return np.nan_to_num(np.array([np.asarray(r["features"], dtype=np.float64) for r in rows]).reshape(-1, width))


def rbf_map(train: DataFrame, width: int, gamma: float, m: int = 256, seed: int = 0) -> LandmarkMap:
    Z = sample_landmarks(train, m, width, seed)
    d = (Z * Z).sum(1)[:, None] + (Z * Z).sum(1)[None, :] - 2.0 * Z @ Z.T
    K = np.exp(-gamma * np.maximum(d, 0.0))
    vals, vecs = np.linalg.eigh(K)
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    whiten = vecs[:, keep] / np.sqrt(vals[keep])
    return LandmarkMap(Z, "rbf", gamma, whiten)


def sigmoid_map(train: DataFrame, width: int, gamma: float, m: int = 256, seed: int = 0) -> LandmarkMap:
    return LandmarkMap(sample_landmarks(train, m, width, seed), "sigmoid", gamma, None)


def feature_variance(train: DataFrame) -> float:
    """Variance of all training feature values pooled (for the 'scale' RBF width)."""
    r = train.select(F.explode("features").alias("x")).agg(F.var_pop("x")).first()[0]
    return float(r or 1.0) or 1.0
