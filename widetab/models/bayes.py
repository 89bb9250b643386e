"""Gaussian naive Bayes with per-class moments aggregated on Spark.

Fitting is one ``groupBy(label, pos)`` over exploded features (map-side combined, so the
shuffle holds at most classes × features rows per task). The model — priors, means and
variances per class — is model-sized; scoring runs in Arrow batches as matrix arithmetic.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.models.trees import to_matrix


@dataclass
class GaussianNB:
    classes: np.ndarray      # (K,)
    log_prior: np.ndarray    # (K,)
    mean: np.ndarray         # (K, d)
    var: np.ndarray          # (K, d) with the smoothing term added

    @classmethod
    def fit(cls, train: DataFrame, width: int, smoothing: float = 1e-9) -> "GaussianNB":
        ex = train.select("label", F.posexplode("features").alias("pos", "x"))
        per_class = ex.groupBy("label", "pos").agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).collect()
        overall = ex.groupBy("pos").agg(F.var_pop("x").alias("v")).agg(F.max("v")).first()[0] or 0.0
        counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        classes = np.array(sorted(counts))
        idx = {c: i for i, c in enumerate(classes)}
        mean = np.zeros((len(classes), width))
        var = np.zeros((len(classes), width))
        for r in per_class:
            mean[idx[r["label"]], r["pos"]] = r["m"]
            var[idx[r["label"]], r["pos"]] = r["v"] or 0.0
        total = sum(counts.values())
        log_prior = np.log(np.array([counts[c] / total for c in classes]))
        return cls(classes, log_prior, mean, var + smoothing * overall)

    def joint_log_likelihood(self, X: np.ndarray) -> np.ndarray:
        out = np.empty((X.shape[0], len(self.classes)))
        for k in range(len(self.classes)):
            v = self.var[k]
            out[:, k] = self.log_prior[k] - 0.5 * np.sum(np.log(2.0 * np.pi * v)) \
                - 0.5 * np.sum((X - self.mean[k]) ** 2 / v, axis=1)
        return out

    def predict(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """``(id, y, score)``: the class maximising the joint log-likelihood (lowest on ties)."""
        mb = spark.sparkContext.broadcast(self)
        width = self.mean.shape[1]

        def run(it):
            m = mb.value
            for pdf in it:
                if len(pdf) == 0:
                    continue
                jll = m.joint_log_likelihood(to_matrix(pdf["features"], width))
                best = np.argmax(jll, axis=1)
                yield pd.DataFrame({"id": pdf["id"], "y": m.classes[best].astype(np.int32),
                                    "score": jll[np.arange(len(best)), best]})

        return rows.select("id", "features").mapInPandas(run, "id long, y int, score double")

    def to_json(self) -> str:
        return json.dumps({k: np.asarray(getattr(self, k)).tolist() for k in ("classes", "log_prior", "mean", "var")})

    @classmethod
    def from_json(cls, text: str) -> "GaussianNB":
        d = json.loads(text)
        return cls(np.asarray(d["classes"]), np.asarray(d["log_prior"]), np.asarray(d["mean"]), np.asarray(d["var"]))
