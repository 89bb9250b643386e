"""Budgeted model search and greedy ensemble selection.

Candidates are fitted one at a time under a time limit: each fit runs in its own thread with
its own Spark job group, and a watcher cancels the group's jobs once the candidate's limit
(or the total budget) is spent, so a slow candidate is abandoned without stopping the search.

Holdout predictions of the finished candidates form a long table ``(candidate, id, y)``;
greedy ensemble selection with replacement (Caruana et al. 2004) adds, step by step, the
candidate that most improves R² of the averaged ensemble. Each step is one aggregate over all
candidates at once, so the holdout rows are never collected.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.models import registry
from widetab.storage import materialize


@dataclass
class Candidate:
    name: str
    model: str
    params: dict


DEFAULT_CANDIDATES = [
    Candidate("mean", "mean", {}),
    Candidate("knn_100", "knn", {"k": 100}),
    Candidate("knn_10", "knn", {"k": 10}),
    Candidate("forest", "forest", {}),
    Candidate("extra_trees", "extra_trees", {}),
    Candidate("newton_boost_30", "newton_boost", {"rounds": 30}),
    Candidate("newton_boost_100", "newton_boost", {"rounds": 100}),
    Candidate("kernel_svr", "kernel_svr", {}),
    Candidate("adaboost", "adaboost", {}),
    Candidate("huber_boost", "huber_boost", {}),
]


def fit_with_limit(spark: SparkSession, fn, limit_s: float):
    """Run ``fn()`` (which launches Spark jobs) and give up after ``limit_s`` seconds."""
    sc = spark.sparkContext
    group = f"candidate-{uuid.uuid4().hex[:8]}"
    box: dict = {}

    def run():
        sc.setJobGroup(group, "model search candidate", interruptOnCancel=True)
        try:
            box["value"] = fn()
        except Exception as e:  # a cancelled or failed candidate is skipped
            box["error"] = e

    th = threading.Thread(target=run, daemon=True)
    th.start()
    th.join(limit_s)
    while th.is_alive():
        box["timeout"] = True
        sc.cancelJobGroup(group)
        th.join(0.5)
    if "timeout" in box or "error" in box:
        return None
    return box.get("value")


def search(spark: SparkSession, train: DataFrame, holdout: DataFrame, width: int,
           candidates=DEFAULT_CANDIDATES, total_s: float = 360.0, per_candidate_s: float = 30.0):
    """Fit candidates on ``train`` within the budget and predict ``holdout``.

    Returns ``(fitted, predictions)``: name → (Candidate, model), and a long table
    ``(candidate, id, y)`` of holdout predictions.
    """
    start = time.time()
    fitted, frames = {}, []
    for c in candidates:
        left = total_s - (time.time() - start)
        if left <= 0:
            break
        fn = registry.REGRESSORS.get(c.model) or getattr(registry, f"fit_{c.model}_regressor")

        def fit_and_predict(fn=fn, c=c):
            m = fn(spark, train, width, **c.params)
            p = m.predict(spark, holdout).select(F.lit(c.name).alias("candidate"), "id", "y")
            return m, materialize(p, spark, "search-predictions")

        res = fit_with_limit(spark, fit_and_predict, min(per_candidate_s, left))
        if res is not None:
            fitted[c.name] = (c, res[0])
            frames.append(res[1])
    if not frames:
        raise RuntimeError("no candidate finished within the budget")
    preds = frames[0]
    for f in frames[1:]:
        preds = preds.unionByName(f)
    return fitted, preds


def greedy_ensemble(predictions: DataFrame, truth: DataFrame, steps: int = 20) -> dict[str, float]:
    """Weights (summing to 1) from greedy selection with replacement on holdout R²."""
    names = sorted(r["candidate"] for r in predictions.select("candidate").distinct().collect())
    wide = predictions.groupBy("id").pivot("candidate", names).agg(F.first("y")).join(
        truth.select("id", F.col("label").alias("truth")), "id")
    # a candidate without a prediction for some row is left out, not the row
    held = wide.agg(F.count(F.lit(1)).alias("rows held"), *[F.count(f"`{n}`").alias(n) for n in names]).first()
    names = [n for n in names if held[n] == held["rows held"]]
    counts = {n: 0 for n in names}
    for step in range(steps):
        total = sum(counts.values())
        current = sum((F.col(f"`{n}`") * F.lit(float(c)) for n, c in counts.items() if c), F.lit(0.0))
        exprs = []
        for n in names:
            ens = (current + F.col(f"`{n}`")) / F.lit(float(total + 1))
            exprs.append(F.sum(F.pow(F.col("truth") - ens, 2)).alias(n))
        sse = wide.agg(*exprs).first()
        best = min(names, key=lambda n: (sse[n], names.index(n)))
        counts[best] += 1
    total = sum(counts.values())
    return {n: c / total for n, c in counts.items() if c}


def weighted_predictions(spark: SparkSession, members: dict, weights: dict, rows: DataFrame) -> DataFrame:
    """``(id, y)``: Σ weight · member prediction (one broadcast-free union and aggregate)."""
    frames = [members[n].predict(spark, rows).select("id", (F.col("y") * F.lit(w)).alias("y"))
              for n, w in weights.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("id").agg(F.sum("y").alias("y"))
