"""Evaluation metrics as grouped aggregates.

Each metric takes a DataFrame of predictions and optional group keys (model, fold, member,
run …) and returns one row per group; a metric over a billion rows is one partial + final
aggregate, never a collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

R2_EPS = 1e-14
RECALL_EPS = 1e-7


def r2_score(df: DataFrame, keys: tuple = (), y: str = "y", pred: str = "pred", eps: float = R2_EPS) -> DataFrame:
    """``1 − SSres / (SStot + eps)`` per group: columns keys, rows, r2 (NULL where that divides by 0)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.try_divide(F.sum(F.pow(F.col(y) - F.col(pred), 2)),
                                   F.var_pop(y) * F.count(F.lit(1)) + F.lit(eps))).alias("r2"),
    )


def class_counts(df: DataFrame, keys: tuple = (), label: str = "label", pred: str = "pred", weight: Column | None = None) -> DataFrame:
    """Rows and correct rows per (keys, true class)."""
    w = weight if weight is not None else F.lit(1)
    return df.groupBy(*keys, label).agg(
        F.sum(w).alias("n_c"),
        F.sum(F.when(F.col(label) == F.col(pred), w).otherwise(F.lit(0))).alias("hit_c"),
    )


def balanced_accuracy(df: DataFrame, keys: tuple = (), label: str = "label", pred: str = "pred") -> DataFrame:
    """Mean recall over the classes present among the labels: keys, rows, balanced_accuracy."""
    per = class_counts(df, keys, label, pred)
    return per.groupBy(*keys).agg(
        F.sum("n_c").cast("long").alias("rows"),
        F.avg(F.col("hit_c") / F.col("n_c")).alias("balanced_accuracy"),
    )


def classification_report(df: DataFrame, keys: tuple = (), label: str = "label", pred: str = "pred",
                          classes: tuple = (0, 1, 2), eps: float = RECALL_EPS) -> DataFrame:
    """Per group: rows, recall_c (hits / (rows of c + eps)) for a fixed class list, their mean
    (macro recall, an absent class scoring 0), balanced accuracy and micro-F1."""
    per = class_counts(df, keys, label, pred)
    aggs = [F.sum("n_c").cast("long").alias("rows")]
    for c in classes:
        aggs.append(
            F.coalesce(
                F.sum(F.when(F.col(label) == c, F.col("hit_c") / (F.col("n_c") + F.lit(eps)))), F.lit(0.0)
            ).alias(f"recall_{c}")
        )
    aggs += [
        F.avg(F.col("hit_c") / F.col("n_c")).alias("balanced_accuracy"),
        (F.sum("hit_c") / F.sum("n_c")).alias("micro_f1"),
    ]
    out = per.groupBy(*keys).agg(*aggs)
    macro = sum((F.col(f"recall_{c}") for c in classes), F.lit(0.0)) / F.lit(float(len(classes)))
    return out.withColumn("macro_recall", macro)


def micro_f1(df: DataFrame, keys: tuple = (), label: str = "label", pred: str = "pred") -> DataFrame:
    """Share of rows predicted correctly (pooled F1 of single-label data)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("micro_f1"),
    )


def clipped_log_loss(p: Column, eps: float = 1e-7) -> Column:
    """−ln of a probability clipped to [eps, 1 − eps]."""
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(p.isNotNull(), -F.log(clipped))
