"""Shared model inputs: labelled rows and rows to predict with fitted filling and scaling.

The prepared rows are written to the shared store once, so every model that trains on them
reads compact Parquet instead of re-deriving a thousand-element expression, and iterative
learners start from a short lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.operators.stats import FillAndStandardize
from widetab.sources import ingest
from widetab.sources.ingest import Task
from widetab.storage import materialize


@dataclass
class Prepared:
    train: DataFrame      # id, label, features (filled and scaled)
    predict: DataFrame    # id, features
    scaler: FillAndStandardize
    width: int
    rows: int


def prepare(spark: SparkSession, table_dir: str, task: Task, label_type: str = "int",
            keep_empty: bool = False) -> Prepared:
    """Labelled rows and rows to predict, gaps filled with labelled means and standardised
    with labelled mean and population deviation."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, task, "label"), spark, "labelled")
    to_predict = ingest.prediction_rows(spark, table_dir, task)
    n = labelled.count()
    scaler = FillAndStandardize.fit(labelled, width=task.width, rows=n, keep_empty=keep_empty)
    train = labelled.select("id", F.col("label").cast(label_type).alias("label"), scaler.column().alias("features"))
    pred = to_predict.select("id", scaler.column().alias("features"))
    train = materialize(train, spark, "prepared-train")
    pred = materialize(pred, spark, "prepared-predict")
    return Prepared(train, pred, scaler, len(scaler.positions), n)


def split_prepared(spark: SparkSession, table_dir: str, task: Task, roles: DataFrame,
                   label_type: str = "int") -> tuple[DataFrame, DataFrame, FillAndStandardize]:
    """Train and held-out rows with statistics fitted on the train role only.

    ``roles`` is ``(id, role)`` with 'train' and another role; returns (train, held_out,
    scaler), both with ``id, label, features``.
    """
    labelled = materialize(
        ingest.labelled_matrix(spark, table_dir, task, "label").join(roles, "id"), spark, "labelled-split"
    )
    fit_rows = labelled.filter(F.col("role") == "train")
    scaler = FillAndStandardize.fit(fit_rows, width=task.width)
    out = labelled.select("id", "role", F.col("label").cast(label_type).alias("label"),
                          scaler.column().alias("features"))
    out = materialize(out, spark, "prepared-split")
    return out.filter(F.col("role") == "train").drop("role"), out.filter(F.col("role") != "train").drop("role"), scaler
