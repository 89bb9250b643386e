"""Ingest jobs: labelled matrices, rows to predict, label validation and table shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.sources import ingest
from widetab.sources.ingest import CLASSIFICATION, REGRESSION, RHYTHM, TASKS
from widetab.sources.sinks import write_table
from widetab.storage import run_dir


def reg_labelled_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regression rows with a valid target: ``(id, y, features[887])``, written as Parquet."""
    df = ingest.labelled_matrix(spark, table_dir, REGRESSION, "y")
    path = write_table(df, f"{run_dir(spark, 'reg_labelled_matrix')}/labelled")
    return spark.read.parquet(path)


def reg_prediction_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regression samples without any label row: ``(id, features)``."""
    return ingest.prediction_rows(spark, table_dir, REGRESSION)


def cls_labelled_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three-class rows with a valid class: ``(id, label, features[1000])``, written as Parquet."""
    df = ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label")
    path = write_table(df, f"{run_dir(spark, 'cls_labelled_matrix')}/labelled")
    return spark.read.parquet(path)


def cls_prediction_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three-class samples without any label row: ``(id, features)``."""
    return ingest.prediction_rows(spark, table_dir, CLASSIFICATION)


def label_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rejected or repeated label row of the three label tables.

    ``(source, id, reason, copies)``; reasons are 'bad_id', 'no_sample', 'null_label',
    'bad_label' (first that applies) and, separately, 'repeated' for rows stored more than once.
    """
    frames = []
    for task in TASKS:
        v = ingest.validated_labels(spark, table_dir, task).withColumn("source", F.lit(task.labels))
        rejected = v.filter(F.col("reason").isNotNull()).select("source", "id", "reason", "copies")
        repeated = v.filter(F.col("copies") > 1).select("source", "id", F.lit("repeated").alias("reason"), "copies")
        frames += [rejected, repeated]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("source", "id", "reason", F.col("copies").cast("long").alias("copies"))


def label_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate the label tables, write the quarantine table and the clean label tables."""
    base = run_dir(spark, "label_quarantine")
    report = label_report(spark, table_dir)
    write_table(report, f"{base}/quarantine")
    for task in TASKS:
        write_table(ingest.clean_labels(spark, table_dir, task), f"{base}/clean/{task.labels}")
    return spark.read.parquet(f"{base}/quarantine")


def table_shape_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct labelled and to-predict sample counts per task, and the feature width."""
    frames = []
    for task in TASKS:
        ids = ingest.sample_ids(spark, table_dir, task)
        clean = ingest.clean_labels(spark, table_dir, task).select("id")
        any_label = ingest.labelled_ids_any(spark, table_dir, task)
        to_predict = ids.join(any_label, "id", "left_anti")
        for role, rows in (("labelled", clean), ("to_predict", to_predict)):
            if task.width is not None:
                width = F.lit(task.width)
                agg = rows.agg(F.countDistinct("id").alias("samples"))
            else:
                signals = ingest.feature_rows(spark, table_dir, task).join(rows, "id", "left_semi")
                agg = signals.agg(
                    F.countDistinct("id").alias("samples"),
                    F.max(F.size(ingest.compact_signal(F.col("features")))).alias("_w"),
                )
                width = F.coalesce(F.col("_w"), F.lit(0))
            frames.append(agg.select(
                F.lit(task.name).alias("task"), F.lit(role).alias("role"),
                F.col("samples").cast("long").alias("samples"), width.cast("int").alias("width"),
            ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recordings with padding, gaps and NaN samples removed: ``(id, signal, n_samples, seconds)``."""
    sig = ingest.feature_rows(spark, table_dir, RHYTHM)
    c = ingest.compact_signal(F.col("features"))
    return sig.select("id", c.alias("signal")).select(
        "id", "signal", F.size("signal").cast("int").alias("n_samples"),
        (F.size("signal") / F.lit(300.0)).alias("seconds"),
    )
