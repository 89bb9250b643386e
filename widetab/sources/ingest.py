"""Ingest the raw task exports into labelled matrices and rows to predict.

A task is a pair of tables: samples (one row per id, wide numeric columns or a signal) and a
label file ``(id, y)``. Exports are dirty: feature rows and label rows repeat, cells hold NaN
instead of NULL, regression label ids are written as floats, and some labels are NULL or out
of range. Everything here is a lazy DataFrame plan; nothing is collected.

Shuffle plan: where ids can repeat, feature rows are de-duplicated by ``id`` (hash-partitioned on
id), and the join with the label rows is on the same key, so the wide feature rows shuffle once at
most. The label side is small per row; Spark's adaptive execution broadcasts it only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.functions.columns import feature_array, nan_to_null
from widetab.sources.tables import CLS_WIDTH, REG_WIDTH, read_table


@dataclass(frozen=True)
class Task:
    name: str            # 'regression', 'classification' or 'rhythm'
    samples: str         # sample table
    labels: str          # label table
    label_type: str      # 'double' or 'int'
    classes: tuple | None  # valid classes, None for a real-valued target
    width: int | None    # feature columns, None for a signal
    repeats: bool        # whether the sample table can hold an id more than once


REGRESSION = Task("regression", "reg_features", "reg_targets", "double", None, REG_WIDTH, True)
CLASSIFICATION = Task("classification", "cls_features", "cls_targets", "int", (0, 1, 2), CLS_WIDTH, False)
RHYTHM = Task("rhythm", "ecg_signals", "ecg_targets", "int", (0, 1, 2, 3), None, False)
TASKS = (REGRESSION, CLASSIFICATION, RHYTHM)


def _features(task: Task) -> Column:
    """The features of a stored sample row as one array, NaN and gaps as NULL."""
    return (F.col("signal") if task.width is None else feature_array(task.width)).alias("features")


def _once(rows: DataFrame, task: Task) -> DataFrame:
    return rows.dropDuplicates(["id"]) if task.repeats else rows


def feature_rows(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """``(id, features array<double>)``, one row per id, NaN and gaps as NULL."""
    return _once(read_table(spark, table_dir, task.samples).select("id", _features(task)), task)


def sample_ids(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """Distinct sample ids; reads only the id column of the wide table."""
    return read_table(spark, table_dir, task.samples).select("id").distinct()


def _label_rows(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """Label rows with ``raw_id`` as stored and ``id`` as a long."""
    raw = read_table(spark, table_dir, task.labels)
    return raw.select(
        F.col("id").alias("raw_id"),
        F.col("id").cast("long").alias("id"),
        (nan_to_null(F.col("y")) if task.label_type == "double" else F.col("y")).alias("y"),
    )


def _faults(task: Task) -> tuple[Column, Column]:
    """Whether a label row's id is no whole number, and whether its label is out of range."""
    bad_id = F.col("raw_id") != F.floor(F.col("raw_id")) if task.label_type == "double" else F.lit(False)
    bad_label = F.lit(False) if task.classes is None else ~F.col("y").isin(*task.classes)
    return bad_id, bad_label


def validated_labels(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """Identical label rows collapsed, each with its copy count and first failing check.

    Columns: ``id long, y, copies long, reason string`` where reason is NULL for a clean row,
    else the first of 'bad_id', 'no_sample', 'null_label', 'bad_label' that applies.
    """
    rows = _label_rows(spark, table_dir, task)
    collapsed = rows.groupBy("raw_id", "id", "y").agg(F.count(F.lit(1)).alias("copies"))
    present = sample_ids(spark, table_dir, task).withColumn("has_sample", F.lit(True))
    checked = collapsed.join(present, "id", "left")
    bad_id, bad_label = _faults(task)
    reason = (
        F.when(bad_id, F.lit("bad_id"))
        .when(F.col("has_sample").isNull(), F.lit("no_sample"))
        .when(F.col("y").isNull(), F.lit("null_label"))
        .when(bad_label, F.lit("bad_label"))
    )
    return checked.select("id", "y", "copies", reason.alias("reason"))


def clean_labels(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """``(id, y)``: one row per id with a valid label and a sample row."""
    return (
        validated_labels(spark, table_dir, task)
        .filter(F.col("reason").isNull())
        .select("id", "y")
        .dropDuplicates(["id"])
    )


def labelled_ids_any(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """Every id that has at least one label row, valid or not (id compared as a long)."""
    return read_table(spark, table_dir, task.labels).select(F.col("id").cast("long").alias("id")).distinct()


def labelled_matrix(spark: SparkSession, table_dir: str, task: Task, label_col: str = "y") -> DataFrame:
    """``(id, <label_col>, features)`` for every id with a sample row and a valid label.

    Columns become an array after the join only, and the join itself finds the labels without a sample. Spark takes an
    array for about as small as a single number and the result of another join for very large, so it would broadcast the
    wide rows, through the driver, instead of the labels.
    """
    bad_id, bad_label = _faults(task)
    valid = _label_rows(spark, table_dir, task).filter(~bad_id & F.col("y").isNotNull() & ~bad_label)
    labels = valid.select("id", F.col("y").alias(label_col)).dropDuplicates(["id"])
    samples = read_table(spark, table_dir, task.samples).join(labels, "id", "inner")
    return _once(samples.select("id", label_col, _features(task)), task)


def prediction_rows(spark: SparkSession, table_dir: str, task: Task) -> DataFrame:
    """``(id, features)`` for every sample id that has no label row at all."""
    return feature_rows(spark, table_dir, task).join(labelled_ids_any(spark, table_dir, task), "id", "left_anti")


def labelled_and_unlabelled(spark: SparkSession, table_dir: str, task: Task, label_col: str = "y") -> DataFrame:
    """Labelled rows and rows to predict in one frame: ``(id, role, <label_col>, features)``.

    ``role`` is 'labelled' or 'to_predict'; the label is NULL on rows to predict. Ids whose
    only label rows are invalid are in neither role.
    """
    feats = feature_rows(spark, table_dir, task)
    labels = clean_labels(spark, table_dir, task).withColumnRenamed("y", label_col)
    any_label = labelled_ids_any(spark, table_dir, task).withColumn("has_label_row", F.lit(True))
    joined = feats.join(labels, "id", "left").join(any_label, "id", "left")
    role = (
        F.when(F.col(label_col).isNotNull(), F.lit("labelled"))
        .when(F.col("has_label_row").isNull(), F.lit("to_predict"))
    )
    return joined.select("id", role.alias("role"), label_col, "features").filter(F.col("role").isNotNull())


def compact_signal(signal):
    """Drop NULL and NaN samples, keeping order."""
    return F.filter(signal, lambda x: x.isNotNull() & ~F.isnan(x))
