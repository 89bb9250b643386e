"""Typed readers of the task tables.

Every table is read with an explicit schema, so a changed export fails loudly instead of
silently changing types. Wide feature tables keep their positional column names
(``x0`` ... ``x<d-1>``); the width is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REG_WIDTH = 887
CLS_WIDTH = 1000
ECG_RATE = 300


def wide_schema(width: int) -> T.StructType:
    """``id long`` followed by ``x0 … x<width-1> double``."""
    fields = [T.StructField("id", T.LongType(), False)]
    fields += [T.StructField(f"x{j}", T.DoubleType(), True) for j in range(width)]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "reg_features": wide_schema(REG_WIDTH),
    "reg_targets": T.StructType(
        [T.StructField("id", T.DoubleType(), False), T.StructField("y", T.DoubleType(), True)]
    ),
    "cls_features": wide_schema(CLS_WIDTH),
    "cls_targets": T.StructType(
        [T.StructField("id", T.LongType(), False), T.StructField("y", T.IntegerType(), True)]
    ),
    "ecg_signals": T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("signal", T.ArrayType(T.DoubleType(), True), False),
        ]
    ),
    "ecg_targets": T.StructType(
        [T.StructField("id", T.LongType(), False), T.StructField("y", T.IntegerType(), True)]
    ),
    "ensemble_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType(), False),
            T.StructField("method", T.StringType(), False),
            T.StructField("dropout1", T.DoubleType(), False),
            T.StructField("dropout2", T.DoubleType(), False),
            T.StructField("dropout3", T.DoubleType(), False),
            T.StructField("learning_rate", T.DoubleType(), False),
            T.StructField("members", T.IntegerType(), False),
            T.StructField("epochs", T.IntegerType(), False),
            T.StructField("started_at", T.TimestampType(), False),
            T.StructField("command", T.StringType(), False),
            T.StructField("note", T.StringType(), True),
        ]
    ),
    "member_predictions": T.StructType(
        [
            T.StructField("run_id", T.LongType(), False),
            T.StructField("member", T.IntegerType(), False),
            T.StructField("split", T.StringType(), False),
            T.StructField("id", T.LongType(), False),
            T.StructField("probability", T.ArrayType(T.DoubleType(), True), False),
        ]
    ),
    "epoch_scores": T.StructType(
        [
            T.StructField("run_id", T.LongType(), False),
            T.StructField("member", T.IntegerType(), False),
            T.StructField("epoch", T.IntegerType(), False),
            T.StructField("train_loss", T.DoubleType(), False),
            T.StructField("dev_score", T.DoubleType(), True),
            T.StructField("ended_at", T.TimestampType(), False),
            T.StructField("logged_at", T.TimestampType(), False),
        ]
    ),
    "spine_measurements": T.StructType(
        [
            T.StructField("pelvic_incidence", T.DoubleType(), True),
            T.StructField("pelvic_tilt", T.DoubleType(), True),
            T.StructField("lumbar_lordosis_angle", T.DoubleType(), True),
            T.StructField("sacral_slope", T.DoubleType(), True),
            T.StructField("pelvic_radius", T.DoubleType(), True),
            T.StructField("degree_spondylolisthesis", T.DoubleType(), True),
            T.StructField("class", T.StringType(), False),
        ]
    ),
    "feature_ranking": T.StructType(
        [T.StructField("feature", T.IntegerType(), False), T.StructField("value", T.DoubleType(), False)]
    ),
}

SPINE_MEASUREMENTS = [f.name for f in SCHEMAS["spine_measurements"].fields if f.name != "class"]


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one task table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))
