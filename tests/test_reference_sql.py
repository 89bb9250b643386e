"""Each job with reference SQL returns exactly what the SQL computes in DuckDB."""

from __future__ import annotations

import os

import pytest

from helpers import duckdb_rows, spark_rows
from widetab.plans import matrices, rhythm
from widetab.plans.sql import reference_sql

TABLES = ["reg_features", "reg_targets", "cls_features", "cls_targets", "ensemble_runs", "member_predictions",
          "epoch_scores", "ecg_signals", "ecg_targets", "spine_measurements", "feature_ranking"]

SQL = reference_sql()


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_compact_signals(spark, data_dir):
    for folder in folders(data_dir):
        df = matrices.compact_signals(spark, folder)
        got = spark_rows(df, df.columns)
        want = duckdb_rows(folder, TABLES, SQL["compact_signals"], df.columns)
        assert got == want
        assert rhythm.CLASSES == 4
