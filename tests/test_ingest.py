"""How labelled matrices are joined."""

from __future__ import annotations

import numpy as np
import pandas as pd

from widetab.sources.ingest import CLASSIFICATION, labelled_matrix


def test_wide_rows_are_not_broadcast(spark, tmp_path):
    rows, width = 6_000, CLASSIFICATION.width
    ids = spark.range(rows)
    ids.selectExpr("id", *(f"CAST(pmod(xxhash64(id, {j}), 97) + {j} AS DOUBLE) AS x{j}" for j in range(width))).coalesce(1).write.parquet(f"{tmp_path}/cls_features.parquet")
    pd.DataFrame({"id": np.arange(rows), "y": np.arange(rows, dtype=np.int32) % 3}).to_parquet(f"{tmp_path}/cls_targets.parquet")
    matrix = labelled_matrix(spark, str(tmp_path), CLASSIFICATION, "label")
    plan = matrix._jdf.queryExecution()
    assert plan.toRdd().count() == rows
    assert "BuildLeft" not in plan.executedPlan().toString().split("Initial Plan")[0]
    found = matrix.filter("id = 7").first()
    assert found.label == 1 and [int(x - j) // 97 for j, x in enumerate(found.features)] == [0] * width
