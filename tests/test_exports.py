"""CSV exports: exact values, gaps, ids written as floats, and cells that must stop the job."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from widetab.plans.matrices import reg_labelled_matrix
from widetab.sources.exports import import_exports, ingest_exports, read_labels_csv, read_matrix_csv, read_table_csv

TABLES = ("reg_features", "reg_targets", "cls_features", "cls_targets", "ecg_signals", "ecg_targets")


@pytest.fixture
def export(tmp_path):
    def write(*lines):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text("\n".join(lines))
        return str(path)

    return write


def test_cells_become_numbers_or_gaps(spark, export):
    path = export("id,x0,x1", "17.0,1.5e-3,", "1.2345678E7,nan,-0.1", '"9007199254740993.0"," 4",NaN', "17.0,1.5e-3,")
    rows = {r.id: r["values"] for r in read_matrix_csv(spark, path, 2).collect()}
    assert rows == {17: [0.0015, None], 12345678: [None, -0.1], 9007199254740993: [4.0, None]}
    assert sorted(read_matrix_csv(spark, path, None).collect())[0]["values"] == [0.0015]


@pytest.mark.parametrize("line", ["1.0,x,2", "1.0,1.5d,2", "1.0,0x1p3,2", "1.0,Infinity,2", "1.0,2", "1.0,2,3,4", ",1,2", "1.5,1,2", "nan,1,2", "1e30,1,2"])
def test_malformed_lines_stop_the_job(spark, export, line):
    with pytest.raises(Exception, match="CSV export"):
        read_matrix_csv(spark, export("id,x0,x1", "2.0,1,1", line), 2).collect()


def test_labels_keep_their_ids(spark, export):
    path = export("id,y", "1.0,50.0", "1.0,50.0", "2.0,", "3.0,nan", "4.5,60")
    assert {float(r.id): r.label for r in read_labels_csv(spark, path).collect()} == {1: 50, 2: None, 3: None, 4.5: 60}
    with pytest.raises(Exception, match="CSV export"):
        read_labels_csv(spark, export("id,y", "1.0,high")).collect()


def test_named_columns_follow_the_schema(spark, export):
    assert read_table_csv(spark, export("feature,value", "3,0.25", "4,nan"), "feature_ranking").filter("value = 0.25").first().feature == 3
    for lines in (("feature,value", "3,high"), ("value,feature", "3,0.25")):
        with pytest.raises(Exception):
            read_table_csv(spark, export(*lines), "feature_ranking").collect()


def test_exports_of_all_tasks(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        table = pd.read_parquet(f"{folder}/{name}.parquet")
        if name == "ecg_signals":
            table = pd.concat([table.id, pd.DataFrame(table.signal.tolist())], axis=1)
        table.astype({"id": float}).to_csv(tmp_path / f"{name}.csv", index=False)
    samples = ingest_exports(spark, str(tmp_path)).toPandas()
    signals = pd.read_parquet(f"{folder}/ecg_signals.parquet").set_index("id").signal
    found = samples[samples.task == "rhythm"].set_index("id")["values"]
    assert {i: list(v) for i, v in found.items()} == {i: [x for x in s if x is not None and not math.isnan(x)] for i, s in signals.items()}
    import_exports(spark, str(tmp_path), str(tmp_path / "tables"))
    want, got = ({(r.id, r.y, tuple(r.features)) for r in reg_labelled_matrix(spark, d).collect()} for d in (folder, str(tmp_path / "tables")))
    assert got == want and want
