"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb


def normalise(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # sums of doubles depend on their order; beyond a million that shows before the last place asked for
        return round(v, places) + 0.0 if abs(v) < 1e6 else float(f"{v:.{places + 7}g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, places) for x in v)
    if hasattr(v, "tolist"):
        return normalise(v.tolist(), places)
    return v


def rows_of(records, columns) -> list:
    out = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in t))


def duckdb_rows(table_dir: str, tables: list[str], sql: str, columns: list[str]) -> list:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    df = con.execute(sql).fetchdf()
    return rows_of(df.to_dict("records"), columns)


def spark_rows(df, columns) -> list:
    return rows_of([r.asDict() for r in df.collect()], columns)
