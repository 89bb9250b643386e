"""Writers for submissions and stage tables.

Submissions are ``id,y`` CSV files with a header, globally ordered by id: a range-partitioned
sort writes ordered part files in parallel. One single file is written only on request,
because it funnels every row through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widetab.storage import run_dir


def write_csv(df: DataFrame, path: str, order: str = "id", single_file: bool = False) -> str:
    out = df.orderBy(order)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_submission(spark: SparkSession, df: DataFrame, job: str, name: str = "submission",
                     single_file: bool = False) -> str:
    """Write ``(id, y)`` under a fresh run folder and return the path."""
    path = f"{run_dir(spark, job)}/{name}.csv"
    return write_csv(df.select("id", "y"), path, single_file=single_file)


def write_table(df: DataFrame, path: str, partition_by: tuple = ()) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
