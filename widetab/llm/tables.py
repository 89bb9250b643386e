"""Readers of the corpus tables and the columns they share."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.storage import materialize

#: ASCII white space: the space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    marks = F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x"), SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with a unique number for each row, and that column's name.

    Identifiers can repeat in raw tables; the number tells their rows apart.
    """
    name = "row"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), docs.sparkSession, job), name


#: Long texts make large batches; a task holds several copies of one while arrays are built from it.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the jobs that run inside the block; the earlier ones return after it."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
