"""Read the tasks' CSV exports: samples with one column per feature or signal position, and label files.

Lines are read as text and cut into cells on the executors, so a recording with 18,000 positions costs no more planning
than a row of ten columns. Cells are converted by the declared type, never by inference: an empty or ``nan`` cell is a gap,
and anything else that is not a number stops the job with the file's content in the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.sources.ingest import TASKS, Task
from widetab.sources.tables import SCHEMAS, table_path

NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
#: Exact for every long, also when it is written as a float (17.0 or 1.7E1).
ID_TYPE = "decimal(38,9)"


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.csv"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a CSV file or folder below their headers, as an array ``cells``; quotes around cells are dropped."""
    lines = spark.read.schema("line string").csv(path, header=True, sep="\u0001", quote="", enforceSchema=True)
    return lines.select(F.transform(F.split(F.translate("line", '"', ""), ","), lambda c: F.trim(c)).alias("cells"))


def number(cell: Column) -> Column:
    """A cell as a double; NULL if it is empty or nan. Any other text ends the job."""
    gap = (cell == "") | (F.lower(cell) == "nan")
    wrong = F.raise_error(F.concat(F.lit("not a number in a CSV export: '"), cell, F.lit("'")))
    return F.when(~gap, F.when(cell.rlike(NUMBER), cell.try_cast("double")).otherwise(wrong.cast("double")))


def whole_id(cell: Column) -> Column:
    """The id cell of a sample as a long. A missing, fractional or too large one ends the job."""
    exact = F.when(cell.rlike(NUMBER), cell.try_cast(ID_TYPE))
    wrong = F.raise_error(F.concat(F.lit("not a sample id in a CSV export: '"), cell, F.lit("'")))
    return F.when(exact == F.floor(exact), exact.try_cast("long")).otherwise(wrong.cast("long"))


def read_matrix_csv(spark: SparkSession, path: str, width: int | None) -> DataFrame:
    """``(id, values)`` of a sample export, once per id.

    With a ``width``, every line must have so many cells after the id, and gaps stay as NULL. Without one, the cells are a
    signal: gaps, also those that pad it to the longest, are left out and the order is kept.
    """
    cells = read_lines(spark, path)
    if width is not None:
        size = F.size("cells")
        wrong = F.raise_error(F.concat(F.lit(f"a line of a CSV export has not {width + 1} cells but "), size.cast("string")))
        cells = cells.select(F.when(size == width + 1, F.col("cells")).otherwise(wrong.cast("array<string>")).alias("cells"))
    once = cells.withColumn("id", whole_id(F.col("cells")[0])).dropDuplicates(["id"])
    values = F.transform(F.slice("cells", F.lit(2), F.greatest(F.size("cells") - 1, F.lit(0))), number)
    return once.select("id", (values if width is not None else F.array_compact(values)).alias("values"))


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(id, label)`` of a label export, once per id. Ids stay as written, so 17.5 labels no sample."""
    cells = read_lines(spark, path).select(F.col("cells")[0].alias("id"), F.get("cells", F.lit(1)).alias("y"))
    wrong = F.raise_error(F.concat(F.lit("not a label id in a CSV export: '"), F.col("id"), F.lit("'")))
    ids = F.when(F.col("id").rlike(NUMBER), F.col("id").try_cast(ID_TYPE)).otherwise(wrong.cast(ID_TYPE))
    return cells.select(ids.alias("id"), number(F.coalesce("y", F.lit(""))).alias("y")).groupBy("id").agg(F.max("y").alias("label"))


def read_table_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An export with named columns, such as the spine measurements, by the declared schema of table ``name``.

    A cell of another type and a header with other names end the job.
    """
    return spark.read.schema(SCHEMAS[name]).csv(path, header=True, enforceSchema=False, mode="FAILFAST", nanValue="nan")


def task_samples(spark: SparkSession, export_dir: str, task: Task) -> DataFrame:
    """``(task, id, label, values)`` for every sample of one task; samples without a label have NULL."""
    samples = read_matrix_csv(spark, export_path(export_dir, task.samples), task.width)
    labels = read_labels_csv(spark, export_path(export_dir, task.labels)).filter(F.col("id") == F.floor("id")).withColumn("id", F.col("id").try_cast("long"))
    return samples.join(labels, "id", "left").select(F.lit(task.name).alias("task"), "id", "label", "values")


def ingest_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """The samples of all tasks, from ``<table>.csv`` for each of their tables in ``export_dir``."""
    first, *others = (task_samples(spark, export_dir, task) for task in TASKS)
    for samples in others:
        first = first.unionByName(samples)
    return first


def import_exports(spark: SparkSession, export_dir: str, table_dir: str) -> None:
    """Write the exports as the Parquet tables that the jobs read. Existing tables are not replaced."""
    for task in TASKS:
        samples = read_matrix_csv(spark, export_path(export_dir, task.samples), task.width)
        columns = [F.col("values").alias("signal")] if task.width is None else [F.col("values")[j].alias(f"x{j}") for j in range(task.width)]
        samples.select("id", *columns).write.parquet(table_path(table_dir, task.samples))
        types = {f.name: f.dataType for f in SCHEMAS[task.labels]}
        labels = read_labels_csv(spark, export_path(export_dir, task.labels))
        labels.select(F.col("id").cast(types["id"]).alias("id"), F.col("label").cast(types["y"]).alias("y")).write.parquet(table_path(table_dir, task.labels))
