"""Streaming best-epoch tracking and streaming ensemble votes.

``best_epoch_stream``: per (run_id, member) the running best of (dev_score, −epoch) — a max,
so late lines, repeated lines and replays are all absorbed. The result table holds one row
per member ever seen; members whose best score is not above 0 are filtered when read.

``ensemble_vote_stream``: prediction rows are appended to a landing table partitioned by run;
each batch recomputes vote and average for the runs it touched from that run's rows (members
with a NaN anywhere in the run are dropped there), and overwrites those runs' partitions of
the result table. Identical repeated rows are de-duplicated when a run is recomputed, so an
appended replay does not double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widetab.operators import ensembles as ens
from widetab.sources.tables import SCHEMAS


def _overwrite_runs(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as e:  # the table does not exist before the first batch
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


BEST_SCHEMA = "run_id long, member int, dev_score double, neg_epoch int"


def start_best_epoch_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Stream training-log files from ``source_dir`` into the keyed best-epoch ``table``."""
    lines = spark.readStream.schema(SCHEMAS["epoch_scores"]).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.filter(F.col("dev_score").isNotNull() & ~F.isnan("dev_score"))
                 .groupBy("run_id", "member")
                 .agg(F.max(F.struct("dev_score", (-F.col("epoch")).alias("neg_epoch"))).alias("b"))
                 .select("run_id", "member", "b.dev_score", "b.neg_epoch"))
        fresh = fresh.cache()
        runs = [r["run_id"] for r in fresh.select("run_id").distinct().collect()]
        if not runs:
            fresh.unpersist()
            return
        old = _read_or_empty(batch.sparkSession, table, BEST_SCHEMA).filter(F.col("run_id").isin(runs))
        merged = (old.select("run_id", "member", "dev_score", "neg_epoch").unionByName(fresh)
                  .groupBy("run_id", "member")
                  .agg(F.max(F.struct("dev_score", "neg_epoch")).alias("b"))
                  .select("run_id", "member", "b.dev_score", "b.neg_epoch"))
        # the merge reads the table it replaces, so it is staged first (per batch, replay-safe)
        staged = f"{table}_staging/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staged)
        _overwrite_runs(batch.sparkSession.read.parquet(staged), table)
        fresh.unpersist()

    w = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def best_epochs(spark: SparkSession, table: str) -> DataFrame:
    """The current result: ``(run_id, member, epoch, dev_score)`` for best scores above 0."""
    t = spark.read.parquet(table)
    return t.filter(F.col("dev_score") > 0).select(
        "run_id", "member", (-F.col("neg_epoch")).cast("int").alias("epoch"), "dev_score")


def start_vote_stream(spark: SparkSession, source_dir: str, landing: str, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Stream member prediction files into per-run vote and average results."""
    rows = spark.readStream.schema(SCHEMAS["member_predictions"]).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
        if not runs:
            return
        batch.write.mode("append").partitionBy("run_id").parquet(landing)
        touched = s.read.schema(SCHEMAS["member_predictions"]).parquet(landing).filter(F.col("run_id").isin(runs))
        v = ens.vote_and_average(touched).select(
            "run_id", "id", "vote_y", "avg_y", F.col("voters").cast("long").alias("voters"))
        v = v.cache()
        v.count()
        _overwrite_runs(v, table)
        v.unpersist()

    w = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def votes(spark: SparkSession, table: str) -> DataFrame:
    """The current result: ``(run_id, id, vote_y, avg_y, voters)``."""
    return spark.read.parquet(table).select("run_id", "id", "vote_y", "avg_y", "voters")
