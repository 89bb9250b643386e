"""Exact deduplication with keyed state that a stream keeps on disk.

The stream aggregates by digest without a watermark, so no key ever expires: for each digest the state store
holds how many rows had it and the smallest (identifier, locator) pair. The same checkpoint takes later files,
and a restarted run continues where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.tables import SPACE, numbered, read, settings
from widetab.storage import materialize, run_dir

STATE_SETTINGS = {
    # a store is closed once its changes are in the shared folder, so open files do not add up over partitions
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def filter_settings(repeated: int) -> dict[str, str]:
    """Settings that let Spark put a Bloom filter of ``repeated`` joined digests ahead of the shuffle of texts.

    It has 16 bits for each of them, up to Spark's limit of 8 MB. Beyond four million it lets more texts pass, and the
    join decides.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    return {
        f"{bloom}.enabled": "true", f"{bloom}.applicationSideScanSizeThreshold": "0", f"{bloom}.creationSideThreshold": str(2**62),
        f"{bloom}.expectedNumItems": str(repeated), f"{bloom}.numBits": str(16 * repeated),
        # a check for NULL, which the join implies, would work out each digest once more
        "spark.sql.constraintPropagation.enabled": "false",
    }


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def update_state(spark: SparkSession, arrivals: DataFrame, checkpoint: str) -> None:
    """Take the new rows of the stream ``arrivals`` (digest, id, locator) into the state, then stop."""
    groups = arrivals.groupBy("digest").agg(F.min(F.struct("id", "locator")).alias("first"), F.count(F.lit(1)).alias("rows"))
    with settings(spark, STATE_SETTINGS):
        query = (groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state as a table: digest, keep_id, locator of the kept row, and group_size."""
    state = spark.read.format("statestore").load(checkpoint)
    first, rows = (F.col("value")[f.name] for f in state.schema["value"].dataType.fields)
    return state.select(F.col("key")["digest"].alias("digest"), first["id"].alias("keep_id"), first["locator"].alias("locator"),
                        rows.alias("group_size"))


def collided(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests that stand for different texts, found by comparing whole texts within each ``repeated`` digest.

    All texts of a digest are equal if the smallest and the largest are; tasks send one row per digest, so
    a text with very many copies costs no more than another.
    """
    ends = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return ends.filter(F.col("low") != F.col("high")).join(repeated, "digest", "left_semi").select("digest")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                 digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per document: ``id``, ``row``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its text.

    Texts are equal when they are so after each run of ASCII white space has become one space; NULL is empty.
    Of equal texts the row with the smallest id stays (NULL ids come first), one row only even where whole rows
    repeat. ``row_col`` names a unique number of each row, if the table has one. The digests go through the
    stream's state in the shared folder; texts whose digest repeats are then compared in full, and those that
    share it without being equal are told apart. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "exact-dedup")
    text = normalised(F.col(text_col))
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    landing = docs.select(digest(text).alias("digest"), F.col(id_col).alias("id"),
                          F.struct(F.input_file_name().alias("file"), row.alias("row")).alias("locator"))
    landing.write.parquet(f"{base}/arrivals")
    arrivals = spark.read.parquet(f"{base}/arrivals")
    update_state(spark, spark.readStream.schema(arrivals.schema).parquet(f"{base}/arrivals"), f"{base}/state")
    groups = materialize(read_state(spark, f"{base}/state"), spark, "exact-dedup")
    columns = ["id", F.col("locator.row").alias("row"), "keep_id", "group_size", (F.col("locator.row") == F.col("keep.row")).alias("kept"), "digest"]
    found = arrivals.join(groups.withColumnRenamed("locator", "keep"), "digest").select(*columns)

    repeated = groups.filter("group_size > 1")
    count = repeated.count()
    if not count:
        return found
    texts = docs.select(digest(text).alias("digest"), text.alias("text"), F.col(id_col).alias("id"), row.alias("row"))
    with settings(spark, filter_settings(count)):
        mixed = materialize(collided(texts, repeated), spark, "exact-dedup")
    if mixed.isEmpty():
        return found
    apart = materialize(texts.join(mixed, "digest", "left_semi"), spark, "exact-dedup")
    groups = apart.groupBy("text").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    told = apart.join(groups, "text").select("id", "row", F.col("first.id").alias("keep_id"), "group_size",
                                             (F.col("row") == F.col("first.row")).alias("kept"), "digest")
    return found.join(mixed, "digest", "left_anti").select(told.columns).unionByName(told)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest id."""
    stored, row = numbered(docs, "exact-dedup")
    kept = group_copies(stored, id_col, text_col, row).filter("kept").select(F.col("row").alias(row))
    return stored.join(kept, row, "left_semi").drop(row)


def copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    found = group_copies(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
