"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widetab.llm.tables import numbered, read, word_count
from widetab.storage import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 32


def source_targets(sizes: DataFrame, source_col: str, size_col: str, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size`` and ``target``.

    Sources in code-point order (NULL last) take ``weights`` in turn and divide ``share`` of the total size by
    them. No target exceeds ``max_repeats`` times its source's size; what is cut off goes to the others by weight.
    Filling sources in the order of limit per weight settles this in one pass over the source totals: a source is
    cut off if an even level over it and all later ones would pass its limit.
    """
    totals = sizes.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    by_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", by_turn).withColumn("limit", max_repeats * F.col("source_size"))
    everything, in_order = W.partitionBy(), W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(W.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limited.withColumn("level", F.greatest(level, F.lit(0.0)))
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("limit_rank", "level"))).over(everything)["level"]
    return (levels.withColumn("limit_rank", F.row_number().over(in_order))
            .withColumn("final", final)
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")))


def extra_copy(fraction: Column, seed: Column, identity: Column) -> Column:
    """1 with probability ``fraction``, else 0, drawn from a hash of the seed and ``identity``."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, identity), 11) / F.lit(float(1 << 53))
    return (draw < fraction).cast("long")


def source_seeds(sizes: DataFrame, targets: DataFrame, id_col: str, seeds: int) -> DataFrame:
    """``targets`` with the seed, of ``seeds`` tried for each source, whose draws come nearest to the target.

    A few long documents can carry a source far from its target in a single draw. All seeds are tried in one
    aggregation, which sends one row per source and task.
    """
    joined = sizes.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    taken = [F.sum(F.col("size") * (F.col("whole") + extra_copy(F.col("fraction"), F.lit(k), F.col(id_col)))) for k in range(seeds)]
    tried = joined.groupBy("source", "source_size", "target", "whole", "fraction").agg(F.array(*taken).alias("taken"))
    misses = F.transform("taken", lambda t, k: F.struct(F.abs(t - F.col("target")).alias("miss"), k.alias("seed")))
    return tried.withColumn("seed", F.array_min(misses)["seed"]).drop("taken")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS, seeds: int = SEEDS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document with ``size`` (words), ``source_size``, ``target`` of its source, and ``copies`` it gets.

    A document gets ``floor(rate)`` copies, where ``rate`` is its source's target over its size, and one more with
    the remaining probability. The result has the id column and these; the source may be NULL, which is a source
    of its own. NULL and empty texts have size 0. Repeated rows get the same number of copies. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    sizes = materialize(docs.select(F.col(id_col), F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("size")), spark, "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (source_targets(sizes, "_source", "size", weights, share, max_repeats)
               .withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate)))
    chosen = materialize(source_seeds(sizes, targets, id_col, seeds), spark, "mixing")
    return (sizes.join(chosen, F.col("_source").eqNullSafe(F.col("source")))
            .withColumn("copies", F.col("whole") + extra_copy(F.col("fraction"), F.col("seed"), F.col(id_col)))
            .select(id_col, F.col("_source").alias("source"), "size", "source_size", "target", "copies"))


def repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, at times not at all."""
    stored, row = numbered(docs, "mixing")
    taken = mix_sources(stored, id_col=row).filter("copies > 0").select(row, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return stored.join(taken.select(row), row).drop(row)


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its size and its source's size and target."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
