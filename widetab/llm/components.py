"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetab.storage import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge in ``edges`` (a, b).

    Two steps alternate until the edges stay the same: each node ties its larger neighbours to its smallest one,
    then its smaller neighbours and itself. Every component ends as a star around its smallest node, after a number
    of rounds that grows with the logarithm of its size. Smallest neighbours are found by aggregation, so a node
    with very many neighbours is no burden.
    """
    spark = edges.sparkSession
    current = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "components")
    mark = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = materialize(small.select("e.*").filter("a <> b").distinct(), spark, "components")
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
