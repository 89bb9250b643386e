"""Pack documents into training sequences of fixed length, as tightly as conflicts allow."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.tables import SPACE, read, word_count
from widetab.storage import materialize

CAPACITY = 2048
PER_SOURCE = 4
SHARD_ROWS = 10_000


def best_fit(sizes, sources, clusters, capacity: int, per_source: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there; pieces come in descending size.

    Bins are kept by the room they have left. A piece goes to the bin with the least sufficient room that has none of
    its cluster and fewer than ``per_source`` of its source; the search moves on to the next roomier bin until one
    fits. Each bin has two bitmaps: one bit per cluster, and ``per_source`` bits per source that fill up in turn.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r left
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    full = (1 << per_source) - 1
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, (size, source, cluster) in enumerate(zip(sizes, sources, clusters, strict=True)):
        shift, bit = source * per_source, 1 << cluster
        found = -1
        left = rooms >> size
        while left and found < 0:
            room = size + (left & -left).bit_length() - 1
            for place, b in enumerate(by_room[room]):
                if not cluster_bits[b] & bit and (source_bits[b] >> shift) & full != full:
                    found = b
                    by_room[room][place] = by_room[room][-1]
                    by_room[room].pop()
                    break
            left &= left - 1
        if found < 0:
            found, room = len(source_bits), capacity
            source_bits.append(0)
            cluster_bits.append(0)
        elif not by_room[room]:
            rooms &= ~(1 << room)
        used = (source_bits[found] >> shift) & full
        source_bits[found] |= (used + 1) << shift
        cluster_bits[found] |= bit
        by_room[room - size].append(found)
        rooms |= 1 << (room - size)
        bins[i], places[i] = found, capacity - room
    return bins, places


def pack(docs: DataFrame, id_col: str = "doc_id", size_col: str = "size", source_col: str = "source", cluster_col: str = "cluster",
         capacity: int = CAPACITY, per_source: int = PER_SOURCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per piece: id, ``piece``, ``start`` and ``size`` in the document, ``bin`` and ``place`` in the bin.

    A document longer than ``capacity`` is cut into full pieces and a rest; nothing is dropped. A bin holds no two
    pieces of one cluster (copies of a text) and at most ``per_source`` of a source. Documents are dealt at random
    into shards of about ``shard_rows`` pieces, each packed by itself, so copies and large sources spread evenly. A
    NULL source is a source of its own. Documents of size 0 or NULL take one empty piece.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)).cast("long"), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("\0")).alias("source"),
                       F.xxhash64(cluster_col).alias("cluster"), size.alias("whole"), F.monotonically_increasing_id().alias("row"))
    last = F.greatest(F.ceil(F.col("whole") / capacity) - 1, F.lit(0))
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    pieces = materialize(pieces.withColumn("start", F.col("piece") * capacity)
                         .withColumn("size", F.least(F.col("whole") - F.col("start"), F.lit(capacity))).drop("whole"), docs.sparkSession, "packing")
    shards = max(1, -(-pieces.count() // shard_rows))

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "row", "piece"], ascending=[False, True, True], kind="stable")
        sources, clusters = pd.factorize(shard["source"])[0], pd.factorize(shard["cluster"])[0]
        bins, places = best_fit(shard["size"].tolist(), sources.tolist(), clusters.tolist(), capacity, per_source)
        return shard[["id", "piece", "start", "size"]].assign(bin=(key[0] << 32) + bins, place=places)

    id_type = docs.schema[id_col].dataType.simpleString()
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
    packed = dealt.groupBy("shard").applyInPandas(pack_shard, f"id {id_type}, piece long, start long, size long, bin long, place long")
    return packed.withColumnRenamed("id", id_col)


def sized(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and ``cluster``: a hash that equal texts share."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    return docs.select("doc_id", "source", word_count(F.col(text_col)).alias("size"), F.xxhash64(text).alias("cluster"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words.

    Only texts that are equal up to white space are kept apart; near copies may share a sequence. To keep those apart
    too, give ``pack`` their group as the cluster.
    """
    return pack(sized(read(spark, folder, "documents")))
