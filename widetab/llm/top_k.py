"""Exact search for the largest inner products, on vectors sorted by length and rotated to their main axes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widetab.llm.tables import read
from widetab.storage import materialize

#: The longest vectors, this many, give every query its first threshold and the axes of the rotation.
HEAD = 4096
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 65_536
CHUNK = 4096
#: If more of the pairs than this are within their bound, one matrix product costs less than multiplying them one by one.
DENSE = 0.01


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id``, ``v`` (``floor(scale * x)`` of each component) and ``length``; incomplete vectors are left out.

    A vector takes part if it and all its components are there and finite. Rows that repeat count once.
    """
    v = F.col(vector_col)
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    finite = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), whole.alias("v")).distinct()
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return rows.withColumn("length", length)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with 0."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best(queries, query_ids, least, candidates, candidate_ids, lengths, axes, k):
    """The ``k`` largest inner products of each query with some candidates, as (query, candidate, score) rows.

    Candidates come by descending length. For each chunk, the leading rotated components give part of the product and
    the lengths of what remains bound the rest (Cauchy-Schwarz); only pairs that can still reach the query's ``k``-th
    score so far are multiplied in full, in integers. If the bound leaves many pairs, the other components are added for
    the whole chunk first, which leaves little more than the pairs that do reach it.
    """
    lead = max(1, axes.shape[1] // 4)
    rotated = queries @ axes
    rest = np.sqrt((rotated[:, lead:] ** 2).sum(1))
    size = np.sqrt((rotated ** 2).sum(1))
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    least = least.astype(np.float64)
    for at in range(0, len(candidates), CHUNK):
        part, ids = candidates[at : at + CHUNK], candidate_ids[at : at + CHUNK]
        live = np.flatnonzero(size * lengths[at] * (1 + 1e-9) + 1e-3 >= least)
        if not len(live):
            break
        turned = part @ axes
        slack = 1e-9 * size[live, None] * lengths[at] + 1e-3
        product = rotated[live, :lead] @ turned[:, :lead].T
        bound = np.outer(rest[live], np.sqrt((turned[:, lead:] ** 2).sum(1)))
        bound += product
        near = (bound + slack >= least[live, None]) & (ids != query_ids[live, None])
        if np.count_nonzero(near) > DENSE * near.size:
            product += np.matmul(rotated[live, lead:], turned[:, lead:].T, out=bound)
            product[~near] = -np.inf
            reached = least[live]
            if len(ids) > k:  # the chunk's own k-th product is a threshold too
                reached = np.maximum(reached, np.partition(product, -k, axis=1)[:, -k] - slack[:, 0])
            reached[size[live] * lengths[at] >= 2.0**63] = -np.inf  # such scores wrap around, and say nothing about the product
            near &= product + slack >= reached[:, None]
        q, c = np.divmod(np.flatnonzero(near), len(ids))
        if not len(q):
            continue
        scores = np.concatenate([np.einsum("ij,ij->i", queries[live[q[i : i + 65_536]]], part[c[i : i + 65_536]]) for i in range(0, len(q), 65_536)])
        rows = np.concatenate([np.repeat(live, k), live[q]])
        scores, ids = np.concatenate([best[live].ravel(), scores]), np.concatenate([best_ids[live].ravel(), ids[c]])
        order = np.lexsort((ids, ~scores, rows))  # ~ reverses the order of integers
        rows, scores, ids = rows[order], scores[order], ids[order]
        begin = np.searchsorted(rows, live)
        take = begin[:, None] + np.arange(k)
        best[live], best_ids[live] = scores[take], ids[take]
        full = best[live, -1] > np.iinfo(np.int64).min
        least[live[full]] = np.maximum(least[live[full]], best[live[full], -1])
    found = best_ids != np.iinfo(np.int64).max
    return np.nonzero(found)[0], best_ids[found], best[found]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Both tables are those of ``whole_vectors``. Queries meet all vectors but those with their own id; ties go to the
    smaller id. Queries and vectors are dealt into blocks of bounded size, and each pair of blocks is one group.
    """
    spark = vectors.sparkSession
    stats = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    asked = queries.count()
    width = max(1, stats[1] or 1)
    head = vectors.orderBy(F.desc("length"), "id").limit(HEAD).toArrow()
    top, top_ids, top_lengths = _matrix(head["v"], width), head["id"].to_numpy(), head["length"].to_numpy()
    axes = np.linalg.svd(top.astype(float), full_matrices=True)[2].T if len(top) < width else np.linalg.eigh(top.T.astype(float) @ top)[1][:, ::-1]
    query_blocks, blocks = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-stats[0] // CANDIDATE_BLOCK))

    def search(key: tuple, own: pa.Table, others: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not own.num_rows or not others.num_rows:
            return schema.empty_table()
        others = others.sort_by([("length", "descending"), ("id", "ascending")])
        asked, ids = _matrix(own["v"], width), own["id"].to_numpy()
        least = np.full(len(ids), -np.inf)
        q, _, score = _best(asked, ids, least, top, top_ids, top_lengths, axes, k)
        counts = np.bincount(q, minlength=len(ids))
        lowest = np.full(len(ids), np.inf)
        np.minimum.at(lowest, q, score)
        least = np.where(counts == k, lowest, least)
        q, found, score = _best(asked, ids, least, _matrix(others["v"], width), others["id"].to_numpy(), others["length"].to_numpy(), axes, k)
        return pa.Table.from_arrays([pa.array(ids[q]), pa.array(found), pa.array(score)], schema=schema)

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("q", "c"))

    pairs = (dealt(queries, "q", query_blocks, "c", blocks).cogroup(dealt(vectors, "c", blocks, "q", query_blocks))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_in_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = materialize(whole_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding"), spark, "top-k")
    return largest_products(vectors, vectors.filter("id % 50 = 0"))
