"""Neighbour searches over labelled rows: exact k-nearest and kernel-weighted class votes.

Exact search compares every query with every labelled row, so its cost is queries × labelled
rows; it is done as a blocked join. Query rows and labelled rows are cut into blocks of a
bounded size by hashed id; each (query block, labelled block) pair meets in one grouped-map
task, which computes the distance block by one matrix product and emits only its local top k
per query (or, for kernel votes, one partial sum per query and class). The global top k is a
window per query over (labelled blocks × k) candidates. No task ever holds more than two
blocks, and no pair rows are emitted.

Approximate search puts the labelled rows into cells around k-means centres and compares a query
only with the cells in which its neighbours are to be expected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widetab.models.trees import to_matrix
from widetab.storage import materialize

BLOCK_ROWS = 2048
#: An index has one cell for so many rows, up to a number of cells whose centres are broadcast. Larger cells are searched in blocks.
CELL_ROWS, MOST_CELLS = 2048, 1024
#: A query reads the cells that should hold this many times k rows, by estimate.
READ_AHEAD = 10.0
SPREAD = tuple(i / 16 for i in range(17))


def _blocks(n: int, block_rows: int) -> int:
    return max(1, -(-n // block_rows))


def _paired(queries: DataFrame, train: DataFrame, block_rows: int, train_cols: list) -> tuple:
    nq = _blocks(queries.count(), block_rows)
    nt = _blocks(train.count(), block_rows)
    q = queries.select(
        F.col("id").alias("qid"), F.col("features").alias("qf"),
        F.pmod(F.xxhash64("id"), F.lit(nq)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(nt - 1))).alias("tb"),
    )
    t = train.select(
        *train_cols, F.col("features").alias("tf"),
        F.pmod(F.xxhash64("id"), F.lit(nt)).alias("tb"),
        F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("qb"),
    )
    return q, t


def _sq_dist(Q: np.ndarray, Tm: np.ndarray) -> np.ndarray:
    d = (Q * Q).sum(axis=1)[:, None] + (Tm * Tm).sum(axis=1)[None, :] - 2.0 * (Q @ Tm.T)
    return np.maximum(d, 0.0)


def _nearest(q: DataFrame, t: DataFrame, keys: tuple, k: int, width: int) -> DataFrame:
    """The k nearest labelled rows of every query among those that share its ``keys``."""

    def local(qdf: pd.DataFrame, tdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(tdf) == 0:
            return pd.DataFrame({"qid": [], "tid": [], "dist": [], "y": []})
        Q = np.nan_to_num(to_matrix(qdf["qf"], width))
        Tm = np.nan_to_num(to_matrix(tdf["tf"], width))
        D = _sq_dist(Q, Tm)
        tids = tdf["tid"].to_numpy()
        ys = tdf["y"].to_numpy(dtype=np.float64)
        kk = min(k, D.shape[1])
        out_q, out_t, out_d, out_y = [], [], [], []
        for i in range(D.shape[0]):
            order = np.lexsort((tids, D[i]))[:kk]
            out_q.append(np.full(kk, qdf["qid"].iat[i]))
            out_t.append(tids[order])
            out_d.append(D[i, order])
            out_y.append(ys[order])
        return pd.DataFrame({"qid": np.concatenate(out_q), "tid": np.concatenate(out_t),
                             "dist": np.concatenate(out_d), "y": np.concatenate(out_y)})

    cand = q.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(
        local, "qid long, tid long, dist double, y double"
    )
    w = Window.partitionBy("qid").orderBy("dist", "tid")
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def exact_knn(queries: DataFrame, train: DataFrame, k: int, width: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(qid, tid, dist, y, rank)`` for the k nearest labelled rows of every query.

    Ties in distance go to the smaller labelled id.
    """
    q, t = _paired(queries, train, block_rows, [F.col("id").alias("tid"), F.col("y")])
    return _nearest(q, t, ("qb", "tb"), k, width)


@dataclass(frozen=True)
class CellIndex:
    """Labelled rows by the nearest of some centres: ``rows`` has (tid, y, tf, cell). ``spread`` has, for each cell, quantiles
    of the squared distance of its rows to the centre, and ``sizes`` their number."""

    rows: DataFrame
    centres: np.ndarray
    spread: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, train: DataFrame, width: int, cell_rows: int = CELL_ROWS, most_cells: int = MOST_CELLS, seed: int = 0) -> CellIndex:
        """Centres come from k-means on about 50 rows for each; every row is then indexed."""
        spark, n = train.sparkSession, train.count()
        cells = min(most_cells, n // cell_rows + 1)
        centres = np.zeros((1, width))
        if cells > 1:
            share = min(1.0, 50 * cells / n)
            drawn = train.filter(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 20)) < share * (1 << 20))
            points = drawn.select(array_to_vector(F.transform("features", lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)))).alias("features"))
            centres = np.array(KMeans(k=cells, maxIter=10, seed=seed).fit(points).clusterCenters())
        shared = spark.sparkContext.broadcast(centres)

        def assign(batches):
            for rows in batches:
                d = _sq_dist(np.nan_to_num(to_matrix(rows["tf"], width)), shared.value)
                yield rows.assign(cell=d.argmin(1).astype(np.int32), away=d.min(1))

        placed = train.select(F.col("id").alias("tid"), "y", F.col("features").alias("tf"))
        rows = materialize(placed.mapInPandas(assign, "tid long, y double, tf array<double>, cell int, away double"), spark, "cell-index")
        found = rows.groupBy("cell").agg(F.count("*").alias("n"), F.percentile_approx("away", list(SPREAD), 1000).alias("away")).toPandas()
        spread, sizes = np.full((len(centres), len(SPREAD)), np.inf), np.zeros(len(centres))
        if len(found):
            spread[found.cell], sizes[found.cell] = np.vstack(found.away), found.n
        return cls(rows, centres, spread, sizes)

    def cells_to_read(self, Q: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the cells that should hold its k nearest rows.

        In many dimensions, a row's offset from its centre is nearly at right angles to the query's, so its squared distance is
        about the sum of both. Cells are read out to the distance within which ``READ_AHEAD * k`` rows are expected.
        """
        expected = _sq_dist(Q, self.centres)[:, :, None] + self.spread
        weight = np.broadcast_to((self.sizes / len(SPREAD))[:, None], self.spread.shape).ravel()
        order = np.argsort(expected.reshape(len(Q), -1), axis=1, kind="stable")
        reached = np.cumsum(weight[order], axis=1) < min(READ_AHEAD * k, self.sizes.sum() * (1 - 1e-9))
        last = np.take_along_axis(expected.reshape(len(Q), -1), np.take_along_axis(order, reached.sum(1, keepdims=True).clip(max=order.shape[1] - 1), 1), 1)
        return [np.flatnonzero((e.min(1) <= limit) & (self.sizes > 0)) for e, limit in zip(expected, last[:, 0], strict=True)]


def indexed_knn(queries: DataFrame, index: CellIndex, k: int, width: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """As ``exact_knn``, but each query meets only the cells that should hold its neighbours, so a few may be missed.

    Every query gets k rows, or all if there are fewer. A cell is compared in blocks of bounded size on both sides.
    """
    spark = queries.sparkSession
    shared = spark.sparkContext.broadcast((index.centres, index.spread, index.sizes))

    def choose(batches):
        cells = CellIndex(None, *shared.value)
        for rows in batches:
            yield rows.assign(cells=cells.cells_to_read(np.nan_to_num(to_matrix(rows["qf"], width)), k))

    q = queries.select(F.col("id").alias("qid"), F.col("features").alias("qf"))
    q = materialize(q.mapInPandas(choose, "qid long, qf array<double>, cells array<int>"), spark, "cell-queries").withColumn("cell", F.explode("cells")).drop("cells")
    asked = q.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("qn"))
    blocks = F.broadcast(asked.join(index.rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("tn")), "cell"))

    def dealt(rows: DataFrame, row_id: str, own: str, own_n: str, other: str, other_n: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        rows = rows.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64(row_id), F.col(own_n)))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_n) - 1))).drop("qn", "tn")

    return _nearest(dealt(q, "qid", "qb", "qn", "tb", "tn"), dealt(index.rows.drop("away"), "tid", "tb", "tn", "qb", "qn"), ("cell", "qb", "tb"), k, width)


def knn_mean(neighbours: DataFrame) -> DataFrame:
    """``(id, y)``: the plain mean target of each query's neighbours."""
    return neighbours.groupBy(F.col("qid").alias("id")).agg(F.avg("y").alias("y"))


def kernel_vote(queries: DataFrame, train: DataFrame, gamma: float, classes: int, width: int,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, y, share)``: RBF-weighted class vote over all labelled rows.

    Each block pair emits, per query, its smallest squared distance m_b and the class sums
    Σ exp(−γ(d² − m_b)); the global shift m = min m_b rescales them exactly, so no weight
    underflows however far the nearest row is.
    """
    q, t = _paired(queries, train, block_rows, [F.col("y")])
    sums = [f"s{c}" for c in range(classes)]

    def local(qdf: pd.DataFrame, tdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(tdf) == 0:
            return pd.DataFrame({"qid": [], "m": [], **{s: [] for s in sums}})
        Q = np.nan_to_num(to_matrix(qdf["qf"], width))
        Tm = np.nan_to_num(to_matrix(tdf["tf"], width))
        D = _sq_dist(Q, Tm)
        m = D.min(axis=1)
        W = np.exp(-gamma * (D - m[:, None]))
        ys = tdf["y"].to_numpy().astype(int)
        out = {"qid": qdf["qid"].to_numpy(), "m": m}
        for c in range(classes):
            out[f"s{c}"] = W[:, ys == c].sum(axis=1)
        return pd.DataFrame(out)

    schema = "qid long, m double, " + ", ".join(f"{s} double" for s in sums)
    part = q.groupBy("qb", "tb").cogroup(t.groupBy("qb", "tb")).applyInPandas(local, schema)
    w = Window.partitionBy("qid")
    scaled = part.withColumn("mm", F.min("m").over(w))
    agg = scaled.groupBy(F.col("qid").alias("id")).agg(
        *[F.sum(F.col(s) * F.exp(-F.lit(gamma) * (F.col("m") - F.col("mm")))).alias(s) for s in sums]
    )
    arr = F.array(*[F.col(s) for s in sums])
    best = (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
    total = sum((F.col(s) for s in sums[1:]), F.col(sums[0]))
    return agg.select("id", best.alias("y"), (F.array_max(arr) / total).alias("share"))


def listed_neighbours(neighbours: DataFrame) -> DataFrame:
    """``(id, y, neighbours)``: each query's neighbours, nearest first, and their plain mean target."""
    return neighbours.groupBy(F.col("qid").alias("id")).agg(
        F.avg("y").alias("y"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "tid"))), lambda s: s["tid"]).alias("neighbours"),
    )
