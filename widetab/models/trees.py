"""Histogram trees grown level by level on Spark: forests, boosting, AdaBoost.

Design (one Spark job per tree level, however many trees grow together):

1. Features are cut into at most ``n_bins`` quantile bins once (``percentile_approx`` per
   feature, a model-sized table of edges). Rows are binned on the executors and the binned
   table is written to the shared store, which also cuts lineage. A missing value gets its own
   bin, so splits can learn a default direction for it. Scans read the table as cached blocks of
   rows with a NumPy matrix of bins: a fit has hundreds of short scans, and planning a query and
   converting the rows for each would take longer than the scan itself.
2. For a level, each partition routes its rows through the partial trees (broadcast, model-
   sized), computes per-row statistics for the objective (gradient sums, Hessians, class
   counts) in NumPy, and emits its partial histograms, one array for each (tree, node, feature
   block), combined within the partition. One shuffle by these keys brings a block's partial
   histograms together; they are added up one by one, and every threshold is scored in NumPy
   from cumulative sums over bins. The blocks of one node are searched in parallel.
3. Only the best split per (node, block) reaches the driver, which keeps the best per node
   and extends the trees.

Boosting stores the running margin of every row (AdaBoost: its weight) with the binned table, every
``STORE_EVERY`` rounds. Scans start from the stored values and evaluate only the trees since then, so
every round costs the same, and a lost executor reads its partition again from the store.

Split score for statistic channels (G_k, H): Σ_k T(G_k)² / (H + λ), T soft-thresholding by α
(Chen and Guestrin 2016). With G = Σ y and H = n this is the variance reduction; with
G_k = class counts it is the Gini decrease; with Newton statistics it is the boosting gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.rdd import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from widetab.storage import discard, run_dir

# --------------------------------------------------------------------------- hashing

def _splitmix(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFFFFFFFFFF)
    z = x
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def uniform01(*keys) -> np.ndarray:
    """Deterministic uniforms in [0, 1) from integer keys (arrays broadcast together)."""
    with np.errstate(over="ignore"):
        h = np.uint64(0x12345678)
        for k in keys:
            h = _splitmix(np.asarray(k).astype(np.uint64) ^ (h * np.uint64(31)))
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


_POISSON_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(20)])


def poisson1(u: np.ndarray) -> np.ndarray:
    """Poisson(1) counts from uniforms: a bootstrap draw's multiplicity of a row."""
    return np.searchsorted(_POISSON_CDF, u, side="right").astype(np.float64)


# --------------------------------------------------------------------------- binning

def bin_edges(df: DataFrame, features: str, n_bins: int) -> list[np.ndarray]:
    """Quantile cut points per feature (at most n_bins - 1 distinct values each)."""
    probs = [i / n_bins for i in range(1, n_bins)]
    rows = (
        df.select(F.posexplode(features).alias("pos", "x"))
        .filter(F.col("x").isNotNull() & ~F.isnan("x"))
        .groupBy("pos")
        .agg(F.percentile_approx("x", probs, 10000).alias("q"), F.min("x").alias("lo"))
        .collect()
    )
    width = max((r["pos"] for r in rows), default=-1) + 1
    edges = [np.array([], dtype=np.float64) for _ in range(width)]
    for r in rows:
        q = np.unique(np.asarray(r["q"], dtype=np.float64))
        edges[r["pos"]] = q[q > r["lo"]]
    return edges


def to_matrix(col: pd.Series, width: int) -> np.ndarray:
    """A pandas column of arrays (NULL elements arrive as NaN) as a (rows, width) float matrix."""
    vals = col.values
    if len(vals) == 0:
        return np.zeros((0, width))
    lengths = {len(v) if v is not None else -1 for v in vals}
    if lengths == {width}:
        return np.stack(vals).astype(np.float64)
    out = np.full((len(vals), width), np.nan)
    for i, v in enumerate(vals):
        if v is not None and len(v):
            a = np.asarray(v, dtype=np.float64)
            if len(a) > width:
                raise ValueError(f"a row has {len(a)} features, the model {width}")
            out[i, : len(a)] = a
    return out


def apply_bins(X: np.ndarray, edges: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Bin index per cell; missing cells get index ``n_bins``."""
    B = np.empty(X.shape, dtype=np.int16)
    for j, e in enumerate(edges):
        col = X[:, j]
        b = np.searchsorted(e, col, side="right")
        b[np.isnan(col)] = n_bins
        B[:, j] = b
    return B


# --------------------------------------------------------------------------- tree storage

@dataclass
class Tree:
    """Arrays indexed by node id; feature −1 marks a leaf."""
    feature: list = field(default_factory=lambda: [-1])
    threshold: list = field(default_factory=lambda: [0])  # go left when bin <= threshold
    missing_left: list = field(default_factory=lambda: [True])
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [None])

    def arrays(self):
        return (
            np.asarray(self.feature, dtype=np.int64),
            np.asarray(self.threshold, dtype=np.int64),
            np.asarray(self.missing_left, dtype=bool),
            np.asarray(self.left, dtype=np.int64),
            np.asarray(self.right, dtype=np.int64),
        )

    def values(self, k: int) -> np.ndarray:
        return np.asarray([v if v is not None else np.zeros(k) for v in self.value], dtype=np.float64).reshape(-1, k)

    def add_children(self, node: int, feature: int, threshold: int, missing_left: bool, lv, rv) -> tuple[int, int]:
        lid = len(self.feature)
        for v in (lv, rv):
            self.feature.append(-1)
            self.threshold.append(0)
            self.missing_left.append(True)
            self.left.append(-1)
            self.right.append(-1)
            self.value.append(v)
        self.feature[node] = feature
        self.threshold[node] = threshold
        self.missing_left[node] = missing_left
        self.left[node] = lid
        self.right[node] = lid + 1
        return lid, lid + 1


def route(tree_arrays, B: np.ndarray, n_bins: int) -> np.ndarray:
    """Node reached by each binned row (a leaf, or a node not split yet)."""
    feat, thr, mleft, left, right = tree_arrays
    n = B.shape[0]
    node = np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    for _ in range(len(feat)):
        f = feat[node]
        internal = f >= 0
        if not internal.any():
            break
        b = B[rows, np.maximum(f, 0)]
        go_left = np.where(b == n_bins, mleft[node], b <= thr[node])
        node = np.where(internal, np.where(go_left, left[node], right[node]), node)
    return node


def tree_outputs(trees: list[Tree], B: np.ndarray, n_bins: int, k: int) -> np.ndarray:
    """Leaf values of every tree for every row: (rows, trees, k)."""
    out = np.zeros((B.shape[0], len(trees), k))
    for t, tr in enumerate(trees):
        out[:, t, :] = tr.values(k)[route(tr.arrays(), B, n_bins)]
    return out


# --------------------------------------------------------------------------- objectives

@dataclass
class Objective:
    """How rows turn into split statistics for the trees of one round.

    ``kind``: 'gini' (class counts), 'variance' (target sums), 'squared' (Newton, squared
    loss), 'softmax' (Newton, one tree per class), 'softmax_gb' (first-order splits, Newton
    leaves scaled by (K−1)/K), 'huber' (clipped residuals).
    """
    kind: str
    k: int = 1                 # outputs per tree (classes for gini)
    lam: float = 0.0           # L2 on leaf weights
    alpha: float = 0.0         # L1 on leaf weights
    learning_rate: float = 1.0
    delta: float = 0.0         # huber threshold of this round

    @property
    def channels(self) -> int:
        return self.k + 3      # G_0..G_{k-1}, H_split, H_leaf, count

    def trees_per_round(self, classes: int) -> int:
        return classes if self.kind in ("softmax", "softmax_gb") else 1


def softmax(m: np.ndarray) -> np.ndarray:
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def row_statistics(obj: Objective, y: np.ndarray, w: np.ndarray, margin: np.ndarray, classes: int) -> np.ndarray:
    """Statistic channels per row and per tree of the round: (rows, trees_per_round, channels)."""
    n = len(y)
    if obj.kind == "gini":
        s = np.zeros((n, 1, obj.channels))
        s[np.arange(n), 0, y.astype(int)] = w
        s[:, 0, obj.k] = w
        s[:, 0, obj.k + 1] = w
        s[:, 0, obj.k + 2] = (w > 0)
        return s
    if obj.kind in ("variance", "squared", "huber"):
        if obj.kind == "variance":
            g = y
        else:
            r = y - margin[:, 0]
            g = np.clip(r, -obj.delta, obj.delta) if obj.kind == "huber" else r
        s = np.zeros((n, 1, obj.channels))
        s[:, 0, 0] = w * g
        s[:, 0, 1] = w
        s[:, 0, 2] = w
        s[:, 0, 3] = (w > 0)
        return s
    # softmax kinds: one single-output tree per class
    p = softmax(margin)
    onehot = np.zeros((n, classes))
    onehot[np.arange(n), y.astype(int)] = 1.0
    s = np.zeros((n, classes, obj.channels))
    resid = onehot - p
    for c in range(classes):
        s[:, c, 0] = w * resid[:, c]
        if obj.kind == "softmax":
            h = np.maximum(2.0 * p[:, c] * (1.0 - p[:, c]), 1e-16)
            s[:, c, 1] = w * h
            s[:, c, 2] = w * h
        else:
            s[:, c, 1] = w
            s[:, c, 2] = w * np.maximum(p[:, c] * (1.0 - p[:, c]), 1e-16)
        s[:, c, 3] = (w > 0)
    return s


def leaf_value(obj: Objective, stats: np.ndarray, classes: int) -> np.ndarray:
    """Leaf output from summed channels."""
    k = obj.k
    G = stats[:k]
    Hl = stats[k + 1]
    if obj.kind == "gini":
        return G / max(Hl, 1e-300)
    Gt = np.sign(G) * np.maximum(np.abs(G) - obj.alpha, 0.0)
    v = Gt / (Hl + obj.lam) if (Hl + obj.lam) > 0 else np.zeros_like(G)
    if obj.kind == "softmax_gb":
        v = v * (classes - 1) / classes
    if obj.kind in ("squared", "softmax", "softmax_gb", "huber"):
        v = v * obj.learning_rate
    return v


# --------------------------------------------------------------------------- learner

@dataclass
class GrowSpec:
    max_depth: int = 3
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    min_gain: float = 1e-12
    bootstrap: bool = False           # Poisson(1) row weights per tree
    handle_missing: bool = False      # learn a default branch for missing values


#: Rounds of boosting between two stored states of the rows.
STORE_EVERY = 50
#: Histograms that a task holds before it passes them on.
HELD_BYTES = 256 << 20
#: Cells counted at a time, few enough to stay in the processor's cache.
COUNTED_CELLS = 1 << 18


#: Rows of a block that a scan reads at a time.
BLOCK_ROWS = 4096


def binned(pdf: pd.DataFrame) -> np.ndarray:
    """The bins of stored rows as a matrix."""
    return np.frombuffer(b"".join(pdf["bins"]), np.int16).reshape(len(pdf), -1)


def in_blocks(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """Stored rows as matrices of bins, each with the other columns of its rows."""
    while some := list(islice(rows, BLOCK_ROWS)):
        pdf = pd.DataFrame.from_records(some, columns=some[0].__fields__)
        yield binned(pdf), pdf.drop(columns="bins")


class HistogramData:
    """A training set binned once and stored: ``(id, label, weight, bins binary)``, a row's bins as 16-bit integers."""

    def __init__(self, spark: SparkSession, rows: DataFrame, n_bins: int = 32, label: str = "label",
                 weight: str | None = None, features: str = "features", edges=None):
        self.spark = spark
        self.n_bins = n_bins
        self.edges = edges if edges is not None else bin_edges(rows, features, n_bins)
        self.width = len(self.edges)
        edges_b = spark.sparkContext.broadcast(self.edges)
        nb, width = n_bins, self.width
        wcol = F.col(weight).cast("double") if weight else F.lit(1.0)
        src = rows.select("id", F.col(label).cast("double").alias("label"), wcol.alias("weight"), features)

        def binning(it):
            for pdf in it:
                X = to_matrix(pdf[features], width)
                B = apply_bins(X, edges_b.value, nb)
                yield pd.DataFrame({"id": pdf["id"], "label": pdf["label"], "weight": pdf["weight"],
                                    "bins": [b.tobytes() for b in B]})

        schema = "id long, label double, weight double, bins binary"
        self.path, self.table, self.blocks = None, None, None
        self._store(src.mapInPandas(binning, schema))

    def _store(self, table: DataFrame) -> None:
        """Write ``table`` and scan it from now on; what it replaces is removed."""
        before, old = self.path, (self.table, self.blocks)
        self.path = run_dir(self.spark, "histogram-data")
        table.write.parquet(self.path)
        # every tree level scans the table again; a lost cached block is re-read from the store
        self.table = self.spark.read.parquet(self.path).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks = self.spark.read.parquet(self.path).rdd.mapPartitions(in_blocks).persist(StorageLevel.MEMORY_AND_DISK)
        self.partitions = self.blocks.getNumPartitions()
        if before:
            for kept in old:
                kept.unpersist()
            discard(self.spark, before)

    def advance(self, margin_fn=None, weight_fn=None) -> None:
        """Store each row's margin or weight as these functions have it now."""

        def run(it):
            for pdf in it:
                if len(pdf) == 0:
                    continue
                B = binned(pdf)
                if margin_fn is not None:
                    pdf = pdf.assign(margin=list(margin_fn(B, pdf)))
                if weight_fn is not None:
                    pdf = pdf.assign(weight=weight_fn(B, pdf))
                yield pdf

        schema = "id long, label double, weight double, bins binary" + (", margin array<double>" if margin_fn is not None else "")
        self._store(self.table.mapInPandas(run, schema))

    def release(self) -> None:
        """Drop the cached copies; the table stays readable from the store."""
        self.table.unpersist()
        self.blocks.unpersist()

    def bin_matrix(self, col: pd.Series) -> np.ndarray:
        return apply_bins(to_matrix(col, self.width), self.edges, self.n_bins)


class LevelGrower:
    """Grows a set of trees together, one Spark job per level."""

    def __init__(self, data: HistogramData, obj: Objective, spec: GrowSpec, classes: int, seed: int = 0,
                 feature_block: int = 128, collect_cells: int = 20_000):
        self.data, self.obj, self.spec, self.classes, self.seed = data, obj, spec, classes, seed
        self.feature_block = feature_block
        self.collect_cells = collect_cells

    def _histograms(self, trees: list[Tree], active: dict, margin_fn, weight_fn) -> RDD:
        """Partial histograms, combined within each partition, keyed for the finder.

        Records: ``((tree, node, fblock), (source, sums))``; ``fblock`` groups features into blocks so that the split search of
        one node spreads over several tasks. ``sums`` holds the distinct channels of a block by feature and
        bin, ``source`` says which of them each channel is.
        """
        data, obj, spec = self.data, self.obj, self.spec
        nb, width, C, classes = data.n_bins, data.width, obj.channels, self.classes
        sc = data.spark.sparkContext
        state = sc.broadcast({
            "trees": [t.arrays() for t in trees],
            "active": {t: sorted(a) for t, a in active.items()},
        })
        per_round = obj.trees_per_round(classes)
        seed = self.seed
        fb = self.feature_block

        def rows(sums: dict):
            for (t, a), H in sums.items():
                # channels often are equal, such as weights and counts; each is sent once
                source = [next(j for j in range(i + 1) if np.array_equal(H[j], H[i])) for i in range(C)]
                kept = sorted(set(source))
                source = [kept.index(j) for j in source]
                for block, start in enumerate(range(0, width, fb)):
                    yield (t, a, block), (source, H[kept, start:start + fb])

        def hist(it):
            st = state.value
            acc: dict = {}
            offs = np.arange(width, dtype=np.int64) * (nb + 1)
            step = max(1, COUNTED_CELLS // width)
            for B, pdf in it:
                y = pdf["label"].values.astype(np.float64)
                w0 = pdf["weight"].values.astype(np.float64)
                ids = pdf["id"].values.astype(np.int64)
                margin = margin_fn(B, pdf) if margin_fn is not None else np.zeros((len(y), max(classes, 1)))
                w_base = weight_fn(B, pdf) if weight_fn is not None else w0
                stats_cache = None
                for t, arrays in enumerate(st["trees"]):
                    act = st["active"].get(t)
                    if not act:
                        continue
                    if spec.bootstrap:
                        w = w_base * poisson1(uniform01(np.full(len(ids), seed), np.full(len(ids), t), ids))
                        stats = row_statistics(obj, y, w, margin, classes)
                    else:
                        if stats_cache is None:
                            stats_cache = row_statistics(obj, y, w_base, margin, classes)
                        stats = stats_cache
                    s_t = stats[:, t % per_round, :]
                    node = route(arrays, B, nb)
                    for a in act:
                        m = node == a
                        if not m.any():
                            continue
                        if (t, a) not in acc:
                            if len(acc) * C * width * (nb + 1) * 8 > HELD_BYTES:
                                yield from rows(acc)
                                acc = {}
                            acc[t, a] = np.zeros((C, width, nb + 1))
                        own, H = np.flatnonzero(m), acc[t, a]
                        for start in range(0, len(own), step):
                            part = own[start:start + step]
                            sm, idx = s_t[part], (B[part] + offs).ravel()
                            new: list = []
                            for i in range(C):
                                same = next((j for j in range(i) if np.array_equal(sm[:, j], sm[:, i])), None)
                                new.append(new[same] if same is not None else np.bincount(
                                    idx, weights=np.repeat(sm[:, i], width), minlength=width * (nb + 1)).reshape(width, nb + 1))
                                H[i] += new[i]
            yield from rows(acc)

        return data.blocks.mapPartitions(hist)

    def _split_finder(self):
        """Split search over a block of features: its summed histogram → node totals and
        the block's best split."""
        obj, spec, nb, C, fb = self.obj, self.spec, self.data.n_bins, self.obj.channels, self.feature_block
        k, lam, alpha = obj.k, obj.lam, obj.alpha

        def score(G, H):
            Gt = np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0) if alpha else G
            den = H + lam
            with np.errstate(divide="ignore", invalid="ignore"):
                v = (Gt * Gt).sum(axis=-1) / den
            return np.where(den > 0, v, 0.0)

        def best_split(t, a, block, sums):
            """Node totals and the best split over the features of ``block``, as one record."""
            H = np.moveaxis(sums, 0, 2)                      # (features in block, bins, C)
            start, nf = block * fb, len(H)
            total = H[0].sum(axis=0)
            out = {"tree": t, "node": a, "gain": 0.0, "feature": -1, "bin": 0, "missing_left": False}
            out.update({f"P{i}": float(total[i]) for i in range(C)})
            out.update({f"L{i}": 0.0 for i in range(C)})
            out.update({f"R{i}": 0.0 for i in range(C)})
            present = H[:, :nb, k + 2] > 0
            has = present.any(axis=1)
            lo = np.where(has, np.argmax(present, axis=1), 0)
            hi = np.where(has, nb - 1 - np.argmax(present[:, ::-1], axis=1), -1)
            cum = np.cumsum(H[:, :nb, :], axis=1)           # left side for threshold b
            miss = H[:, nb, :]                               # (features in block, C)
            tot = cum[:, -1, :] + miss
            feats = np.flatnonzero(hi > lo)
            if len(feats) == 0:
                return out
            cand = np.zeros((nf, nb), dtype=bool)
            cand[feats] = True
            parent = score(total[None, :k], total[k])
            best = (0.0, None)
            for mleft in ([False, True] if spec.handle_missing else [False]):
                L = cum + (miss[:, None, :] if mleft else 0.0)
                R = tot[:, None, :] - L
                ok = cand & (L[..., k + 2] >= spec.min_samples_leaf) & (R[..., k + 2] >= spec.min_samples_leaf) \
                    & (L[..., k] > 0) & (R[..., k] > 0)
                if not ok.any():
                    continue
                gain = score(L[..., :k], L[..., k]) + score(R[..., :k], R[..., k]) - parent
                gain = np.where(ok, gain, -np.inf)
                flat = int(np.argmax(gain))
                g = float(gain.flat[flat])
                if g > best[0] + 1e-12 or (best[1] is None and g > 0):
                    j, b = divmod(flat, nb)
                    best = (g, (j, b, mleft, L[j, b], R[j, b]))
            if best[1] is None:
                return out
            j, b, mleft, Lv, Rv = best[1]
            out.update({"gain": best[0], "feature": int(j) + start, "bin": int(b), "missing_left": bool(mleft)})
            out.update({f"L{i}": float(Lv[i]) for i in range(C)})
            out.update({f"R{i}": float(Rv[i]) for i in range(C)})
            return out

        return best_split

    def _search(self, h: RDD, active: dict, best_split) -> list[dict]:
        """Best splits of every (tree, node) and feature block.

        One shuffle brings the partial histograms of a block together in sorted runs; the executors add them up and
        search them, so the driver gets one record for each. Only where all partial histograms have at most
        ``collect_cells`` cells does the driver search them itself, which saves the shuffle.
        """
        nodes, width, fb = sum(len(a) for a in active.values()), self.data.width, self.feature_block
        blocks = -(-width // fb)

        def search(parts):
            for key, same in groupby(parts, itemgetter(0)):
                total = None
                for _, (source, sums) in same:
                    total = sums[source] if total is None else total + sums[source]
                yield best_split(*key, total)

        if nodes * width * (self.data.n_bins + 1) * self.data.partitions > self.collect_cells:
            tasks = min(nodes * blocks, self.data.spark.sparkContext.defaultParallelism)
            dealt = h.repartitionAndSortWithinPartitions(tasks, lambda key: (key[0] + key[1]) * blocks + key[2])
            return dealt.mapPartitions(search).collect()
        return list(search(sorted(h.collect(), key=itemgetter(0))))

    def grow(self, n_trees: int, margin_fn=None, weight_fn=None) -> list[Tree]:
        obj, spec, C, classes = self.obj, self.spec, self.obj.channels, self.classes
        trees = [Tree() for _ in range(n_trees)]
        active = {t: {0} for t in range(n_trees)}
        best_split = self._split_finder()
        cnt = obj.k + 2
        min_split = max(2, spec.min_samples_split)
        depth = 0
        while any(active.values()) and depth < spec.max_depth:
            h = self._histograms(trees, active, margin_fn, weight_fn)
            res = {}
            for r in self._search(h, active, best_split):
                key = (r["tree"], r["node"])
                cur = res.get(key)
                if cur is None or (r["feature"] >= 0 and (
                        cur["feature"] < 0 or r["gain"] > cur["gain"] + 1e-12
                        or (abs(r["gain"] - cur["gain"]) <= 1e-12 and r["feature"] < cur["feature"]))):
                    res[key] = r
            nxt = {t: set() for t in range(n_trees)}
            for t, nodes in active.items():
                for a in nodes:
                    r = res.get((t, a))
                    if r is None:
                        continue
                    tot = np.array([r[f"P{i}"] for i in range(C)])
                    if depth == 0:
                        trees[t].value[a] = leaf_value(obj, tot, classes)
                    if r["feature"] < 0 or r["gain"] <= spec.min_gain or tot[cnt] < min_split:
                        continue
                    L = np.array([r[f"L{i}"] for i in range(C)])
                    R = np.array([r[f"R{i}"] for i in range(C)])
                    lid, rid = trees[t].add_children(a, int(r["feature"]), int(r["bin"]), bool(r["missing_left"]),
                                                     leaf_value(obj, L, classes), leaf_value(obj, R, classes))
                    for child, stats in ((lid, L), (rid, R)):
                        if stats[cnt] >= min_split:
                            nxt[t].add(child)
            active = nxt
            depth += 1
        return trees


# --------------------------------------------------------------------------- models

@dataclass
class TreeEnsemble:
    """Fitted trees plus how their outputs combine."""
    kind: str                  # 'mean' (forest), 'class_mean' (class shares), 'boost', 'softmax', 'median'
    trees: list
    edges: list
    n_bins: int
    k: int
    classes: int = 1
    base: np.ndarray | None = None
    tree_weights: np.ndarray | None = None

    def raw(self, B: np.ndarray) -> np.ndarray:
        """Combined output per row: (rows, k or classes)."""
        if self.kind in ("mean", "class_mean"):
            out = tree_outputs(self.trees, B, self.n_bins, self.k)
            return out.mean(axis=1)
        if self.kind == "boost":
            out = tree_outputs(self.trees, B, self.n_bins, 1)[:, :, 0].sum(axis=1, keepdims=True)
            return out + (self.base if self.base is not None else 0.0)
        if self.kind == "softmax":
            K = self.classes
            out = tree_outputs(self.trees, B, self.n_bins, 1)[:, :, 0]
            m = np.zeros((B.shape[0], K)) + (self.base if self.base is not None else 0.0)
            for t in range(out.shape[1]):
                m[:, t % K] += out[:, t]
            return m
        if self.kind == "median":
            preds = tree_outputs(self.trees, B, self.n_bins, 1)[:, :, 0]
            return weighted_median(preds, self.tree_weights)[:, None]
        raise ValueError(self.kind)


def weighted_median(preds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per row, the prediction where cumulative tree weight first reaches half the total."""
    order = np.argsort(preds, axis=1, kind="stable")
    sw = np.asarray(weights)[order]
    cum = np.cumsum(sw, axis=1)
    idx = np.argmax(cum >= 0.5 * cum[:, -1:], axis=1)
    return preds[np.arange(preds.shape[0]), order[np.arange(preds.shape[0]), idx]]


def predict(spark: SparkSession, model: TreeEnsemble, rows: DataFrame, features: str = "features",
            output: str = "regression") -> DataFrame:
    """``(id, y[, score])`` for every row: the value for regression, the argmax class otherwise."""
    mb = spark.sparkContext.broadcast(model)
    width = len(model.edges)

    def run(it):
        m = mb.value
        for pdf in it:
            if len(pdf) == 0:
                continue
            B = apply_bins(to_matrix(pdf[features], width), m.edges, m.n_bins)
            raw = m.raw(B)
            if output == "regression":
                yield pd.DataFrame({"id": pdf["id"], "y": raw[:, 0]})
            else:
                yield pd.DataFrame({"id": pdf["id"], "y": np.argmax(raw, axis=1).astype(np.int32)})

    schema = "id long, y double" if output == "regression" else "id long, y int"
    return rows.select("id", features).mapInPandas(run, schema)


def _margin_fn(trees_b, n_bins, base, classes, stored):
    """The margins of rows: what is ``stored`` with them, or else ``base``, plus the broadcast trees."""

    def margin(B, pdf):
        if stored:
            m = np.stack(pdf["margin"].values).astype(np.float64)
        else:
            m = np.zeros((B.shape[0], classes)) + base
        for t, tr in enumerate(trees_b.value):
            m[:, t % classes] += tr.values(1)[route(tr.arrays(), B, n_bins)][:, 0]
        return m
    return margin


def fit_forest(spark: SparkSession, data: HistogramData, n_trees: int, spec: GrowSpec, classes: int = 0,
               seed: int = 0) -> TreeEnsemble:
    """Averaged trees: class shares (Gini) when ``classes`` > 0, else target means."""
    if classes:
        obj = Objective("gini", k=classes)
        kind = "class_mean"
    else:
        obj = Objective("variance", k=1)
        kind = "mean"
    try:
        trees = LevelGrower(data, obj, spec, classes, seed).grow(n_trees)
    finally:
        data.release()
    return TreeEnsemble(kind, trees, data.edges, data.n_bins, obj.k, classes=max(classes, 1))


def fit_boosting(spark: SparkSession, data: HistogramData, rounds: int, spec: GrowSpec, kind: str,
                 classes: int = 1, learning_rate: float = 0.1, lam: float = 1.0, alpha: float = 0.0,
                 huber_quantile: float = 0.9, seed: int = 0) -> TreeEnsemble:
    """Gradient boosting; ``kind`` is 'squared', 'huber', 'softmax' or 'softmax_gb'."""
    try:
        return _boost(spark, data, rounds, spec, kind, classes, learning_rate, lam, alpha, huber_quantile, seed)
    finally:
        data.release()


def _boost(spark, data, rounds, spec, kind, classes, learning_rate, lam, alpha, huber_quantile, seed):
    sc = spark.sparkContext
    if kind in ("squared", "huber"):
        centre = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
        if kind == "huber":
            centre = F.percentile_approx("label", 0.5, 10000)
        base = np.array([float(data.table.agg(centre).first()[0])])
        model_kind = "boost"
    else:
        stats = data.table.groupBy("label").agg(F.sum("weight").alias("w")).collect()
        total = sum(r["w"] for r in stats)
        prior = np.zeros(classes)
        for r in stats:
            prior[int(r["label"])] += r["w"]
        prior = np.maximum(prior / total, 1e-12)
        base = np.log(prior) if kind == "softmax_gb" else np.zeros(classes)
        model_kind = "softmax"
    trees: list[Tree] = []
    per_round = classes if model_kind == "softmax" else 1
    stored = 0
    for r in range(rounds):
        if r and r % STORE_EVERY == 0:
            recent = sc.broadcast(trees[stored:])
            data.advance(margin_fn=_margin_fn(recent, data.n_bins, base, per_round, stored))
            stored = len(trees)
        trees_b = sc.broadcast(trees[stored:])
        margin = _margin_fn(trees_b, data.n_bins, base, per_round, stored)
        delta = 0.0
        if kind == "huber":
            delta = _residual_quantile(data, margin, huber_quantile)
        obj = Objective(kind, k=1, lam=lam, alpha=alpha, learning_rate=learning_rate, delta=delta)
        new = LevelGrower(data, obj, spec, classes, seed + r).grow(per_round, margin_fn=margin)
        trees.extend(new)
        trees_b.unpersist()
    return TreeEnsemble(model_kind, trees, data.edges, data.n_bins, 1, classes=classes, base=base)


def _residual_quantile(data: HistogramData, margin, q: float) -> float:
    def res(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            m = margin(binned(pdf), pdf)
            yield pd.DataFrame({"r": np.abs(pdf["label"].values - m[:, 0])})
    v = data.table.mapInPandas(res, "r double").agg(F.percentile_approx("r", q, 10000)).first()[0]
    return float(v or 0.0)


def poisson(u: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Poisson counts from uniforms. Beyond a mean of 500 the count is the mean, rounded up or down at random."""
    count = np.floor(mean + u)
    small = mean <= 500
    u, mean = u[small], mean[small]
    chance = np.exp(-mean)
    total, k, counts = chance.copy(), 0, np.zeros(len(mean))
    while (more := (u > total) & (k < 2000)).any():
        counts += more
        k += 1
        chance = chance * mean / k
        total += chance
    count[small] = counts
    return count


def fit_adaboost(spark: SparkSession, data: HistogramData, rounds: int = 100, learning_rate: float = 0.2,
                 max_depth: int = 3, seed: int = 0) -> TreeEnsemble:
    """AdaBoost.R2 with square loss; each tree is fitted on a sample drawn by weight.

    The weights in ``data`` are those of the last stored round afterwards, so it serves one fit.
    """
    try:
        return _adaboost(spark, data, rounds, learning_rate, max_depth, seed)
    finally:
        data.release()


def weight_drawn(weight_fn, total: float, rows: int, seed: int, round_: int):
    """How often each stored row is in a round's sample: about ``rows`` draws in all, each row by its share of the weights.

    Counts are Poisson draws from a hash of seed, round and id, so every scan of a round sees the same sample.
    """

    def drawn(B, pdf):
        ids = pdf["id"].to_numpy()
        u = uniform01(np.full(len(ids), seed + 11), np.full(len(ids), round_), ids)
        return poisson(u, weight_fn(B, pdf) * rows / total)
    return drawn


def _adaboost(spark, data, rounds, learning_rate, max_depth, seed):
    sc = spark.sparkContext
    spec = GrowSpec(max_depth=max_depth)
    trees: list[Tree] = []
    history: list[tuple[float, float]] = []   # (max_error, beta) per kept tree
    weights: list[float] = []
    n_bins = data.n_bins
    stored = 0

    def weights_after(kept):
        """Row weights: what is stored with them, changed by the trees and losses in ``kept``."""
        def weight(B, pdf):
            y, w = pdf["label"].to_numpy(), pdf["weight"].to_numpy().astype(np.float64)
            for tr, (emax, beta) in kept.value:
                e = np.abs(y - tr.values(1)[route(tr.arrays(), B, n_bins)][:, 0])
                w = w * np.power(beta, (1.0 - (e / emax) ** 2) * learning_rate)
            return w
        return weight

    def totals(weight_fn, tree=None):
        """Rows, largest error and sums of the weights and of the weighted squared errors."""
        shared = sc.broadcast(tree)

        def sums(block):
            (B, pdf), t = block, shared.value
            w = weight_fn(B, pdf)
            e = np.abs(pdf["label"].to_numpy() - t.values(1)[route(t.arrays(), B, n_bins)][:, 0]) if t else np.zeros(len(pdf))
            return np.array([len(pdf), e.max(), w.sum(), (w * e * e).sum()])

        def both(a, b):
            return np.array([a[0] + b[0], max(a[1], b[1]), a[2] + b[2], a[3] + b[3]])

        return data.blocks.map(sums).fold(np.zeros(4), both).tolist()

    for r in range(rounds):
        if r and r % STORE_EVERY == 0:
            data.advance(weight_fn=weights_after(sc.broadcast(list(zip(trees[stored:], history[stored:], strict=True)))))
            stored = len(trees)
        wfn = weights_after(sc.broadcast(list(zip(trees[stored:], history[stored:], strict=True))))
        n, _, total, _ = totals(wfn)
        if total <= 0:
            break
        sample = weight_drawn(wfn, total, int(n), seed, r)
        tree = LevelGrower(data, Objective("variance", k=1), spec, 0, seed + r).grow(1, weight_fn=sample)[0]
        # one pass: Σ w (e / emax)² = Σ w e² / emax², so the loss needs no second aggregation
        _, emax, _, squares = totals(wfn, tree)
        if emax <= 0:
            trees.append(tree)
            weights.append(1.0)
            break
        avg_loss = squares / (emax * emax) / total
        if avg_loss >= 0.5:
            if not trees:
                trees.append(tree)
                weights.append(1.0)
            break
        beta = avg_loss / (1.0 - avg_loss)
        trees.append(tree)
        weights.append(learning_rate * math.log(1.0 / max(beta, 1e-300)))
        history.append((emax, max(beta, 1e-300)))
    return TreeEnsemble("median", trees, data.edges, data.n_bins, 1, tree_weights=np.asarray(weights))
