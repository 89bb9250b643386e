"""Extremely randomised trees whose thresholds are uniform between a node's smallest and largest value.

Rows carry the node they have reached in each tree. Nodes with many rows are split by aggregations over the whole table,
one level at a time; the splits are a table that the rows join. A node with at most ``LOCAL_ROWS`` rows is one group
of bounded size, and its whole subtree grows in one task. The fitted trees stay tables as well, so nothing that grows
with the rows reaches the driver or a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetab.functions.columns import argmax
from widetab.models.trees import to_matrix
from widetab.storage import materialize

LOCAL_ROWS = 4096
#: Rows to predict that one task sends through one subtree at a time.
CHUNK_ROWS = 4096
NODE = ["tree", "node"]
SUBTREE = "tree int, node long, feature array<int>, threshold array<double>, left array<int>, value array<array<double>>"


def _uniform(*key: Column) -> Column:
    """Repeatable uniform numbers in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def drawn_thresholds(placed: DataFrame, max_features: int | None, seed: int) -> DataFrame:
    """``tree, node, pos, threshold``: one for each feature that varies in the node, or for ``max_features`` of them."""
    cells = placed.select(*NODE, F.posexplode("features").alias("pos", "x")).filter("x is not null and not isnan(x)")
    ranges = cells.groupBy(*NODE, "pos").agg(F.min("x").alias("low"), F.max("x").alias("high")).filter("low < high")
    if max_features:
        chosen = F.slice(F.array_sort(F.collect_list(F.struct(_uniform(F.lit(seed + 1), *NODE, "pos").alias("u"), "pos", "low", "high"))), 1, max_features)
        ranges = ranges.groupBy(*NODE).agg(chosen.alias("chosen")).select(*NODE, F.explode("chosen").alias("c")).select(*NODE, "c.pos", "c.low", "c.high")
    return ranges.select(*NODE, "pos", (F.col("high") - _uniform(F.lit(seed), *NODE, "pos") * (F.col("high") - F.col("low"))).alias("threshold"))


def _best_splits(placed: DataFrame, outputs: int, max_features: int | None, seed: int) -> DataFrame:
    """``tree, node, feature, threshold`` of the drawn threshold that leaves the least squared error (for class shares: Gini)."""
    drawn = drawn_thresholds(placed, max_features, seed).groupBy(*NODE).agg(F.collect_list(F.struct("pos", "threshold")).alias("drawn"))
    tried = placed.join(drawn, NODE).select(*NODE, "target", "features", F.explode("drawn").alias("d"))
    left = F.coalesce(F.get("features", F.col("d.pos")) < F.col("d.threshold"), F.lit(False))
    sums = [F.sum(F.when(left == side, F.col("target")[k]).otherwise(0.0)).alias(f"{name}{k}") for side, name in ((True, "l"), (False, "r")) for k in range(outputs)]
    scored = tried.groupBy(*NODE, "d.pos", "d.threshold").agg(F.count_if(left).alias("l"), F.count_if(~left).alias("r"), *sums).filter("l > 0 and r > 0")
    score = reduce(Column.__add__, [F.col(f"{side}{k}") * F.col(f"{side}{k}") / F.col(side) for side in "lr" for k in range(outputs)])
    best = scored.groupBy(*NODE).agg(F.max(F.struct(score.alias("score"), F.col("pos").alias("feature"), "threshold")).alias("best"))
    return best.select(*NODE, "best.feature", "best.threshold")


def _descend(placed: DataFrame, splits: DataFrame) -> DataFrame:
    """``placed`` with rows of split nodes moved to the child they belong to; missing values go right."""
    left = F.coalesce(F.get("features", F.col("feature")) < F.col("threshold"), F.lit(False))
    child = F.when(F.col("feature").isNull(), F.col("node")).otherwise(F.xxhash64("node", left))
    return placed.join(splits, NODE, "left").withColumn("node", child).drop("feature", "threshold")


def grow(x: np.ndarray, target: np.ndarray, least_rows: int, max_features: int | None, draw: np.random.Generator) -> tuple[list, list, list, list]:
    """Feature (-1: leaf), threshold, left child (the right one follows it) and mean target of each node of a tree."""
    feature, threshold, left, value = [-1], [0.0], [-1], [target.mean(0)]
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        y = target[rows]
        if len(rows) < least_rows or (y == y[0]).all():
            continue
        here = x[rows]
        low, high = np.fmin.reduce(here), np.fmax.reduce(here)
        varying = np.flatnonzero(low < high)
        if max_features:
            varying = draw.permutation(varying)[:max_features]
        cuts = high[varying] - draw.random(len(varying)) * (high - low)[varying]
        goes = here[:, varying] < cuts
        n, sums = goes.sum(0), goes.T.astype(np.float64) @ y
        both = np.flatnonzero((n > 0) & (n < len(rows)))
        if not len(both):
            continue
        n, sums = n[both, None], sums[both]
        best = both[np.argmax((sums**2 / n + (y.sum(0) - sums) ** 2 / (len(rows) - n)).sum(1))]
        feature[node], threshold[node], left[node] = int(varying[best]), float(cuts[best]), len(feature)
        for part in (rows[goes[:, best]], rows[~goes[:, best]]):
            waiting.append((len(feature), part))
            feature.append(-1)
            threshold.append(0.0)
            left.append(-1)
            value.append(target[part].mean(0))
    return feature, threshold, left, value


@dataclass
class ExtraTrees:
    """Fitted trees: a table of splits for each level of large nodes, and the subtrees below them."""

    trees: int
    width: int
    outputs: int
    splits: list[DataFrame]
    subtrees: DataFrame

    def predict(self, rows: DataFrame, classes: bool = False) -> DataFrame:
        """``id`` and ``y`` for each id: the mean over trees, or the class with the highest mean share (the lowest on ties)."""
        placed = _at_roots(rows.select("id", "features"), self.trees)
        for split in self.splits:
            placed = materialize(_descend(placed, split), rows.sparkSession, "extra-trees")
        chunks = placed.groupBy(*NODE).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
        key = [*NODE, "chunk"]
        queries = placed.join(chunks, NODE).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")).drop("chunks")
        models = self.subtrees.join(chunks, NODE).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks")
        width = self.width

        def follow(some: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
            if some.empty:
                return pd.DataFrame({"id": [], "value": []})
            tree = model.iloc[0]
            x, at = to_matrix(some["features"], width), np.zeros(len(some), np.int64)
            feature, threshold, left = (np.asarray(tree[c]) for c in ("feature", "threshold", "left"))
            while (inner := np.flatnonzero(feature[at] >= 0)).size:
                now = at[inner]
                at[inner] = left[now] + ~(x[inner, feature[now]] < threshold[now])
            return pd.DataFrame({"id": some["id"], "value": [tree["value"][i] for i in at]})

        found = queries.groupBy(*key).cogroup(models.groupBy(*key)).applyInPandas(follow, "id long, value array<double>")
        means = found.groupBy("id").agg(*(F.avg(F.col("value")[k]).alias(f"v{k}") for k in range(self.outputs)))
        # sums of shares depend on their order in the last places, which must not decide a tie
        return means.select("id", argmax(F.array(*(F.round(f"v{k}", 12) for k in range(self.outputs)))).alias("y") if classes else F.col("v0").alias("y"))


def _at_roots(rows: DataFrame, trees: int) -> DataFrame:
    return rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("node", F.lit(0).cast("long"))


def fit(train: DataFrame, width: int, trees: int = 10, classes: int = 0, least_rows: int = 2, max_features: int | None = None, seed: int = 0,
        local_rows: int = LOCAL_ROWS) -> ExtraTrees:
    """Trees on all rows of ``train`` (id, label, features), each grown until its nodes are pure or have fewer than ``least_rows`` rows.

    ``classes`` is 0 for regression. Each node tries all features, or ``max_features`` of those that vary in it.
    """
    spark, outputs = train.sparkSession, max(classes, 1)
    label = F.col("label").cast("double")
    target = F.array(*((label == k).cast("double") for k in range(classes))) if classes else F.array(label)

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        draw = np.random.default_rng([seed, int(key[0]), int(key[1]) % (1 << 64)])
        feature, threshold, left, value = grow(to_matrix(rows["features"], width), np.stack(rows["target"].to_numpy()), least_rows, max_features, draw)
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "feature": [feature], "threshold": [threshold], "left": [left], "value": [value]})

    placed = _at_roots(train.select("id", target.alias("target"), "features"), trees)
    splits, subtrees = [], []
    while True:
        sizes = materialize(placed.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n"), (F.min("target") == F.max("target")).alias("pure")), spark, "extra-trees")
        small = placed.join(sizes.filter(F.col("n") <= local_rows), NODE, "left_semi")
        subtrees.append(materialize(small.groupBy(*NODE).applyInPandas(finish, SUBTREE), spark, "extra-trees"))
        large = sizes.filter(F.col("n") > local_rows)
        if large.isEmpty():
            return ExtraTrees(trees, width, outputs, splits, reduce(DataFrame.unionByName, subtrees))
        split = materialize(_best_splits(placed.join(large.filter("not pure"), NODE, "left_semi"), outputs, max_features, seed), spark, "extra-trees")
        whole = placed.join(large, NODE, "left_semi").join(split, NODE, "left_anti")
        mean = F.array(F.array(*(F.avg(F.col("target")[k]) for k in range(outputs))))
        one = {"feature": F.array(F.lit(-1)), "threshold": F.array(F.lit(0.0)), "left": F.array(F.lit(-1))}
        subtrees.append(materialize(whole.groupBy(*NODE).agg(mean.alias("value")).withColumns(one), spark, "extra-trees"))
        splits.append(split)
        placed = materialize(_descend(placed.join(split, NODE, "left_semi"), split), spark, "extra-trees")
