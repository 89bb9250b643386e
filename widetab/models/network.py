"""Data-parallel feed-forward networks trained by epochs on Spark.

Each epoch broadcasts the current parameters and Adam moments; every partition (a shard of
the training rows) runs mini-batch Adam over its own rows with NumPy and returns its updated
state scaled by its row count. The states are summed block by block on the executors
(``Summarizer.sum`` over fixed-size vector blocks) and divided by the total row count — model
averaging (McMahan et al. 2017). With one shard this is plain serial mini-batch training; with
many, the global batch differs from serial training.

A shard holds about ``SHARD_ROWS`` rows, whatever the size of the table or the cluster: more
rows make more shards, not larger ones, and the same rows give the same model everywhere.
Shards are assigned by hashing the row id, so they do not depend on the input partitioning,
and every epoch reads the training table again: a lost executor recomputes its shard.

Supported heads: 'softmax' (class-weighted cross-entropy), 'linear' (squared error),
'hinge' (one-vs-rest hinge, one output per class) and 'eps_insensitive' (ε-insensitive
regression). Hidden layers use ReLU; dropout (inverted) applies to the input and each hidden
layer during training; L2 applies to weight matrices only.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.models.trees import to_matrix, uniform01
from widetab.storage import ensure_checkpoint_dir

BLOCK = 1 << 16
#: A shard has so many rows at most, on average. It is part of the model: another number gives other weights.
SHARD_ROWS = 5000


@dataclass
class NetSpec:
    layers: list                      # [inputs, hidden..., outputs]
    head: str = "softmax"
    dropout: list = field(default_factory=list)   # per layer input (len(layers) - 1), 0 = none
    l2: float = 0.0
    learning_rate: float = 1e-3
    decay: float = 0.0                # lr / (1 + decay · step)
    batch_size: int = 30
    init_std: float = 0.05            # N(0, std²) weights, zero biases
    class_weights: dict | None = None
    epsilon: float = 0.1              # for eps_insensitive
    seed: int = 0


def init_params(spec: NetSpec) -> list[np.ndarray]:
    rng = np.random.default_rng(spec.seed)
    params = []
    for a, b in zip(spec.layers[:-1], spec.layers[1:]):
        params.append(rng.normal(0.0, spec.init_std, size=(a, b)))
        params.append(np.zeros(b))
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vec: np.ndarray, spec: NetSpec) -> list[np.ndarray]:
    out, i = [], 0
    for a, b in zip(spec.layers[:-1], spec.layers[1:]):
        out.append(vec[i:i + a * b].reshape(a, b))
        i += a * b
        out.append(vec[i:i + b].copy())
        i += b
    return out


def forward(params, X, spec: NetSpec, rng=None):
    """Returns (output, activations, masks). Dropout only when ``rng`` is given."""
    acts, masks = [X], []
    h = X
    n_layers = len(spec.layers) - 1
    for li in range(n_layers):
        rate = spec.dropout[li] if li < len(spec.dropout) else 0.0
        if rng is not None and rate > 0:
            m = (rng.random(h.shape) >= rate) / (1.0 - rate)
            h = h * m
        else:
            m = None
        masks.append(m)
        acts[-1] = h
        z = h @ params[2 * li] + params[2 * li + 1]
        if li < n_layers - 1:
            h = np.maximum(z, 0.0)
        else:
            h = z
        acts.append(h)
    return h, acts, masks


def softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def output_grad(out, y, w, spec: NetSpec):
    """Loss and dLoss/d(output) for a batch (mean over the batch)."""
    n = out.shape[0]
    if spec.head == "softmax":
        p = softmax(out)
        yi = y.astype(int)
        loss = -np.sum(w * np.log(np.clip(p[np.arange(n), yi], 1e-12, 1.0))) / n
        g = p.copy()
        g[np.arange(n), yi] -= 1.0
        return loss, g * (w[:, None] / n)
    if spec.head == "linear":
        r = out[:, 0] - y
        return float(np.sum(w * r * r) / n), (2.0 * w * r / n)[:, None]
    if spec.head == "eps_insensitive":
        r = out[:, 0] - y
        loss = np.sum(w * np.maximum(np.abs(r) - spec.epsilon, 0.0)) / n
        g = np.where(np.abs(r) > spec.epsilon, np.sign(r), 0.0) * w / n
        return float(loss), g[:, None]
    if spec.head == "hinge":
        k = out.shape[1]
        t = -np.ones((n, k))
        t[np.arange(n), y.astype(int)] = 1.0
        margin = 1.0 - t * out
        loss = np.sum(w[:, None] * np.maximum(margin, 0.0)) / n
        g = np.where(margin > 0, -t, 0.0) * (w[:, None] / n)
        return float(loss), g
    raise ValueError(spec.head)


def backward(params, acts, masks, gout, spec: NetSpec):
    grads = [None] * len(params)
    n_layers = len(spec.layers) - 1
    g = gout
    for li in reversed(range(n_layers)):
        h_in = acts[li]
        grads[2 * li] = h_in.T @ g + 2.0 * spec.l2 * params[2 * li]
        grads[2 * li + 1] = g.sum(axis=0)
        if li > 0:
            g = g @ params[2 * li].T
            g = g * (acts[li] > 0)
            if masks[li] is not None:
                g = g * masks[li]
    return grads


def adam_epoch(state: np.ndarray, spec: NetSpec, X, y, w, rng, step0: int):
    """Mini-batch Adam over one shard; ``state`` is [params, m, v] flattened."""
    size = state.size // 3
    params = unflatten(state[:size], spec)
    m = state[size:2 * size].copy()
    v = state[2 * size:].copy()
    b1, b2, eps = 0.9, 0.999, 1e-8
    order = rng.permutation(X.shape[0])
    step = step0
    total = 0.0
    for s in range(0, len(order), spec.batch_size):
        idx = order[s:s + spec.batch_size]
        out, acts, masks = forward(params, X[idx], spec, rng)
        loss, gout = output_grad(out, y[idx], w[idx], spec)
        total += loss * len(idx)
        g = flatten(backward(params, acts, masks, gout, spec))
        step += 1
        lr = spec.learning_rate / (1.0 + spec.decay * step)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        mh = m / (1 - b1 ** step)
        vh = v / (1 - b2 ** step)
        p = flatten(params) - lr * mh / (np.sqrt(vh) + eps)
        params = unflatten(p, spec)
    return np.concatenate([flatten(params), m, v]), step, total


class Network:
    """A fitted network: spec and flattened parameters."""

    def __init__(self, spec: NetSpec, params: np.ndarray, target_shift: float = 0.0, target_scale: float = 1.0):
        self.spec = spec
        self.params = params
        self.target_shift = target_shift
        self.target_scale = target_scale

    def outputs(self, X: np.ndarray) -> np.ndarray:
        out, _, _ = forward(unflatten(self.params, self.spec), X, self.spec)
        if self.spec.head == "softmax":
            return softmax(out)
        return out * self.target_scale + self.target_shift

    def predict(self, spark: SparkSession, rows: DataFrame, kind: str = "class", features: str = "features") -> DataFrame:
        """``(id, y)`` plus ``probability`` for softmax heads."""
        nb = spark.sparkContext.broadcast(self)
        width = self.spec.layers[0]

        def run(it):
            net = nb.value
            for pdf in it:
                if len(pdf) == 0:
                    continue
                X = np.nan_to_num(to_matrix(pdf[features], width), nan=0.0)
                out = net.outputs(X)
                if kind == "class":
                    yield pd.DataFrame({"id": pdf["id"], "y": np.argmax(out, axis=1).astype(np.int32),
                                        "probability": list(out)})
                else:
                    yield pd.DataFrame({"id": pdf["id"], "y": out[:, 0]})

        schema = "id long, y int, probability array<double>" if kind == "class" else "id long, y double"
        return rows.select("id", features).mapInPandas(run, schema)


def save_network(spark: SparkSession, net: Network, path: str) -> None:
    """Write a network as rows of parameter blocks, each with the settings that rebuild it."""
    values = np.asarray(net.params, dtype=np.float64)
    starts = np.append(np.arange(0, values.size, BLOCK), values.size).astype(np.int32)
    settings = json.dumps({"spec": asdict(net.spec), "shift": float(net.target_shift), "scale": float(net.target_scale)})
    table = pa.table({"block": pa.array(range(len(starts) - 1), pa.int32()), "settings": [settings] * (len(starts) - 1),
                      "values": pa.ListArray.from_arrays(starts, values)})
    spark.createDataFrame(table).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> Network:
    """The network that ``save_network`` wrote to ``path``."""
    table = spark.read.parquet(path).orderBy("block").toArrow()
    settings = json.loads(table["settings"][0].as_py())
    spec = NetSpec(**settings["spec"])
    if spec.class_weights:
        spec.class_weights = {int(c): w for c, w in spec.class_weights.items()}
    params = table["values"].combine_chunks().flatten().to_numpy()
    return Network(spec, params, settings["shift"], settings["scale"])


def in_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` dealt by a hash of their id; each shard is a partition of its own."""
    return rows.repartitionById(shards, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))


def train_epochs(spark: SparkSession, train: DataFrame, spec: NetSpec, epochs: int, shards: int | None = None,
                 on_epoch=None, label: str = "label", weight: str | None = None,
                 target_shift: float = 0.0, target_scale: float = 1.0) -> Network:
    """Train for at most ``epochs``.

    ``on_epoch(epoch, network, mean_train_loss)`` runs after every epoch (to score a dev set,
    keep the best weights, log); returning True stops training. Returns the last network.
    Regression heads fit ``(label − target_shift) / target_scale`` and predict on the
    original scale.
    """
    sc = spark.sparkContext
    if shards is None:
        shards = train.count() // SHARD_ROWS + 1
    wcol = F.col(weight).cast("double") if weight else F.lit(1.0)
    if spec.class_weights and weight is None:
        cw = F.lit(1.0)
        for c, v in spec.class_weights.items():
            cw = F.when(F.col(label) == c, F.lit(float(v))).otherwise(cw)
        wcol = cw
    target = F.col(label).cast("double")
    if spec.head in ("linear", "eps_insensitive"):
        target = (target - F.lit(float(target_shift))) / F.lit(float(target_scale))
    data = train.select("id", target.alias("label"), wcol.alias("weight"), "features")
    # shard once and checkpoint to the shared store: later epochs read the shards back
    # instead of shuffling the training rows again
    ensure_checkpoint_dir(spark)
    data = in_shards(data, shards).checkpoint(eager=True)
    width = spec.layers[0]
    params = flatten(init_params(spec))
    state = np.concatenate([params, np.zeros_like(params), np.zeros_like(params)])
    step = 0
    net = Network(spec, params, target_shift, target_scale)
    for epoch in range(epochs):
        sb = sc.broadcast((state, step))

        def run(it, epoch=epoch, sb=sb):
            st, st_step = sb.value
            X_parts, y_parts, w_parts, ids = [], [], [], []
            for pdf in it:
                if len(pdf) == 0:
                    continue
                X_parts.append(np.nan_to_num(to_matrix(pdf["features"], width), nan=0.0))
                y_parts.append(pdf["label"].to_numpy(dtype=np.float64))
                w_parts.append(pdf["weight"].to_numpy(dtype=np.float64))
                ids.append(pdf["id"].to_numpy())
            if not X_parts:
                return
            X = np.concatenate(X_parts)
            y = np.concatenate(y_parts)
            w = np.concatenate(w_parts)
            id_all = np.concatenate(ids)
            order = np.argsort(id_all, kind="stable")
            X, y, w, id_all = X[order], y[order], w[order], id_all[order]
            seed = int(uniform01(np.array([spec.seed]), np.array([epoch]), id_all[:1])[0] * (1 << 31))
            rng = np.random.default_rng(seed)
            new_state, new_step, loss = adam_epoch(st, spec, X, y, w, rng, st_step)
            n = float(len(y))
            blocks = [new_state[i:i + BLOCK] * n for i in range(0, new_state.size, BLOCK)]
            yield pd.DataFrame({"block": np.arange(len(blocks), dtype=np.int32), "n": n,
                                "steps": float(new_step - st_step) * n, "loss": loss,
                                "v": blocks})

        parts = data.mapInPandas(run, "block int, n double, steps double, loss double, v array<double>")
        agg = parts.groupBy("block").agg(
            vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v"),
            F.sum("n").alias("n"), F.sum("steps").alias("steps"), F.sum("loss").alias("loss"),
        ).toArrow()
        total_n = agg["n"][0].as_py()
        state = np.concatenate([agg["v"][int(i)].values.to_numpy() for i in np.argsort(agg["block"].to_numpy())]) / total_n
        step += int(round(agg["steps"][0].as_py() / total_n))
        sb.unpersist()
        net = Network(spec, state[: state.size // 3].copy(), target_shift, target_scale)
        if on_epoch is not None and on_epoch(epoch, net, agg["loss"][0].as_py() / total_n):
            break
    return net
