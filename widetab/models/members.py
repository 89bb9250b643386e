"""Train the networks of an ensemble side by side: one task per member and shard of its rows.

The members differ in their rows (bootstrap draws, rotating folds) and settings, and need nothing from each other. So one
Spark job trains them all: each task standardises a shard of a member's training rows, runs every epoch on it, scores the
member's dev rows of that shard after each and returns the weights of the best. There is no exchange between epochs, and a
lost task repeats only its own network. Sending a row to every member costs little beside the epochs spent on it.

A shard holds about ``SHARD_ROWS`` rows. A member with more rows becomes several networks whose probabilities are averaged,
so tasks stay equally large however many rows there are. Networks are stored with their filling and scaling and predict
from raw features.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from widetab.models.network import SHARD_ROWS, NetSpec, Network, adam_epoch, flatten, forward, init_params, output_grad, softmax
from widetab.models.trees import uniform01
from widetab.storage import materialize

TRAINED = "member int, shard int, kind string, epoch int, score double, loss double, id long, probability array<double>, settings string, weights array<float>"


@dataclass(frozen=True)
class TrainedMembers:
    """``networks``: (member, shard, settings, weights), best epoch of each. ``epochs``: (member, shard, epoch, score, loss),
    where the score is macro recall on dev. ``held_out``: (member, id, role, copies, probability) for dev and test rows."""

    networks: DataFrame
    epochs: DataFrame
    held_out: DataFrame


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """An array column as float64 rows; NULL cells become NaN."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


class Adam:
    """Adam with its moments beside the parameters, changed in place."""

    def __init__(self, params: list[np.ndarray], rate: float, decay: float):
        self.params, self.rate, self.decay, self.steps = params, rate, decay, 0
        self.first, self.second = ([np.zeros_like(p) for p in params] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate / (1 + self.decay * self.steps) * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        small = 1e-8 * np.sqrt(1 - 0.999**self.steps)
        for p, g, m, v in zip(self.params, gradients, self.first, self.second, strict=True):
            m *= 0.9
            m += 0.1 * g
            v *= 0.999
            g *= g
            g *= 0.001
            v += g
            np.sqrt(v, out=g)
            g += small
            np.divide(m, g, out=g)
            g *= rate
            p -= g


def macro_recall(predicted: np.ndarray, label: np.ndarray, copies: np.ndarray, classes: int = 3) -> float:
    """Mean recall over all classes; one without rows counts as 0."""
    rows = np.bincount(label, copies, classes)
    return float((np.bincount(label, copies * (predicted == label), classes) / np.maximum(rows, 1)).mean())


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, weight: np.ndarray, spec: NetSpec, draw: np.random.Generator) -> tuple[float, list[np.ndarray]]:
    """Loss of a batch and its gradient, in single precision, with dropout before each layer."""
    layers, inputs, masks = len(params) // 2, [], []
    for layer in range(layers):
        rate = spec.dropout[layer] if layer < len(spec.dropout) else 0.0
        masks.append((draw.random(x.shape, np.float32) >= rate) * np.float32(1 / (1 - rate)) if rate else None)
        inputs.append(x if masks[-1] is None else x * masks[-1])
        x = inputs[-1] @ params[2 * layer] + params[2 * layer + 1]
        if layer < layers - 1:
            x = np.maximum(x, 0)
    loss, g = output_grad(x, y, weight, spec)
    found: list[np.ndarray] = []
    for layer in reversed(range(layers)):
        g = g.astype(np.float32, copy=False)
        slope = inputs[layer].T @ g
        slope += np.float32(2 * spec.l2) * params[2 * layer]
        found = [slope, g.sum(0), *found]
        if layer:
            g = (g @ params[2 * layer].T) * (inputs[layer] > 0)
            if masks[layer] is not None:
                g *= masks[layer]
    return loss, found


def best_epoch(x: np.ndarray, y: np.ndarray, dev: tuple[np.ndarray, np.ndarray, np.ndarray], spec: NetSpec, epochs: int, seed: list[int]) -> tuple[list[np.ndarray], list[tuple[float, float]]]:
    """The parameters after the first epoch with the highest dev score, and (score, mean loss) of every epoch."""
    draw = np.random.default_rng(seed)
    params = [p.astype(np.float32) for p in init_params(spec)]
    weight = np.array([(spec.class_weights or {}).get(int(c), 1.0) for c in y], np.float32)
    adam, best, top, log = Adam(params, spec.learning_rate, spec.decay), params, -1.0, []
    for _ in range(epochs):
        total, order = 0.0, draw.permutation(len(y))
        for rows in (order[i : i + spec.batch_size] for i in range(0, len(y), spec.batch_size)):
            loss, found = gradients(params, x[rows], y[rows], weight[rows], spec, draw)
            total += loss * len(rows)
            adam.step(found)
        score = macro_recall(forward(params, dev[0], spec)[0].argmax(1), dev[1], dev[2])
        if score > top:
            best, top = [p.copy() for p in params], score
        log.append((score, float(total / max(len(y), 1))))
    return best, log


def _table(**columns) -> pa.Table:
    """Rows of the training result; columns that are not given are NULL."""
    schema = pa.schema([("member", pa.int32()), ("shard", pa.int32()), ("kind", pa.string()), ("epoch", pa.int32()), ("score", pa.float64()), ("loss", pa.float64()),
                        ("id", pa.int64()), ("probability", pa.list_(pa.float64())), ("settings", pa.string()), ("weights", pa.list_(pa.float32()))])
    rows = max(len(c) for c in columns.values() if isinstance(c, list | np.ndarray))
    return pa.table([pa.nulls(rows, f.type) if f.name not in columns else pa.array(v if isinstance(v := columns[f.name], list | np.ndarray) else [v] * rows, f.type) for f in schema], schema=schema)


def train_members(labelled: DataFrame, roles: DataFrame, specs: dict[int, NetSpec], epochs: int, job: str, seed: int = 0, shard_rows: int = SHARD_ROWS,
                  scaling: tuple[np.ndarray, np.ndarray] | None = None) -> TrainedMembers:
    """Train one classifier for each member in ``roles``.

    ``labelled`` has (id, label, features), ``roles`` (member, id, role, copies) with 'train', 'dev' and perhaps 'test'. The
    first width in a member's spec is that of the raw features; gaps are filled with the mean of its training rows, by
    which they are also standardised. ``scaling`` gives a mean and a scale for each feature to use instead.
    """
    shards = labelled.count() // shard_rows + 1
    rows = labelled.select("id", "label", "features").join(roles.select("member", "id", "role", "copies"), "id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=schema).sort_by("id")
        if not len(table):
            return
        member, shard = table["member"][0].as_py(), table["shard"][0].as_py()
        spec = specs[member]
        x, y, copies = matrix(table["features"], spec.layers[0]), table["label"].to_numpy().astype(np.int64), table["copies"].to_numpy()
        role = np.array(table["role"].to_pylist())
        own = x[role == "train"]
        seen = np.maximum((~np.isnan(own)).sum(0), 1)
        mean = np.nansum(own, 0) / seen
        scale = np.sqrt(np.nansum((own - mean) ** 2, 0) / max(len(own), 1))
        scale[scale == 0] = 1
        if scaling is not None:
            mean, scale = scaling
        mean, scale = mean.astype(np.float32), scale.astype(np.float32)
        x = np.nan_to_num((x - mean) / scale).astype(np.float32)
        dev = role == "dev"
        params, log = best_epoch(x[role == "train"], y[role == "train"], (x[dev], y[dev], copies[dev]), spec, epochs, [seed, member, shard])
        rest = role != "train"
        chances = softmax(forward(params, x[rest], spec)[0].astype(np.float64))
        weights = np.concatenate([mean, scale, *(p.ravel() for p in params)]).astype(np.float32)
        parts = [_table(member=member, shard=shard, kind="epoch", epoch=list(range(len(log))), score=[s for s, _ in log], loss=[e for _, e in log]),
                 _table(member=member, shard=shard, kind="network", settings=[json.dumps(asdict(spec))], weights=[weights])]
        if rest.any():
            parts.append(_table(member=member, shard=shard, kind="prediction", id=table["id"].to_numpy()[rest], probability=list(chances)))
        yield from pa.concat_tables(parts).to_batches()

    dealt = rows.select("member", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.col("id").cast("long").alias("id"), "label", "role", "copies", "features")
    schema = to_arrow_schema(dealt.schema)
    dealt = dealt.repartitionById((max(specs) + 1) * shards, (F.col("member") * shards + F.col("shard")).cast("int"))
    trained = materialize(dealt.mapInArrow(train, TRAINED), labelled.sparkSession, job)
    held_out = trained.filter("kind = 'prediction'").select("member", "id", "probability").join(roles, ["member", "id"])
    return TrainedMembers(trained.filter("kind = 'network'").select("member", "shard", "settings", "weights"),
                          trained.filter("kind = 'epoch'").select("member", "shard", "epoch", "score", "loss"), held_out)


def train_apart(train: DataFrame, spec: NetSpec, epochs: int, tol: float, job: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(member, shard, settings, weights)``: one network for each shard of complete ``(id, label, features)``.

    A network trains for at most ``epochs`` and stops once its mean loss improves by less than ``tol``. Weights go from the
    tasks to the store, never through the driver.
    """
    shards, width = train.count() // shard_rows + 1, spec.layers[0]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=schema).sort_by("id")
        if not len(table):
            return
        x, y, ids = np.nan_to_num(matrix(table["features"], width)), table["label"].to_numpy().astype(np.int64), table["id"].to_numpy()
        weight = np.array([(spec.class_weights or {}).get(int(c), 1.0) for c in y])
        params = flatten(init_params(spec))
        state, step, last = np.concatenate([params, np.zeros(2 * params.size)]), 0, np.inf
        for epoch in range(epochs):
            seed = int(uniform01(np.array([spec.seed]), np.array([epoch]), ids[:1])[0] * (1 << 31))
            state, step, total = adam_epoch(state, spec, x, y, weight, np.random.default_rng(seed), step)
            improved, last = last - total / len(y), total / len(y)
            if improved < tol:
                break
        weights = np.concatenate([np.zeros(width), np.ones(width), state[:params.size]]).astype(np.float32)
        yield from _table(member=0, shard=table["shard"][0].as_py(), settings=[json.dumps(asdict(spec))], weights=[weights]).select(["member", "shard", "settings", "weights"]).to_batches()

    dealt = train.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.col("id").cast("long").alias("id"), "label", "features")
    schema = to_arrow_schema(dealt.schema)
    dealt = dealt.repartitionById(shards, F.col("shard"))
    return materialize(dealt.mapInArrow(fit, "member int, shard int, settings string, weights array<float>"), train.sparkSession, job)


def predict_members(networks: DataFrame, rows: DataFrame, chunk_rows: int = SHARD_ROWS) -> DataFrame:
    """``(member, id, probability)`` from raw ``(id, features)``, averaged over the networks of a member.

    For a regression network, ``probability`` holds its one prediction. Double precision keeps a row's result from
    depending on the rows beside it.
    Each task holds one network and about ``chunk_rows`` rows.
    """
    chunks = rows.count() // chunk_rows + 1
    keys = [(r.member, r.shard) for r in networks.select("member", "shard").collect()]
    every = F.array(*[F.struct(F.lit(m).alias("member"), F.lit(s).alias("shard")) for m, s in keys])
    dealt = rows.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.inline(every))
    copies = networks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def predict(key: tuple, network: pa.Table, table: pa.Table) -> pa.Table:
        settings = json.loads(network["settings"][0].as_py())
        target = settings.pop("target", None)
        spec = NetSpec(**settings)
        values, params = network["weights"][0].values.to_numpy().astype(np.float64), []
        mean, scale, values = np.split(values, [spec.layers[0], 2 * spec.layers[0]])
        for a, b in zip(spec.layers, spec.layers[1:], strict=False):
            weights, bias, values = np.split(values, [a * b, a * b + b])
            params += [weights.reshape(a, b), bias]
        x = np.nan_to_num((matrix(table["features"], spec.layers[0]) - mean) / scale)
        out = forward(params, x, spec)[0]
        chances = softmax(out) if spec.head == "softmax" else out * target["scale"] + target["shift"]
        return pa.table({"member": pa.array([key[0].as_py()] * len(x), pa.int32()), "id": table["id"].combine_chunks(), "probability": pa.array(list(chances), pa.list_(pa.float64()))})

    keyed = ("member", "shard", "chunk")
    found = copies.groupBy(*keyed).cogroup(dealt.groupBy(*keyed)).applyInArrow(predict, "member int, id long, probability array<double>")
    classes = json.loads(networks.select("settings").first().settings)["layers"][-1]
    return found.groupBy("member", "id").agg(F.array(*[F.avg(F.col("probability")[c]) for c in range(classes)]).alias("probability"))


def as_member(spark: SparkSession, net: Network, mean: np.ndarray, scale: np.ndarray) -> DataFrame:
    """A single fitted network with its scaling in the form of ``TrainedMembers.networks``."""
    settings = asdict(net.spec) | {"target": {"shift": float(net.target_shift), "scale": float(net.target_scale)}}
    weights = np.concatenate([mean, scale, net.params]).astype(np.float32)
    return spark.createDataFrame(pa.table({"member": pa.array([0], pa.int32()), "shard": pa.array([0], pa.int32()), "settings": [json.dumps(settings)], "weights": pa.array([weights], pa.list_(pa.float32()))}))
