"""Text quality by co-training: one classifier reads the text, one its metadata, and each teaches the other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.tables import SMALL_BATCHES, numbered, read, settings
from widetab.llm.textbytes import slices, utf8, word_hashes
from widetab.storage import materialize

#: At most this many labelled documents are fitted on, and a fifth of them is kept for calibration.
LABELLED = 6000
#: With fewer labels of either class, nothing is judged.
FEWEST = 10
ROUNDS = 2
#: In each round, a view passes on up to this many documents of each class that it is this sure of.
PASSED_ON = 500
CONFIDENT = 0.97
BUFFER_BYTES = 1 << 20

#: Classes of bytes: white space, letters by case, digits, sentence marks, symbols of markup and tables, other symbols, non-ASCII.
_GROUPS = (" ", "\n\t\r\v\f", "aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "'\"", ":;", "-", "|", "#*", "%&$@", "<>{}[]()=/\\")
CLASSES = len(_GROUPS) + 2
_CLASS = np.full(256, CLASSES - 2, np.int64)
_CLASS[128:] = CLASSES - 1
for _i, _g in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _g]] = _i
SHAPES = 6
WINDOWS = 4
TEXT_WIDTH = CLASSES * CLASSES + WINDOWS * CLASSES + SHAPES
SOURCES, LANGUAGES, LENGTHS = 64, 16, 24


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of neighbouring byte classes, of classes in each quarter, and how words repeat."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    kind = _CLASS[data]
    pairs = kind[:-1] * CLASSES + kind[1:]
    same = row[:-1] == row[1:]
    share = np.bincount(row[:-1][same] * CLASSES**2 + pairs[same], minlength=rows * CLASSES**2).reshape(rows, -1)
    quarter = (np.arange(len(data)) - offsets[row]) * WINDOWS // np.maximum(sizes[row], 1)
    parts = np.bincount((row * WINDOWS + quarter) * CLASSES + kind, minlength=rows * WINDOWS * CLASSES).reshape(rows, -1)
    words, own = word_hashes(data, offsets)
    count = np.diff(own)
    word_row = np.repeat(np.arange(rows), count)
    keys, times = np.unique((word_row.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)), return_counts=True)
    key_row = (keys >> np.uint64(44)).astype(np.int64)
    most = np.zeros(rows)
    np.maximum.at(most, key_row, times)
    again = np.bincount(word_row[1:][(words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])], minlength=rows)
    n = np.maximum(count, 1)
    shapes = np.stack([np.bincount(key_row, minlength=rows) / n, most / n, again / n, np.log1p(count) / 10, sizes / n / 50, count == 0], 1)
    size = np.maximum(sizes, 1)[:, None]
    return np.hstack([np.sqrt(share / size), np.sqrt(parts * WINDOWS / size), np.minimum(shapes, 2)]).astype(np.float32)


@dataclass(frozen=True)
class View:
    """A logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> View:
        """Newton's method on the log-likelihood minus ``penalty`` times half the squared weights (not the last, the intercept)."""
        mean, scale = x.mean(0), np.maximum(x.std(0), 1e-3)
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))]).astype(np.float64)
        ridge = np.full(z.shape[1], penalty)
        ridge[-1] = 1e-3
        w = np.zeros(z.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            move = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
            w += move
            if np.abs(move).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)


def _featured(docs: DataFrame, row_col: str, text_col: str, meta_cols: tuple[str, str, str]) -> DataFrame:
    """``row``, the features of the text, and three small integers for source, language and length."""
    source, language, length = (F.col(c) for c in meta_cols)

    def bucket(c, n):
        return F.when(c.isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(n - 1)) + 1).cast("int")

    log_length = F.when(length.isNull() | (length < 0), 0).otherwise(F.least(F.floor(F.log2(length + 1)) + 1, F.lit(LENGTHS - 1))).cast("int")
    rows = docs.select(F.col(row_col).alias("row"), bucket(source, SOURCES).alias("s"), bucket(language, LANGUAGES).alias("l"), log_length.alias("n"),
                       F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(4))
            for a, b in slices(offsets, BUFFER_BYTES):
                found = text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).astype(np.float16)
                packed = pa.array([x.tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:4]), packed], ["row", "s", "l", "n", "x"])

    return rows.mapInArrow(run, "row long, s int, l int, n int, x binary")


def _views(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The two views of stored features: text, and metadata as indicators."""
    x = np.frombuffer(b"".join(batch["x"].to_pylist()), np.float16).reshape(-1, TEXT_WIDTH).astype(np.float32)
    meta = np.hstack([np.eye(n, dtype=np.float32)[batch[c].to_numpy(zero_copy_only=False)] for c, n in (("s", SOURCES), ("l", LANGUAGES), ("n", LENGTHS))]) if len(x) else np.zeros((0, SOURCES + LANGUAGES + LENGTHS))
    return x, meta


def _margins(features: DataFrame, text: View, meta: View) -> DataFrame:
    """``row`` and the log-odds of good quality in each view."""
    shared = features.sparkSession.sparkContext.broadcast((text, meta))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [pa.array(v.margin(x).astype(np.float64)) for v, x in zip(shared.value, _views(batch), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], *scores], ["row", "text_margin", "meta_margin"])

    return features.mapInArrow(run, "row long, text_margin double, meta_margin double")


def score_quality(docs: DataFrame, labels: DataFrame, row_col: str, id_col: str = "doc_id", text_col: str = "text",
                  meta_cols: tuple[str, str, str] = ("source", "lang", "n_chars"), labelled: int = LABELLED, rounds: int = ROUNDS) -> DataFrame:
    """``row``, ``score`` (the probability of good quality) and the ``text_margin`` and ``meta_margin`` it comes from.

    ``row_col`` numbers the rows of ``docs``; ``labels`` has ``id_col`` and ``quality`` (1 good, 0 poor; others are
    ignored, and so are ids with both). Features of all documents are computed once and stored. Each round, both views
    score every unlabelled document, and documents that one is sure of become examples of the other. A regression on
    held-out labels, a fifth of each class, weighs the two. NULL metadata is a value of its own and a NULL text is empty.
    With fewer than ``FEWEST`` labels of either class every document scores 1, so that none is lost for lack of labels.
    """
    spark = docs.sparkSession
    with settings(spark, SMALL_BATCHES):
        features = materialize(_featured(docs, row_col, text_col, meta_cols), spark, "quality")
    judged = (labels.filter(F.col("quality").isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("y"), F.max("quality").alias("other"))
              .filter(F.col("y") == F.col("other")).select("id", "y"))
    known = docs.select(F.col(row_col).alias("row"), F.col(id_col).alias("id")).join(judged, "id").select("row", "y")
    chosen = known.orderBy(F.xxhash64("row"), "row").limit(labelled)
    sample = features.join(chosen, "row").orderBy("row").toArrow()
    y = sample["y"].to_numpy().astype(float)
    if min((y == 0).sum(), (y == 1).sum()) < FEWEST:
        return features.select("row", F.lit(1.0).alias("score"), F.lit(0.0).alias("text_margin"), F.lit(0.0).alias("meta_margin"))
    views = _views(sample)
    held = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0)) % 5 == 1
    taught = [[(v[~held], y[~held])] for v in views]
    unlabelled = features.join(known.select("row"), "row", "left_anti")

    def fitted() -> list[View]:
        return [View.fit(np.vstack([x for x, _ in t]), np.concatenate([y for _, y in t])) for t in taught]

    for r in range(rounds):
        margins = materialize(_margins(unlabelled, *fitted()), spark, "quality")
        sure = float(np.log(CONFIDENT / (1 - CONFIDENT)))
        for teacher, margin in enumerate(("text_margin", "meta_margin")):
            for label, confident in ((1, F.col(margin) > sure), (0, F.col(margin) < -sure)):
                rows = margins.filter(confident).orderBy(F.xxhash64(F.lit(r), "row"), "row").limit(PASSED_ON).select("row")
                found = _views(features.join(rows, "row").orderBy("row").toArrow())[1 - teacher]
                taught[1 - teacher].append((found, np.full(len(found), float(label))))
    text, meta = fitted()
    joint = View.fit(np.column_stack([text.margin(views[0][held]), meta.margin(views[1][held])]), y[held])
    total = F.lit(float(joint.weights[2]))
    for i, c in enumerate(("text_margin", "meta_margin")):
        total = total + (F.col(c) - float(joint.mean[i])) / float(joint.scale[i]) * float(joint.weights[i])
    return _margins(features, text, meta).withColumn("score", 1 / (1 + F.exp(-total))).select("row", "score", "text_margin", "meta_margin")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those whose quality scores below ``least``."""
    stored, row = numbered(docs, "quality")
    poor = score_quality(stored, labels, row).filter(F.col("score") < least).select(F.col("row").alias(row))
    return stored.join(poor, row, "left_anti").drop(row)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    stored, row = numbered(read(spark, folder, "documents").select("doc_id", "text", "source", "lang", "n_chars"), "quality")
    scores = score_quality(stored, read(spark, folder, "labels"), row).withColumnRenamed("row", row)
    return stored.select("doc_id", row).join(scores, row).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), "text_margin", "meta_margin")
