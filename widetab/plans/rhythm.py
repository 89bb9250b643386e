"""Rhythm classification from raw recordings: filtering, beat detection, heartbeat features,
boosted-tree evaluation and the final submission."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.models import registry, trees
from widetab.models.together import together
from widetab.operators import sampling, signals
from widetab.operators.metrics import micro_f1
from widetab.sources import ingest
from widetab.sources.ingest import RHYTHM
from widetab.sources.sinks import write_csv, write_table
from widetab.storage import materialize, run_dir

SEED = 42
CLASSES = 4


def compacted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recordings with NULL and NaN samples removed, order kept."""
    rows = ingest.feature_rows(spark, table_dir, RHYTHM)
    return rows.select("id", ingest.compact_signal(F.col("features")).alias("signal"))


def detected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Band-passed signals and their peaks, stored once for the later stages."""
    return materialize(signals.filter_and_detect(compacted(spark, table_dir)), spark, "ecg-detected")


def bandpass_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, filtered)``: zero-phase 3–45 Hz FIR band-pass of every compacted recording."""
    return signals.filter_and_detect(compacted(spark, table_dir)).select("id", "filtered")


def detect_beats(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, peaks, beats)``: QRS peak sample positions of every recording."""
    d = signals.filter_and_detect(compacted(spark, table_dir))
    return d.select("id", "peaks", F.size("peaks").alias("beats"))


def beat_templates(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, beat, peak, template)``: 180-sample windows from 0.2 s before to 0.4 s after
    each peak; windows overrunning the recording are dropped."""
    return signals.beat_templates(detected(spark, table_dir))


def heart_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, beat, bpm)``: smoothed instantaneous heart rate within 40–200 bpm."""
    return signals.heart_rate(detected(spark, table_dir))


def template_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, offset, mean, variance)`` of the beat templates at each of the 180 offsets."""
    return signals.template_stats(signals.beat_templates(detected(spark, table_dir)))


def heart_rate_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, rate_mean, rate_variance)`` for every recording; NULL without a rate."""
    d = detected(spark, table_dir)
    return signals.heart_rate_stats(signals.heart_rate(d), d)


def ecg_feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, features[362], has_rate)`` for every recording."""
    return signals.feature_table(compacted(spark, table_dir))


def merge_feature_blocks(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(id, features)``: the rate, template-mean and template-variance blocks joined on id."""
    return signals.merge_blocks(*signals.feature_blocks(detected(spark, table_dir)))


def usable_labelled(spark: SparkSession, table_dir: str, features: DataFrame) -> DataFrame:
    """Labelled recordings with complete features: ``(id, label, features)``."""
    labels = ingest.clean_labels(spark, table_dir, RHYTHM).select("id", F.col("y").alias("label"))
    return features.filter("has_rate").join(labels, "id").select("id", "label", "features")


def _fit(spark, train: DataFrame, rounds: int, weight: str | None = None):
    """Softmax Newton boosting, depth 3, rate 0.1, L2 1, missing-value branches; ``weight``
    names a row-multiplicity column (oversampling copies) when given."""
    data = trees.HistogramData(spark, train, n_bins=32, weight=weight)
    spec = trees.GrowSpec(max_depth=3, handle_missing=True)
    model = trees.fit_boosting(spark, data, rounds, spec, "softmax", classes=CLASSES, learning_rate=0.1, lam=1.0)
    return registry.Fitted("newton_boost", lambda s, rows: trees.predict(s, model, rows, output="class"), model)


def _score(spark, model, rows: DataFrame) -> DataFrame:
    pred = model.predict(spark, rows.select("id", "features")).withColumnRenamed("y", "pred")
    return pred.join(rows.select("id", "label"), "id")


def oversampled_holdout_on(spark, usable: DataFrame, rounds: int, seed: int = SEED) -> DataFrame:
    roles = sampling.quarter_holdout(usable.select("id"), seed)
    rows = usable.join(roles, "id")
    train = rows.filter(F.col("role") == "train").drop("role")
    test = rows.filter(F.col("role") == "test").drop("role")
    copies = sampling.oversample(spark, train.select("id", "label"), "label", seed=0)
    weighted = materialize(train.join(copies.select("id", "copies"), "id"), spark, "ecg-oversampled")
    model = _fit(spark, weighted, rounds, weight="copies")
    scored = micro_f1(_score(spark, model, test), label="label", pred="pred").first()
    train_rows = weighted.agg(F.sum("copies")).first()[0]
    return spark.createDataFrame([(int(train_rows or 0), int(scored["rows"] if scored else 0),
                                   float(scored["micro_f1"]) if scored else None)],
                                 "train_rows bigint, test_rows bigint, micro_f1 double")


def cross_val_on(spark, usable: DataFrame, rounds: int, k: int = 3) -> DataFrame:
    folds = sampling.stratified_kfold(usable.select("id", "label"), k)
    rows = materialize(usable.join(folds.select("id", "fold"), "id"), spark, "ecg-folds")

    def scored(f: int) -> tuple:
        train = rows.filter(F.col("fold") != f).drop("fold")
        test = rows.filter(F.col("fold") == f).drop("fold")
        model = _fit(spark, train, rounds)
        r = micro_f1(_score(spark, model, test), label="label", pred="pred").first()
        return f, int(r["rows"]) if r else 0, float(r["micro_f1"]) if r else None

    out = list(together(spark, {f: partial(scored, f) for f in range(k)}).values())
    return spark.createDataFrame(out, "fold int, rows bigint, micro_f1 double")


def _features(spark, table_dir):
    return materialize(signals.feature_table(compacted(spark, table_dir)), spark, "ecg-features")


def oversampled_holdout(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Quarter holdout of usable labelled recordings; the rest oversampled to balanced classes;
    softmax boosted trees; micro-F1 on the untouched quarter."""
    return oversampled_holdout_on(spark, usable_labelled(spark, table_dir, _features(spark, table_dir)), rounds)


def cross_val_score(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Micro-F1 of the boosted rhythm classifier on three unshuffled class-stratified folds."""
    return cross_val_on(spark, usable_labelled(spark, table_dir, _features(spark, table_dir)), rounds)


def ecg_rhythm_submission(spark: SparkSession, table_dir: str, rounds: int = 100) -> DataFrame:
    """Features → holdout and 3-fold evaluation → refit on all usable rows → predictions for
    every unlabelled recording (missing features follow the learned default branches)."""
    base = run_dir(spark, "ecg_rhythm_submission")
    feats = _features(spark, table_dir)
    write_table(feats, f"{base}/features")
    write_table(feats.filter(~F.col("has_rate")).select("id"), f"{base}/without_rate")
    usable = materialize(usable_labelled(spark, table_dir, feats), spark, "ecg-usable")
    done = together(spark, {"holdout": partial(oversampled_holdout_on, spark, usable, rounds), "folds": partial(cross_val_on, spark, usable, rounds),
                     "model": partial(_fit, spark, usable, rounds)})
    write_table(done["holdout"], f"{base}/holdout_score")
    write_table(done["folds"], f"{base}/fold_scores")
    model = done["model"]
    write_table(micro_f1(_score(spark, model, usable), label="label", pred="pred"), f"{base}/training_score")
    to_predict = feats.join(ingest.labelled_ids_any(spark, table_dir, RHYTHM), "id", "left_anti")
    pred = materialize(model.predict(spark, to_predict.select("id", "features")), spark, "ecg-predictions")
    write_csv(pred, f"{base}/submission.csv")
    return pred
