"""Heartbeat features from single-lead recordings.

Per recording, a zero-phase FIR band-pass (3–45 Hz) and a QRS detector run in NumPy inside
``mapInPandas`` (a recording is one row, at most 60 s × 300 Hz, so every task's memory is
bounded by its batch; results leave it a few recordings at a time). The table of features is computed in the same pass. Its parts are also there
as plain Spark jobs on the detected beats: templates are array slices around each peak, exploded to
one row per (recording, beat, offset); heart rates come from a ``lag`` window per recording;
statistics are grouped aggregates. Windows and groups are keyed by recording, so none grows with
the number of recordings.

Detector (after Hamilton 2002, simplified): the band-passed signal is differentiated,
rectified and averaged over 80 ms; peaks of that envelope at least 200 ms apart are accepted
when they exceed an adaptive threshold between running signal and noise peak levels; each
accepted peak is then moved to the largest band-passed sample within 50 ms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATE = 300
BEFORE = 0.2       # template seconds before the peak
AFTER = 0.4        # template seconds after the peak
MIN_BPM, MAX_BPM = 40.0, 200.0
RECORDINGS = 32    # filtered at a time


def fir_bandpass(rate: float = RATE, low: float = 3.0, high: float = 45.0, order: float = 0.3) -> np.ndarray:
    """Hamming-windowed sinc band-pass with about ``order · rate`` taps (odd)."""
    n = int(order * rate)
    if n % 2 == 0:
        n += 1
    m = np.arange(n) - (n - 1) / 2.0

    def lowpass(fc):
        return 2.0 * fc / rate * np.sinc(2.0 * fc / rate * m)

    h = (lowpass(high) - lowpass(low)) * np.hamming(n)
    f0 = (low + high) / 2.0
    gain = np.abs(np.sum(h * np.exp(-2j * np.pi * f0 / rate * np.arange(n))))
    return h / gain if gain > 0 else h


def zero_phase(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Filter forwards and backwards (no phase shift); edges reflect the signal."""
    if len(x) == 0:
        return x
    pad = min(len(h), len(x) - 1) if len(x) > 1 else 0
    xp = np.concatenate([2 * x[0] - x[pad:0:-1], x, 2 * x[-1] - x[-2:-pad - 2:-1]]) if pad > 0 else x
    middle = slice((len(h) - 1) // 2, (len(h) - 1) // 2 + len(xp))  # also right where the filter is the longer one
    y = np.convolve(xp, h)[middle]
    y = np.convolve(y[::-1], h)[middle][::-1]
    return y[pad:pad + len(x)] if pad > 0 else y


def detect_peaks(filtered: np.ndarray, rate: float = RATE) -> np.ndarray:
    """QRS peak sample indices of a band-passed recording (see module notes)."""
    n = len(filtered)
    if n < int(0.5 * rate) or np.ptp(filtered) == 0:
        return np.zeros(0, dtype=np.int64)
    env = np.abs(np.diff(filtered, prepend=filtered[0]))
    w = max(1, int(0.08 * rate))
    env = np.convolve(env, np.ones(w) / w, mode="same")
    refractory = int(0.2 * rate)
    is_max = np.r_[False, (env[1:-1] > env[:-2]) & (env[1:-1] >= env[2:]), False]
    cands = np.flatnonzero(is_max)
    first = env[: min(n, int(2 * rate))]
    spk, npk = 0.5 * float(first.max()), 0.0
    peaks = []
    for c in cands:
        th = npk + 0.45 * (spk - npk)
        if env[c] > th and (not peaks or c - peaks[-1] >= refractory):
            peaks.append(c)
            spk = 0.875 * spk + 0.125 * env[c]
        elif env[c] > th and peaks and env[c] > env[peaks[-1]]:
            peaks[-1] = c
        else:
            npk = 0.875 * npk + 0.125 * env[c]
    tol = int(0.05 * rate)
    out = []
    for p in peaks:
        a, b = max(0, p - tol), min(n, p + tol + 1)
        q = a + int(np.argmax(filtered[a:b]))
        if not out or q != out[-1]:
            out.append(q)
    return np.asarray(out, dtype=np.int64)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, a few recordings at a time, so that a task never holds the results of a whole batch."""
    for pdf in batches:
        for start in range(0, len(pdf), RECORDINGS):
            yield pdf.iloc[start:start + RECORDINGS]


def filter_and_detect(signals: DataFrame, rate: float = RATE) -> DataFrame:
    """``(id, filtered array<double>, peaks array<int>)`` from ``(id, signal)`` compacted signals."""
    h = fir_bandpass(rate)

    def run(it):
        for pdf in _portions(it):
            filt, peaks = [], []
            for s in pdf["signal"].values:
                x = np.asarray(s, dtype=np.float64) if s is not None else np.zeros(0)
                y = zero_phase(x, h) if len(x) > 1 else x
                filt.append(y)
                peaks.append(detect_peaks(y, rate).astype(np.int32))
            yield pd.DataFrame({"id": pdf["id"], "filtered": filt, "peaks": peaks})

    return signals.select("id", "signal").mapInPandas(run, "id long, filtered array<double>, peaks array<int>")


def template_bounds(rate: float = RATE) -> tuple[int, int]:
    return int(round(BEFORE * rate)), int(round(AFTER * rate))


def kept_peaks(filtered: Column, peaks: Column, rate: float = RATE) -> Column:
    """Peaks whose template window fits inside the recording."""
    before, after = template_bounds(rate)
    return F.filter(peaks, lambda p: (p >= before) & (p + after <= F.size(filtered)))


def beat_templates(detected: DataFrame, rate: float = RATE) -> DataFrame:
    """``(id, beat, peak, template array<double>)`` for every kept peak."""
    before, after = template_bounds(rate)
    kept = detected.select("id", "filtered", kept_peaks(F.col("filtered"), F.col("peaks"), rate).alias("kp"))
    beats = kept.select("id", "filtered", F.posexplode("kp").alias("beat", "peak"))
    return beats.select("id", "beat", "peak",
                        F.slice("filtered", F.col("peak") - before + 1, before + after).alias("template"))


def heart_rate(detected: DataFrame, rate: float = RATE) -> DataFrame:
    """``(id, beat, bpm)``: 60·rate / Δpeak over kept peaks, within 40–200 bpm, then a
    three-point moving average in beat order."""
    kept = detected.select("id", F.posexplode(kept_peaks(F.col("filtered"), F.col("peaks"), rate)).alias("beat", "peak"))
    w = Window.partitionBy("id").orderBy("beat")
    inst = kept.withColumn("bpm", F.lit(60.0 * rate) / (F.col("peak") - F.lag("peak").over(w)))
    inst = inst.filter(F.col("bpm").isNotNull() & (F.col("bpm") >= MIN_BPM) & (F.col("bpm") <= MAX_BPM))
    smooth = Window.partitionBy("id").orderBy("beat").rowsBetween(-1, 1)
    return inst.select("id", "beat", F.avg("bpm").over(smooth).alias("bpm"))


def template_stats(templates: DataFrame) -> DataFrame:
    """``(id, offset, mean, variance)`` across beats at every template offset (population)."""
    cells = templates.select("id", F.posexplode("template").alias("offset", "x"))
    return cells.groupBy("id", "offset").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("variance"))


def ordered_array(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Per key, the values as an array in ``order`` (groups bounded by the template length)."""
    return df.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda s: s[value]).alias(name)
    )


def heart_rate_stats(rates: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, rate_mean, rate_variance)`` for every id; NULL when it has no rate."""
    s = rates.groupBy("id").agg(F.avg("bpm").alias("rate_mean"), F.var_pop("bpm").alias("rate_variance"))
    return ids.select("id").join(s, "id", "left")


def feature_blocks(detected: DataFrame, rate: float = RATE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feature blocks: (id, rate stats), (id, template means), (id, template variances)."""
    ts = template_stats(beat_templates(detected, rate))
    means = ordered_array(ts, "id", "offset", "mean", "template_mean")
    variances = ordered_array(ts, "id", "offset", "variance", "template_variance")
    rates = heart_rate(detected, rate).groupBy("id").agg(
        F.avg("bpm").alias("rate_mean"), F.var_pop("bpm").alias("rate_variance"))
    return rates, means, variances


def merge_blocks(rates: DataFrame, means: DataFrame, variances: DataFrame) -> DataFrame:
    """Inner join of the blocks on id, concatenated in the order rate, means, variances."""
    j = rates.join(means, "id").join(variances, "id")
    return j.select("id", F.concat(F.array("rate_mean", "rate_variance"), "template_mean",
                                   "template_variance").alias("features"))


def heartbeat_features(filtered: np.ndarray, peaks: np.ndarray, rate: float = RATE) -> np.ndarray | None:
    """Rate mean and variance, template means and template variances of one recording; None without a usable rate."""
    before, after = template_bounds(rate)
    kept = peaks[(peaks >= before) & (peaks + after <= len(filtered))]
    if len(kept) < 2:
        return None
    bpm = 60.0 * rate / np.diff(kept)
    bpm = bpm[(bpm >= MIN_BPM) & (bpm <= MAX_BPM)]
    if not len(bpm):
        return None
    smooth = np.convolve(bpm, np.ones(3), "full")[1:-1] / np.convolve(np.ones(len(bpm)), np.ones(3), "full")[1:-1]
    templates = filtered[kept[:, None] + np.arange(-before, after)]
    return np.concatenate([[smooth.mean(), smooth.var()], templates.mean(0), templates.var(0)])


def feature_table(signals: DataFrame, rate: float = RATE) -> DataFrame:
    """``(id, features array<double>, has_rate)`` for every compacted recording in ``(id, signal)``: 2 + 2·180 values,
    all NULL when the recording has no usable rate or template.

    A recording is filtered, searched for beats and summarised where it is read, so nothing is shuffled. The values are
    those of ``merge_blocks``.
    """
    h, width = fir_bandpass(rate), 2 + 2 * sum(template_bounds(rate))

    def run(it):
        for pdf in _portions(it):
            found = []
            for s in pdf["signal"].values:
                x = np.asarray(s, dtype=np.float64) if s is not None else np.zeros(0)
                y = zero_phase(x, h) if len(x) > 1 else x
                found.append(heartbeat_features(y, detect_peaks(y, rate), rate))
            yield pd.DataFrame({"id": pdf["id"], "features": [[None] * width if f is None else f for f in found],
                                "has_rate": [f is not None for f in found]})

    return signals.select("id", "signal").mapInPandas(run, "id long, features array<double>, has_rate boolean")
