"""Per-feature statistics over a feature array, and the fitted transforms built on them.

Statistics are computed with one ``posexplode`` + ``groupBy(pos)``: the partial aggregate runs
map-side, so each task shuffles at most one row per feature, whatever the row count. The
fitted result is model-sized (a few numbers per feature); it is collected once and applied to
any rows as literal per-element expressions, which keeps the transform inside the JVM.

Transforms are fitted on one set of rows (the labelled, or training, rows) and applied
unchanged to others, so rows to predict never influence the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetab.functions.columns import sql_array


def exploded(df: DataFrame, features: str = "features", keep: tuple = ()) -> DataFrame:
    """One row per (row, feature position): ``pos int, x double`` plus ``keep`` columns."""
    return df.select(*keep, F.posexplode(features).alias("pos", "x"))


def feature_moments(df: DataFrame, features: str = "features", width: int | None = None) -> "Moments":
    """Count, mean, population variance, min, max and max |x| of every feature, NULLs skipped."""
    agg = (
        exploded(df, features)
        .groupBy("pos")
        .agg(
            F.count("x").alias("n"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("var"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
            F.max(F.abs("x")).alias("maxabs"),
        )
        .collect()
    )
    if width is None:
        width = (max(r["pos"] for r in agg) + 1) if agg else 0
    out = {k: np.full(width, np.nan) for k in ("mean", "var", "min", "max", "maxabs")}
    n = np.zeros(width, dtype=np.int64)
    for r in agg:
        p = r["pos"]
        n[p] = r["n"]
        for k in out:
            if r[k] is not None:
                out[k][p] = r[k]
    return Moments(n=n, **out)


@dataclass
class Moments:
    n: np.ndarray
    mean: np.ndarray
    var: np.ndarray
    min: np.ndarray
    max: np.ndarray
    maxabs: np.ndarray

    @property
    def width(self) -> int:
        return len(self.n)

    @property
    def present(self) -> np.ndarray:
        """Positions with at least one present value."""
        return np.flatnonzero(self.n > 0)


def array_width(df: DataFrame, features: str = "features") -> int:
    """Largest array length (one small aggregate)."""
    w = df.agg(F.max(F.size(features))).first()[0]
    return int(w or 0)


def affine(features: str, positions, fill=None, shift=None, scale=None, width: int | None = None) -> Column:
    """``array((coalesce(x_j, fill_j) - shift_j) / scale_j for j in positions)``.

    Any of fill, shift and scale may be None. NULL stays NULL when there is no fill, and a
    NaN statistic (a feature never seen at fit time) gives NULL. The statistics are literal
    arrays (constant-folded once) applied by a lambda, so the plan stays small for any width.
    """
    positions = [int(j) for j in positions]
    if not positions:
        return F.expr("CAST(array() AS array<double>)")
    base = f"`{features}`"
    contiguous = positions == list(range(len(positions)))
    if not contiguous or (width is not None and width != len(positions)):
        base = f"transform({sql_int_array(positions)}, j -> {base}[j])"
    e = "x"
    if fill is not None:
        e = f"coalesce({e}, {sql_array(fill)}[i])"
    if shift is not None:
        e = f"({e} - {sql_array(shift)}[i])"
    if scale is not None:
        e = f"({e} / {sql_array(scale)}[i])"
    return F.expr(f"transform({base}, (x, i) -> {e})")


def sql_int_array(values) -> str:
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"


@dataclass
class MeanImputer:
    """Fills gaps with the fitted mean; features never present at fit time are dropped."""
    positions: np.ndarray
    means: np.ndarray
    width: int

    @classmethod
    def fit(cls, df: DataFrame, features: str = "features", width: int | None = None) -> "MeanImputer":
        m = feature_moments(df, features, width)
        keep = m.present
        return cls(positions=keep, means=m.mean[keep], width=m.width)

    def column(self, features: str = "features") -> Column:
        return affine(features, self.positions, fill=self.means, width=self.width)

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn(features, self.column(features))


@dataclass
class StandardScaler:
    """``(x - mean) / σ`` with population σ, σ = 0 replaced by 1. Fitted on complete arrays."""
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: str = "features", width: int | None = None) -> "StandardScaler":
        m = feature_moments(df, features, width)
        sd = np.sqrt(np.nan_to_num(m.var, nan=0.0))
        sd = np.where(sd == 0.0, 1.0, sd)
        return cls(mean=np.nan_to_num(m.mean, nan=0.0), scale=sd)

    def column(self, features: str = "features") -> Column:
        return affine(features, range(len(self.mean)), shift=self.mean, scale=self.scale, width=len(self.mean))

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn(features, self.column(features))


@dataclass
class FillAndStandardize:
    """Mean filling followed by standardisation, fitted in one pass.

    After filling with the mean, a column's mean is unchanged and its population variance is
    ``var_present · n_present / n_rows``, so both steps need one set of moments.
    """
    positions: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    width: int

    @classmethod
    def fit(cls, df: DataFrame, features: str = "features", width: int | None = None,
            rows: int | None = None, keep_empty: bool = False) -> "FillAndStandardize":
        """Fit on ``df``; features never present are dropped unless ``keep_empty`` (then NULL)."""
        m = feature_moments(df, features, width)
        if rows is None:
            rows = df.count()
        keep = np.arange(m.width) if keep_empty else m.present
        var_filled = np.nan_to_num(m.var[keep], nan=0.0) * m.n[keep] / max(rows, 1)
        sd = np.sqrt(var_filled)
        sd = np.where(sd == 0.0, 1.0, sd)
        return cls(positions=keep, mean=m.mean[keep], scale=sd, width=m.width)

    def column(self, features: str = "features") -> Column:
        return affine(features, self.positions, fill=self.mean, shift=self.mean, scale=self.scale, width=self.width)

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn(features, self.column(features))


@dataclass
class MeanMaxAbsScaler:
    """``(x - mean) / max|x|`` over present values; max|x| = 0 or no value gives 1 (and mean 0)."""
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: str = "features", width: int | None = None) -> "MeanMaxAbsScaler":
        m = feature_moments(df, features, width)
        a = np.nan_to_num(m.maxabs, nan=0.0)
        empty = (m.n == 0) | (a == 0.0)
        mean = np.where(empty, 0.0, np.nan_to_num(m.mean, nan=0.0))
        scale = np.where(empty, 1.0, a)
        return cls(mean=mean, scale=scale)

    def column(self, features: str = "features", fill_after: float | None = None) -> Column:
        c = affine(features, range(len(self.mean)), shift=self.mean, scale=self.scale, width=len(self.mean))
        if fill_after is not None:
            c = F.transform(c, lambda x: F.coalesce(x, F.lit(float(fill_after))))
        return c

    def transform(self, df: DataFrame, features: str = "features", fill_after: float | None = None) -> DataFrame:
        return df.withColumn(features, self.column(features, fill_after))


def feature_target_correlation(df: DataFrame, features: str = "features", target: str = "y") -> DataFrame:
    """Pearson r of every feature with the target over rows where that feature is present.

    Columns: ``feature int, n long, r double``. r is NULL when fewer than two rows remain or
    either variance is zero. Uses the regression moments, which are exact zero for a constant
    column instead of dividing by zero.
    """
    g = (
        exploded(df, features, keep=(target,))
        .groupBy("pos")
        .agg(
            F.count("x").alias("n"),
            F.regr_sxy(F.col(target), F.col("x")).alias("sxy"),
            F.regr_sxx(F.col(target), F.col("x")).alias("sxx"),
            F.regr_syy(F.col(target), F.col("x")).alias("syy"),
        )
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    # least/greatest skip NULL arguments, so the clamp sits inside the defined branch
    raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return g.select(F.col("pos").cast("int").alias("feature"), F.col("n").cast("long").alias("n"), r.alias("r"))


def equal_width_histograms(df: DataFrame, features: str = "features", bins: int = 10) -> DataFrame:
    """Ten-bin (by default) equal-width counts of every feature between its min and max.

    Columns: ``feature, bin, lo, hi, count``. The maximum lands in the last bin; a constant
    feature puts every value in bin 0. The range table has one row per feature, so joining it
    back is a broadcast of bounded size.
    """
    cells = exploded(df, features).filter(F.col("x").isNotNull())
    ranges = cells.groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return binned_counts(cells, ranges, ["pos"], bins).select(
        F.col("pos").cast("int").alias("feature"), "bin", "lo", "hi", "count"
    )


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of x in [lo, hi]; the maximum goes to the last bin, constant ranges to 0."""
    w = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((x - lo) / w), F.lit(bins - 1)).cast("int")
    # least() skips NULL arguments: a missing value must stay without a bin
    return F.when(x.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(0)).otherwise(b)


def binned_counts(cells: DataFrame, ranges: DataFrame, keys: list, bins: int, extra: tuple = ()) -> DataFrame:
    with_range = cells.join(F.broadcast(ranges), keys)
    return (
        with_range.withColumn("bin", bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins))
        .groupBy(*keys, *extra, "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("count"))
    )
