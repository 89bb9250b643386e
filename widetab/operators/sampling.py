"""Repeatable sampling: shuffles, exact-size holdouts, folds, bootstrap draws, oversampling.

Randomness comes from hashing ``seed:id`` (the first 13 hex digits of an MD5, a 52-bit
integer), never from ``rand()``: the same seed gives the same result however the rows are
partitioned, and a lost executor recomputes exactly the same values.

Exact positions (a permutation 0 … n−1) are computed without a single-partition window:
rows are bucketed by a key that is monotone in the ordering (the hash's leading bits, or id
quantile ranges), each bucket is numbered by its own window task, and a small table of
cumulative bucket counts turns bucket-local numbers into global positions. Bucket counts are
chosen from the row count so every window task stays around a million rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
KEY_BITS = 52


def hash_key(seed, *cols: Column) -> Column:
    """Uniform 52-bit integer from ``seed`` and the given columns."""
    parts = [F.lit(str(seed))] + [c.cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def _bucket_bits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 0
    return min(20, int(math.ceil(math.log2(n / ROWS_PER_BUCKET))))


def positions(df: DataFrame, order: list, bucket: Column, groups: tuple = (), name: str = "position") -> DataFrame:
    """0-based position of each row within ``groups`` by ``order``.

    ``bucket`` must be monotone in ``order`` (a lower bucket holds only lower keys). The
    offset table has one row per (group, bucket). It is joined without a hint: adaptive
    execution broadcasts it when its measured size is small, and otherwise the join reuses
    the (group, bucket) partitioning the ranking window already gave the large side.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_rank = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(w_rank))
    return (
        ranked.join(offsets, [*groups, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def random_positions(df: DataFrame, seed, n: int | None = None, groups: tuple = (),
                     id_col: str = "id", extra_seed: Column | None = None, name: str = "position") -> DataFrame:
    """A uniformly random permutation per group, fixed by ``seed``, as column ``name``."""
    if n is None:
        n = df.count()
    bits = _bucket_bits(n)
    key_cols = [F.col(id_col)] if extra_seed is None else [extra_seed, F.col(id_col)]
    keyed = df.withColumn("_key", hash_key(seed, *key_cols))
    bucket = F.shiftright(F.col("_key"), KEY_BITS - bits) if bits else F.lit(0)
    return positions(keyed, ["_key", id_col], bucket, groups, name).drop("_key")


def id_positions(df: DataFrame, groups: tuple = (), id_col: str = "id", n: int | None = None,
                 name: str = "position") -> DataFrame:
    """Position of each row within ``groups`` by ascending id, via id-quantile buckets."""
    if n is None:
        n = df.count()
    nb = 1 << _bucket_bits(n)
    if nb == 1:
        bucket = F.lit(0)
        return positions(df, [id_col], bucket, groups, name)
    probs = [i / nb for i in range(1, nb)]
    edges = sorted(set(df.stat.approxQuantile(id_col, probs, 0.001)))
    splits = [-float("inf")] + edges + [float("inf")]
    tmp = df.withColumn("_idd", F.col(id_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_idd", outputCol="_b").transform(tmp)
    return positions(bucketed.drop("_idd"), [id_col], F.col("_b").cast("int"), groups, name).drop("_b")


def fold_of(position: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based position when n rows are cut into k consecutive folds, the first
    ``n mod k`` one row larger."""
    q = F.floor(n / F.lit(k))
    r = n - q * F.lit(k)
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1)))
    ).cast("int")


def shuffle_rows(ids: DataFrame, seed=42, n: int | None = None) -> DataFrame:
    """``(id, position)``: a random permutation of the rows, repeatable for a seed."""
    return random_positions(ids.select("id"), seed, n)


def holdout(ids: DataFrame, fraction_rows, seed=42, held: str = "dev", rest: str = "train",
            n: int | None = None) -> DataFrame:
    """``(id, role)`` with exactly ``fraction_rows(n)`` ids in role ``held``."""
    if n is None:
        n = ids.count()
    cut = int(fraction_rows(n))
    p = random_positions(ids, seed, n)
    return p.withColumn("role", F.when(F.col("position") < cut, F.lit(held)).otherwise(F.lit(rest))).drop("position")


def tenth_holdout(ids: DataFrame, seed=42, n: int | None = None) -> DataFrame:
    """Dev is floor(n/10) random ids, train the rest."""
    return holdout(ids, lambda n: n // 10, seed, "dev", "train", n)


def quarter_holdout(ids: DataFrame, seed=42, n: int | None = None) -> DataFrame:
    """Test is ceil(n/4) random ids, train the rest."""
    return holdout(ids, lambda n: -(-n // 4), seed, "test", "train", n)


def kfold(ids: DataFrame, k: int = 10, seed=42, n: int | None = None) -> DataFrame:
    """``(id, fold)``: shuffled rows cut into k folds, larger folds first."""
    if n is None:
        n = ids.count()
    p = random_positions(ids, seed, n)
    return p.withColumn("fold", fold_of(F.col("position"), F.lit(n), k)).drop("position")


def repeated_kfold(ids: DataFrame, iterations: int, k: int = 10, seed=42, n: int | None = None) -> DataFrame:
    """``(iteration, id, fold)``: an independent shuffle into k folds per iteration."""
    if n is None:
        n = ids.count()
    rep = ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration"))
    p = random_positions(rep, seed, n * iterations, groups=("iteration",), extra_seed=F.col("iteration"))
    return p.select("iteration", "id", fold_of(F.col("position"), F.lit(n), k).alias("fold"))


def rotating_splits(folds: DataFrame, k: int = 10) -> DataFrame:
    """``(split, id, fold, role)``: test is fold f, dev fold (f+1) mod k, train the rest."""
    s = folds.select("id", "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("split"))
    role = (
        F.when(F.col("fold") == F.col("split"), F.lit("test"))
        .when(F.col("fold") == F.pmod(F.col("split") + 1, F.lit(k)), F.lit("dev"))
        .otherwise(F.lit("train"))
    )
    return s.select("split", "id", "fold", role.alias("role"))


def repeated_holdouts(ids: DataFrame, repetitions: int = 5, seed=42, n: int | None = None) -> DataFrame:
    """``(repetition, id, role)``: independent random test quarters."""
    if n is None:
        n = ids.count()
    cut = -(-n // 4)
    rep = ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(repetitions - 1))).alias("repetition"))
    p = random_positions(rep, seed, n * repetitions, groups=("repetition",), extra_seed=F.col("repetition"))
    role = F.when(F.col("position") < cut, F.lit("test")).otherwise(F.lit("train"))
    return p.select(F.col("repetition").cast("int"), "id", role.alias("role"))


def _draws(spark: SparkSession, per_group: list, seed, salt: str) -> DataFrame:
    """``(group, draw_pos)``: ``count`` uniform draws from 0 … size−1 for each (group, count, size)."""
    frames = []
    for g, count, size in per_group:
        if count <= 0 or size <= 0:
            continue
        d = spark.range(count).select(
            F.lit(g).alias("group"),
            F.pmod(hash_key(f"{seed}:{salt}:{g}", F.col("id")), F.lit(size)).alias("draw_pos"),
        )
        frames.append(d)
    if not frames:
        return spark.createDataFrame([], "group long, draw_pos long")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bootstrap_holdout(spark: SparkSession, ids: DataFrame, members: int = 50, seed=42,
                      n: int | None = None) -> DataFrame:
    """``(member, id, role, copies)``: dev is floor(n/10) draws with replacement per member,
    train is every id that member never drew, once."""
    if n is None:
        n = ids.count()
    p = random_positions(ids, seed, n)
    draws_n = n // 10
    total = members * draws_n
    draws = spark.range(total).select(
        (F.col("id") / F.lit(max(draws_n, 1))).cast("int").alias("member"),
        F.pmod(hash_key(f"{seed}:bootstrap", F.col("id")), F.lit(n)).alias("position"),
    )
    dev = (
        draws.join(p, "position")
        .groupBy("member", "id")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .withColumn("role", F.lit("dev"))
    )
    everyone = ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member"))
    train = (
        everyone.join(dev.select("member", "id"), ["member", "id"], "left_anti")
        .withColumn("role", F.lit("train"))
        .withColumn("copies", F.lit(1))
    )
    return dev.select("member", "id", "role", "copies").unionByName(train.select("member", "id", "role", "copies"))


def stratified_kfold(rows: DataFrame, k: int = 3, label: str = "label") -> DataFrame:
    """``(id, label, fold)``: per class, rows in id order cut into k consecutive runs."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    p = id_positions(rows, groups=(label,))
    return (
        p.join(F.broadcast(counts), label)
        .withColumn("fold", fold_of(F.col("position"), F.col("_nc"), k))
        .select("id", label, "fold")
    )


def oversample(spark: SparkSession, rows: DataFrame, label: str = "label", seed=0) -> DataFrame:
    """``(id, label, copies)``: each class topped up to the largest by uniform draws with
    replacement from its own rows; every row is kept once."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.select("id", label, F.lit(1).alias("copies"))
    top = max(counts.values())
    p = random_positions(rows.select("id", label), seed, sum(counts.values()), groups=(label,))
    draws = _draws(spark, [(c, top - m, m) for c, m in counts.items()], seed, "oversample")
    drawn = (
        draws.groupBy(F.col("group").alias(label), F.col("draw_pos").alias("position"))
        .agg(F.count(F.lit(1)).alias("_extra"))
    )
    return (
        p.join(drawn, [label, "position"], "left")
        .select("id", label, (F.lit(1) + F.coalesce(F.col("_extra"), F.lit(0))).cast("int").alias("copies"))
    )


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (for fitting on drawn samples)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("_copy")
