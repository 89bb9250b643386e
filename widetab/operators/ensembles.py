"""Combining and scoring the stored outputs of ensemble training runs.

Inputs are the long prediction table ``(run_id, member, split, id, probability)`` and the
training log ``(run_id, member, epoch, dev_score, …)``. Vote and average are computed in the
same aggregation (one shuffle on ``(run_id, id)``); cumulative scores use windows partitioned
by run and class whose size is bounded by the member count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widetab.functions.columns import argmax, has_nan, nan_to_null
from widetab.operators.metrics import clipped_log_loss

CLASSES = (0, 1, 2)
CLASS_WEIGHTS = {0: 6.0, 1: 1.0, 2: 6.0}


def member_classes(predictions: DataFrame) -> DataFrame:
    """``(run_id, member, split, id, y)`` with y the argmax class; identical rows once."""
    return predictions.dropDuplicates(["run_id", "member", "split", "id"]).select(
        "run_id", "member", "split", "id", argmax(F.col("probability")).alias("y")
    )


def diverged_members(predictions: DataFrame) -> DataFrame:
    """``(run_id, member)`` of members with a NaN probability anywhere in their run."""
    return predictions.filter(has_nan(F.col("probability"))).select("run_id", "member").distinct()


def kept(predictions: DataFrame) -> DataFrame:
    """Prediction rows of members that never produced a NaN in any split of their run.

    Apply it before filtering a split. The diverged-member table is bounded by the number of
    (run, member) pairs, so it is broadcast.
    """
    return predictions.join(F.broadcast(diverged_members(predictions)), ["run_id", "member"], "left_anti")


def vote_and_average(predictions: DataFrame, split: str = "test", k: int = 3) -> DataFrame:
    """Per (run_id, id): majority vote and mean-probability class over kept members.

    Columns: run_id, id, vote_y, votes, voters, p0 … p{k-1}, avg_y. Repeated identical rows
    count once; ties go to the lowest class.
    """
    # one shuffle on (run_id, id) serves both the copy removal and the vote: a hash
    # partitioning on a subset of the grouping keys satisfies both groupings, and a run's
    # rows spread over its many ids, so the largest run is not one task
    rows = (kept(predictions).filter(F.col("split") == split)
            .repartition("run_id", "id")
            .dropDuplicates(["run_id", "member", "split", "id"]))
    rows = rows.withColumn("_y", argmax(F.col("probability")))
    aggs = [F.count(F.lit(1)).alias("voters")]
    aggs += [F.count(F.when(F.col("_y") == c, F.lit(1))).alias(f"_v{c}") for c in range(k)]
    aggs += [F.avg(F.col("probability")[c]).alias(f"p{c}") for c in range(k)]
    g = rows.groupBy("run_id", "id").agg(*aggs)
    votes = F.array(*[F.col(f"_v{c}") for c in range(k)])
    means = F.array(*[F.col(f"p{c}") for c in range(k)])
    return g.select(
        "run_id",
        "id",
        argmax(votes).alias("vote_y"),
        F.array_max(votes).alias("votes"),
        "voters",
        *[F.col(f"p{c}") for c in range(k)],
        argmax(means).alias("avg_y"),
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """Per run and kept member: test ``samples``, the share where it agrees with the vote, and how often all members agree."""
    classes = member_classes(kept(predictions).filter(F.col("split") == "test"))
    votes = vote_and_average(predictions).select("run_id", "id", "vote_y", (F.col("votes") == F.col("voters")).cast("double").alias("all_agree"))
    members = classes.join(votes, ["run_id", "id"]).groupBy("run_id", "member").agg(
        F.count(F.lit(1)).alias("samples"), F.avg((F.col("y") == F.col("vote_y")).cast("double")).alias("vote_agreement"))
    return members.join(votes.groupBy("run_id").agg(F.avg("all_agree").alias("unanimous")), "run_id")


def label_suspects(predictions: DataFrame, labels: DataFrame, k: int = 3) -> DataFrame:
    """Per labelled id that kept members held out: how many did, how many contradict the label, and what they favour."""
    rows = kept(predictions).filter(F.col("split") == "dev").dropDuplicates(["run_id", "member", "id"])
    rows = rows.select("id", "probability", argmax(F.col("probability")).alias("found")).join(labels.select("id", F.col("y").alias("label")), "id")
    found = rows.groupBy("id", "label").agg(
        F.count(F.lit(1)).alias("held_out"), F.count_if(F.col("found") != F.col("label")).alias("contradicted"),
        F.array(*(F.count_if(F.col("found") == c).cast("double") for c in range(k))).alias("votes"),
        F.avg(F.get("probability", F.col("label"))).alias("label_probability"))
    return found.select("id", "label", "held_out", "contradicted", argmax(F.col("votes")).alias("favoured"), "label_probability")


def disagreement(combined: DataFrame, k: int = 3) -> DataFrame:
    """Per run: samples, disagreements between vote and average, class counts of each."""
    aggs = [
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("vote_y") != F.col("avg_y"), F.lit(1))).alias("disagree"),
    ]
    aggs += [F.count(F.when(F.col("vote_y") == c, F.lit(1))).alias(f"vote_{c}") for c in range(k)]
    aggs += [F.count(F.when(F.col("avg_y") == c, F.lit(1))).alias(f"avg_{c}") for c in range(k)]
    return combined.groupBy("run_id").agg(*aggs)


def prediction_matrix(predictions: DataFrame, run_id: int, members: int) -> DataFrame:
    """One run's test classes as ``(id, classes array<int>)`` in member order.

    Each id's group holds at most one row per member, so it is bounded by the ensemble size.
    """
    rows = member_classes(predictions.filter((F.col("run_id") == run_id) & (F.col("split") == "test")))
    g = rows.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("member", "y"))).alias("_m"))
    classes = F.transform(F.sequence(F.lit(0), F.lit(members - 1)), lambda i: F.element_at(F.col("_m"), i))
    return g.select("id", classes.cast("array<int>").alias("classes"))


def log_lines(epoch_scores: DataFrame) -> DataFrame:
    """Training-log lines with repeats collapsed and skipped evaluations removed."""
    return (
        epoch_scores.dropDuplicates(["run_id", "member", "epoch"])
        .select("run_id", "member", "epoch", nan_to_null(F.col("dev_score")).alias("dev_score"))
        .filter(F.col("dev_score").isNotNull())
    )


def best_epoch(epoch_scores: DataFrame) -> DataFrame:
    """Per (run_id, member): the earliest epoch with the member's highest dev score, if > 0.

    Walking epochs upward with a running best from 0, the last strict improvement is the
    earliest epoch reaching the maximum, so one ``max`` over (score, −epoch) finds it.
    """
    g = log_lines(epoch_scores).groupBy("run_id", "member").agg(
        F.max(F.struct(F.col("dev_score"), (-F.col("epoch")).alias("neg_epoch"))).alias("_b")
    )
    return g.filter(F.col("_b.dev_score") > 0).select(
        "run_id", "member", (-F.col("_b.neg_epoch")).cast("int").alias("epoch"), F.col("_b.dev_score").alias("dev_score")
    )


def best_member(best: DataFrame) -> DataFrame:
    """Per run: the member with the highest best score, the lowest member on ties."""
    g = best.groupBy("run_id").agg(
        F.max(F.struct(F.col("dev_score"), (-F.col("member")).alias("neg_member"), F.col("epoch"))).alias("_b"),
        F.count(F.lit(1)).alias("members_scored"),
    )
    return g.select(
        "run_id",
        (-F.col("_b.neg_member")).cast("int").alias("member"),
        F.col("_b.epoch").alias("epoch"),
        F.col("_b.dev_score").alias("dev_score"),
        "members_scored",
    )


def labelled_dev_rows(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Kept members' dev rows (every stored draw) with the true class and argmax class."""
    dev = kept(predictions).filter(F.col("split") == "dev")
    return dev.join(labels.select("id", F.col("y").alias("label")), "id").select(
        "run_id", "member", "id", "label", "probability", argmax(F.col("probability")).alias("pred")
    )


def cumulative_dev_score(predictions: DataFrame, labels: DataFrame, classes: tuple = CLASSES) -> DataFrame:
    """Per (run_id, member i): balanced accuracy of the pooled dev rows of kept members 0 … i."""
    rows = labelled_dev_rows(predictions, labels)
    per = rows.groupBy("run_id", "member", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == F.col("pred"), F.lit(1))).alias("hit")
    )
    members = kept(predictions).select("run_id", "member").distinct()
    grid = members.withColumn("label", F.explode(F.array(*[F.lit(c) for c in classes])))
    full = grid.join(per, ["run_id", "member", "label"], "left").fillna(0, ["n", "hit"])
    w = Window.partitionBy("run_id", "label").orderBy("member").rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select(
        "run_id", "member", "label",
        F.sum("n").over(w).alias("cn"), F.sum("hit").over(w).alias("ch"),
    )
    return cum.groupBy("run_id", "member").agg(
        F.sum("cn").cast("long").alias("rows"),
        F.avg(F.when(F.col("cn") > 0, F.col("ch") / F.col("cn"))).alias("score"),
    )


def member_cross_entropy(predictions: DataFrame, labels: DataFrame, weights: dict = CLASS_WEIGHTS) -> DataFrame:
    """Per kept member: mean clipped log loss of the true class, plain and class-weighted."""
    rows = labelled_dev_rows(predictions, labels)
    loss = clipped_log_loss(F.col("probability")[F.col("label")])
    w = F.lit(None).cast("double")
    for c, v in weights.items():
        w = F.when(F.col("label") == c, F.lit(float(v))).otherwise(w)
    return rows.groupBy("run_id", "member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("cross_entropy"),
        F.avg(w * loss).alias("weighted_cross_entropy"),
    )
