"""Jobs over stored ensemble outputs: member classes, votes, averages, training-log summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.operators import ensembles as ens
from widetab.operators.metrics import classification_report
from widetab.sources.sinks import write_csv
from widetab.sources.tables import read_table
from widetab.storage import run_dir

DEFAULT_RUN = 40017


def _predictions(spark, table_dir):
    return read_table(spark, table_dir, "member_predictions")


def _valid_labels(spark, table_dir):
    """Three-class labels with repeats once and NULL or out-of-range classes dropped."""
    t = read_table(spark, table_dir, "cls_targets")
    return t.filter(F.col("y").isin(0, 1, 2)).select("id", "y").dropDuplicates(["id"])


def argmax_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each stored member probability vector turned into a class (NULL when it holds NaN)."""
    return ens.member_classes(_predictions(spark, table_dir))


def majority_vote(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and sample to predict, the class most kept members predict."""
    v = ens.vote_and_average(_predictions(spark, table_dir))
    return v.select("run_id", "id", F.col("vote_y").alias("y"), F.col("votes").cast("long"), F.col("voters").cast("long"))


def average_probabilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and sample to predict, the mean probability vector and its class."""
    v = ens.vote_and_average(_predictions(spark, table_dir))
    return v.select("run_id", "id", "p0", "p1", "p2", F.col("avg_y").alias("y"))


def vote_average_disagreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: how often vote and average disagree, and the class counts of each."""
    return ens.disagreement(ens.vote_and_average(_predictions(spark, table_dir)))


def member_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, how often all members predict the same class, and how often each agrees with the run's vote."""
    return ens.agreement(_predictions(spark, table_dir))


def label_suspects(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often networks that never trained on a labelled sample contradict its label, to find labels worth checking."""
    return ens.label_suspects(_predictions(spark, table_dir), _valid_labels(spark, table_dir))


def _members_of(spark, table_dir, run_id):
    row = read_table(spark, table_dir, "ensemble_runs").filter(F.col("run_id") == run_id).select("members").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in ensemble_runs")
    return int(row["members"])


def prediction_matrix(spark: SparkSession, table_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """One run's test classes laid out per sample, one element per member."""
    return ens.prediction_matrix(_predictions(spark, table_dir), run_id, _members_of(spark, table_dir, run_id))


def best_epoch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per member of each run, the earliest epoch with its highest dev score above zero."""
    return ens.best_epoch(read_table(spark, table_dir, "epoch_scores"))


def best_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, the member with the highest best-epoch score."""
    return ens.best_member(best_epoch(spark, table_dir))


def cumulative_dev_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and member i, balanced accuracy of the pooled dev rows of members 0 … i."""
    return ens.cumulative_dev_score(_predictions(spark, table_dir), _valid_labels(spark, table_dir))


def member_dev_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per member: class recalls, macro recall, balanced accuracy and micro-F1 on its dev rows."""
    rows = ens.labelled_dev_rows(_predictions(spark, table_dir), _valid_labels(spark, table_dir))
    r = classification_report(rows, ("run_id", "member"))
    return r.select("run_id", "member", "rows", "recall_0", "recall_1", "recall_2",
                    "macro_recall", "balanced_accuracy", "micro_f1")


def fold_score_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: mean of per-member dev balanced accuracy, and the pooled balanced accuracy."""
    rows = ens.labelled_dev_rows(_predictions(spark, table_dir), _valid_labels(spark, table_dir))
    per_member = classification_report(rows, ("run_id", "member")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("members"), F.avg("balanced_accuracy").alias("mean_score")
    )
    pooled = classification_report(rows, ("run_id",)).select("run_id", F.col("balanced_accuracy").alias("pooled_score"))
    return per_member.join(pooled, "run_id").select(
        "run_id", F.col("members").cast("long"), "mean_score", "pooled_score"
    )


def member_cross_entropy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per member: plain and class-weighted cross-entropy of its dev probabilities."""
    return ens.member_cross_entropy(_predictions(spark, table_dir), _valid_labels(spark, table_dir))


def run_config_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training log by run configuration: members scored and their mean and best dev score."""
    runs = read_table(spark, table_dir, "ensemble_runs")
    best = ens.best_epoch(read_table(spark, table_dir, "epoch_scores")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("members_scored"),
        F.avg("dev_score").alias("mean_best"),
        F.max("dev_score").alias("top_best"),
    )
    return runs.join(best, "run_id", "left").select(
        "run_id", "method", "dropout1", "dropout2", "dropout3", "learning_rate",
        F.col("members").alias("members_planned"),
        F.coalesce(F.col("members_scored"), F.lit(0)).cast("long").alias("members_scored"),
        "mean_best", "top_best",
    )


def ensemble_vote_export(spark: SparkSession, table_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Vote and average submissions of one stored run, written as two CSV files."""
    runs = read_table(spark, table_dir, "ensemble_runs").filter(F.col("run_id") == run_id).first()
    preds = _predictions(spark, table_dir).filter(F.col("run_id") == run_id)
    v = ens.vote_and_average(preds)
    vote = v.select("id", F.col("vote_y").alias("y"))
    avg = v.select("id", F.col("avg_y").alias("y"))
    tag = f"run_{run_id}"
    if runs is not None:
        tag = (f"{runs['method']}_{runs['dropout1']}_{runs['dropout2']}_{runs['dropout3']}"
               f"_lr_{runs['learning_rate']:f}_members_{runs['members']}")
    base = run_dir(spark, "ensemble_vote_export")
    write_csv(vote, f"{base}/{tag}_vote.csv")
    write_csv(avg, f"{base}/{tag}_average.csv")

    def read(path):
        return spark.read.option("header", True).schema("id long, y int").csv(path)

    return (
        read(f"{base}/{tag}_vote.csv").select(F.lit("vote").alias("combination"), "id", "y")
        .unionByName(read(f"{base}/{tag}_average.csv").select(F.lit("average").alias("combination"), "id", "y"))
    )
