"""Save the fitted networks with their preprocessing, and predict from them in another session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.functions.columns import argmax
from widetab.models.members import as_member, predict_members
from widetab.plans import classifiers, regressors
from widetab.sources import ingest
from widetab.sources.ingest import CLASSIFICATION, REGRESSION, Task
from widetab.sources.sinks import write_table
from widetab.storage import run_dir


def predict_saved(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``(id, y)`` for raw ``(id, features)`` by the network stored at ``path``; classes as 0.0, 1.0 and so on."""
    return _predict(spark.read.parquet(path), rows)


def _predict(networks: DataFrame, rows: DataFrame) -> DataFrame:
    out = F.col("probability")
    return predict_members(networks, rows).select("id", F.when(F.size(out) > 1, argmax(out).cast("double")).otherwise(out[0]).alias("y"))


def saved_network_predictions(spark: SparkSession, table_dir: str, epochs: int = 100, regressor_epochs: int = 10, units: int = 1024) -> DataFrame:
    """``(network, id, y_saved, y_loaded)`` for every row to predict: predictions made before saving and after loading.

    The second ones come from a new session that knows only where the network and the raw features are stored.
    """
    base = run_dir(spark, "saved_networks")
    net, scaler = regressors.fit_mlp(spark, table_dir, regressor_epochs)
    fitted: list[tuple[str, Task, DataFrame]] = [
        ("classifier", CLASSIFICATION, classifiers.train_dropout_network(spark, table_dir, epochs, units=units).networks),
        ("regressor", REGRESSION, as_member(spark, net, scaler.mean, scaler.scale)),
    ]
    fresh = spark.newSession()
    compared = []
    for name, task, networks in fitted:
        write_table(_predict(networks, ingest.prediction_rows(spark, table_dir, task)), f"{base}/{name}/saved")
        write_table(networks, f"{base}/{name}/network")
        write_table(predict_saved(fresh, f"{base}/{name}/network", ingest.prediction_rows(fresh, table_dir, task)), f"{base}/{name}/loaded")
        saved, loaded = (spark.read.parquet(f"{base}/{name}/{when}").withColumnRenamed("y", f"y_{when}") for when in ("saved", "loaded"))
        compared.append(saved.join(loaded, "id").select(F.lit(name).alias("network"), "id", "y_saved", "y_loaded"))
    return compared[0].unionByName(compared[1])
