"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as stored Parquet, and decides on all of them: poor texts
go, then exact copies, then near copies; sources are brought to their weights by repeating or thinning documents; what
is left is packed into sequences.

A stage's result has to be written before the next stage begins: that one first removes the tables which its predecessor
stored on the way, so disk holds the working tables of one stage at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from widetab.llm import exact_dedup, mixing, near_dedup, packing, quality
from widetab.llm.tables import read
from widetab.storage import discard, materialize, recorded

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_working_tables: set[str] = set()


def stage(function: Stage) -> Stage:
    """``function``, removing the working tables of the stage before it."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _working_tables:
            discard(spark, _working_tables.pop())
        with recorded() as stored:
            result = function(spark, docs, sf_dir)
        _working_tables.update(stored)
        return result

    return run_stage


@stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, read(spark, sf_dir, "labels"))


@stage
def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


@stage
def keep_first_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.repeated(docs)


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(packing.sized(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_first_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = materialize(function(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
