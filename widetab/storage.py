"""Where jobs keep intermediate and output tables.

Every job writes below the shared folder that the cluster names in ``spark.checkpoint.dir``;
a machine-local temporary folder would vanish with an executor. Each run gets its own
sub-folder, so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Folders named by this process, which it may remove again.
_NAMED: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared storage root of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    path = f"{work_dir(spark)}/widetab/{job}-{uuid.uuid4().hex[:12]}"
    _NAMED.add(path)
    return path


@contextmanager
def recorded() -> Iterator[set[str]]:
    """The folders that are named inside the block, known once it ends."""
    before, inside = set(_NAMED), set()
    yield inside
    inside |= _NAMED - before


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_dir`` named in this process; any other path is left alone."""
    if path in _NAMED:
        _NAMED.remove(path)
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared storage root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")


def materialize(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Used to cut lineage between stages of iterative jobs and to share one computed input
    between several actions without recomputing it.
    """
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
