"""Materialize intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from voyagemart.runtime.files import ManagedFolder
from voyagemart.runtime.session import is_local_mode

# Computes a DataFrame once and returns the stored result: ``checkpoint``, ``materialize`` or ``Scratch.keep``.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voyagemart-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike a checkpoint, this gives the planner accurate size statistics."""
    return Scratch(rows.sparkSession).keep(rows)


class Scratch(ManagedFolder):
    """A private directory of Parquet tables under the checkpoint directory, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        super().__init__(spark, get_checkpoint_dir(spark), prefix)
        self.spark = spark

    def keep(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, overwriting any table with the same name."""
        path = f"{self.path}/{name or uuid4().hex}"
        rows.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.drop()
