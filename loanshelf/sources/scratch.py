"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanshelf.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanshelf-"))
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a directory in shared storage for output with no explicit path. It is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit, so they don't accumulate in a long-running service."""
    scratch_dir = temporary_folder(spark)
    token = _current_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet also supports column pruning
    downstream and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = _current_scope.get() or temporary_folder(spark)
    path = f"{scratch_dir}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint in shared storage. Faster than ``materialize`` for narrow rows with a known count."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
