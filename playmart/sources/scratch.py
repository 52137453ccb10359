"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can read that folder, so a job survives the loss of any of them.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its :func:`scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "playmart")
    folder.remove_at_exit()
    _scope.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this block. Intended for long-running jobs."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream reads column pruning and size statistics."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Cheaper than :func:`materialize` for narrow rows that are read in full."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    return df.checkpoint()
