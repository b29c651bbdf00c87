"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chronoloom.files import escape_glob, resolve_hadoop_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronoloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    created_dirs = _scoped_dirs.get()
    if created_dirs is None:
        file_system.deleteOnExit(path)
    else:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            file_system, path = resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space and read it back, computing it once and truncating its lineage.

    Parquet is used rather than a row-based checkpoint because it allows column pruning downstream
    and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_dir))
