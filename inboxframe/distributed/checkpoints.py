"""Store intermediate results in the shared checkpoint directory so they survive executor loss.

Under ``inboxframe/`` in that directory, ``scratch/`` holds temporary data that is deleted when
the session ends. ``results/`` holds the output of jobs run without an output directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from inboxframe.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="inboxframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_result_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a result that persists after the session ends."""
    return f"{get_checkpoint_dir(spark)}/inboxframe/results/{label}-{uuid.uuid4().hex}"


@cache
def session_scratch(spark: SparkSession) -> str:
    """Return this session's scratch directory, which is deleted when the process exits."""
    path = f"{get_checkpoint_dir(spark)}/inboxframe/scratch/{uuid.uuid4().hex}"
    Folder(spark, path).create_until_exit()
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path tied to the active ``scratch_scope``, or else the session."""
    return f"{_SCOPE.get() or session_scratch(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block when it exits."""
    path = new_scratch_path(spark, "scope")
    token = _SCOPE.set(path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        Folder(spark, path).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet to get accurate size statistics and column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
