"""Intermediate tables, stored in the cluster's shared checkpoint directory.

These tables survive executor loss. Each application creates and uses its own subdirectory.
A table is deleted when its enclosing `stage_scratch` scope exits, or on application exit if there
is none. This library only ever deletes its own tables and checkpoints.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from somasift.errors import ConfigError
from somasift.sources.paths import SharedPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of active `freeing_shuffles` contexts for each session where they enabled the setting.
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


class _StageResources(ExitStack):
    """Resources to release when a `stage_scratch` scope exits. The directory is created lazily."""

    def __init__(self) -> None:
        super().__init__()
        self._lock = threading.Lock()
        self._folder: SharedPath | None = None

    def folder(self, spark: SparkSession) -> SharedPath:
        with self._lock:
            self._folder = self._folder or self.enter_context(working_folder(spark))
        return self._folder


# Active scopes, outermost first. `map_jobs` propagates them to its threads.
_stage_stack: ContextVar[tuple[_StageResources, ...]] = ContextVar("stages", default=())


@contextmanager
def stage_scratch() -> Iterator[None]:
    """Delete the tables and checkpoints created in this scope on exit, including on error.

    Can also be used as a decorator. Data that must outlive the scope has to be published, or
    written to the `scratch_folder` that was active before entering it.
    """
    with _StageResources() as stage:
        token = _stage_stack.set((*_stage_stack.get(), stage))
        try:
            yield
        finally:
            _stage_stack.reset(token)


def stage_cached(compute: Callable[[Any], Any]) -> property:
    """Like `cached_property`, for values that may depend on scratch tables.

    A cached value is visible only in the `stage_scratch` scope that computed it and nested scopes.
    """

    @wraps(compute)
    def getter(instance: Any) -> Any:
        cached_values = vars(instance).setdefault("_stage_cached", {})
        stages = _stage_stack.get()
        for depth in range(len(stages) + 1):
            if (compute, stages[:depth]) in cached_values:
                return cached_values[compute, stages[:depth]]
        return cached_values.setdefault((compute, stages), compute(instance))

    return property(getter)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise ConfigError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")


def scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return (
        _application_folder(spark, get_checkpoint_dir(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> SharedPath:
    """Return the innermost `stage_scratch` directory, falling back to the application's."""
    stages = _stage_stack.get()
    return (
        stages[-1].folder(spark)
        if stages
        else _application_folder(spark, get_checkpoint_dir(spark))
    )


def working_folder(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Return a context manager for a new scratch directory that is deleted on exit."""
    parent = _application_folder(spark, get_checkpoint_dir(spark))
    return parent.temporary_child(f"work-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Write `rows` to Parquet under `folder` (default: `scratch_folder`) and read it back.

    This truncates the lineage like `checkpoint()`. Parquet also enables column pruning downstream
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = str((folder or scratch_folder(spark)) / f"table-{uuid.uuid4().hex}")
    # Dictionary encoding would double the write time of a table that is read only a few times.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    The setting is session-wide, so it stays enabled until the last thread exits its context.
    """
    with _cleanup_lock:
        owns_conf = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if owns_conf:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve the partitioning and the row order within partitions."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(scratch_path(rows.sparkSession, "checkpoints")))
    checkpointed_df = rows.checkpoint()
    if stages := _stage_stack.get():
        checkpoint_data = getattr(
            sc._jvm, "org.apache.spark.rdd.ReliableRDDCheckpointData"
        )
        rdd_id = checkpointed_df._jdf.queryExecution().analyzed().rdd().id()
        stages[-1].callback(checkpoint_data.cleanCheckpoint, sc._jsc.sc(), rdd_id)
    return checkpointed_df


@cache
def _application_folder(spark: SparkSession, parent: str) -> SharedPath:
    return SharedPath(spark, parent).make_temporary_child(
        f"somasift-{uuid.uuid4().hex}"
    )
