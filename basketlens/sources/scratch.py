"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives Spark
accurate size statistics for broadcast decisions.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from basketlens.sources.files import Folder, escape_glob_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors, deleted no later than application exit."""
    return f"{_step_folder.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so long-running jobs do not accumulate it."""
    with Folder(spark, _get_scratch_root(spark)).temporary("step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, avoiding recomputation on reuse."""
    return _write(rows, new_scratch_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, and delete its intermediate tables and shuffle files."""
    folder = new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with short_lived_scratch(spark):
            return _write(build(), folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. They must not be read again."""
    for table in tables:
        parent, _, name = _materialized_paths.pop(table).rpartition("/")
        Folder(table.sparkSession, parent).remove_temporary(name)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(folder))
    _materialized_paths[table] = folder
    return table


def _get_scratch_root(spark: SparkSession) -> str:
    return _get_application_folder(
        spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
    )


@cache
def _get_application_folder(context: SparkContext, shared: str | None) -> str:
    parent = shared or context.getCheckpointDir()
    if parent is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        parent = tempfile.gettempdir()
    return Folder(SparkSession.active(), parent).create_temporary("basketlens")
