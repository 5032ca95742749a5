"""Spark session setup, code distribution to executors and concurrent actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column slows down plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from `spark-submit`."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def register_modules_by_value(*modules: ModuleType) -> None:
    """Register modules for pickling by value, so executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all before raising the first error."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
