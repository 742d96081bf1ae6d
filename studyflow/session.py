"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

Store = Callable[[DataFrame], DataFrame]
"""A function that computes a DataFrame once and returns a scan of it, like :func:`materialize`."""

MAX_CONCURRENT_ACTIONS = 8

STARTUP_SETTINGS = {
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feeds compress about 10x, so base broadcast decisions on the uncompressed size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Payloads are costly to decode, so even a small split or shuffle partition is worth a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, which wide tables can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches use off-heap memory and are copied several times in transit to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The scratch directory of each ``materialize`` result. Only these DataFrames can be released.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The DataFrames materialized by this thread within the current ``materialize_job``.
_JOB_MATERIALIZATIONS: ContextVar[list[DataFrame]] = ContextVar("job_copies")


def build_session(app_name: str = "studyflow") -> SparkSession:
    """Return a session with a persistent Hive catalog, so that tables are available across runs."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_defaults(builder.enableHiveSupport().getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any that the user has set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _add_package_to_worker_path(spark)
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is shared by all executors and deleted on application exit.

    It is created under ``spark.checkpoint.dir``. Only a local session may leave that unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="studyflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = sc._jvm.org.apache.hadoop.fs.Path(
        checkpoint_dir, f"studyflow-{label}-{uuid.uuid4().hex}"
    )
    file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


@contextmanager
def temporary_scratch_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from :func:`create_scratch_dir` and delete it when the block exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        _delete_scratch(spark, scratch_dir)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch space and return a scan of the result.

    The result survives executor loss. Unlike a checkpoint it also has accurate size statistics, so
    downstream joins are not planned from estimates whose errors compound with every iteration.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "rows")
    with _enable_shuffle_cleanup(spark):
        rows.write.mode("append").parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _JOB_MATERIALIZATIONS.get([]).append(materialized_df)
    return materialized_df


def materialize_job(job: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``job`` and release its intermediate materializations.

    Intermediates are released even if the job fails. DataFrames materialized before the job, or by
    other threads, are unaffected.
    """
    materialized_dfs: list[DataFrame] = []
    token = _JOB_MATERIALIZATIONS.set(materialized_dfs)
    try:
        materialize(job())
        return materialized_dfs.pop()
    finally:
        _JOB_MATERIALIZATIONS.reset(token)
        release(*materialized_dfs)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` the rows for the duration of a ``with`` block."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def release(*copies: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed; ignore other DataFrames."""
    for df in copies:
        if scratch_dir := _MATERIALIZED_PATHS.pop(df, None):
            _delete_scratch(df.sparkSession, scratch_dir)


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently; raise the first failure after all finish."""
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the user has already configured it.

    Spark otherwise keeps shuffle files until garbage collection, so they accumulate across steps.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def _delete_scratch(spark: SparkSession, scratch_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package even when it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
