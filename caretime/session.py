"""Spark session configuration, shared scratch storage and execution helpers."""

import os
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caretime.sources.files import ScratchFolder

_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ESTIMATED_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_scoped_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "short_lived", default=None
)

_config_lock = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def configure(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> dict[str, str | None]:
    """Tune the session and return the previous values. Query results are unaffected.

    Settings already set on the session are preserved, except for the broadcast threshold.
    Spark's size estimates ignore ``explode``, so years of daily rows appear as small as their
    source calendar text. Static auto-broadcast is therefore disabled, and its threshold is
    applied to the runtime sizes measured by adaptive query execution (AQE) instead.
    """
    settings = {**_DEFAULTS, **(more or {})}
    settings[_MEASURED_BROADCAST_LIMIT] = spark.conf.get(_ESTIMATED_BROADCAST_LIMIT)
    if _is_local(spark):
        settings[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
        # In local mode, listing month partitions on the driver is faster than launching a job.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1000"
    changes = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    if _MEASURED_BROADCAST_LIMIT in changes:
        changes[_ESTIMATED_BROADCAST_LIMIT] = "-1"
    previous_settings = {key: spark.conf.get(key, None) for key in changes}
    _apply_settings(spark, changes)
    return previous_settings


@contextmanager
def tuned(spark: SparkSession, more: Mapping[str, str] | None = None) -> Iterator[None]:
    """Apply ``configure`` temporarily, restoring settings when the last overlapping scope exits."""
    with _config_lock:
        _original_settings[spark] = configure(spark, more) | _original_settings.get(
            spark, {}
        )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _config_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """A new folder inside the shared folder that ``spark.checkpoint.dir`` points to."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = os.path.join(tempfile.gettempdir(), "caretime")
    return ScratchFolder(spark, base_dir, label)


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, by default in the same session.

    This truncates lineage and is resilient to executor loss. The files are deleted when the
    enclosing ``short_lived_copies`` block exits, or at application exit if there is none.
    """
    spark = read_with or rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    with tuned(rows.sparkSession):
        rows.write.parquet(folder.location)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def short_lived_copies() -> Iterator[Context]:
    """Delete the block's ``materialize`` output on exit so long jobs do not accumulate files.

    Yields the outer context. Data materialized through its ``run`` method outlives the block.
    """
    scoped_folders: list[ScratchFolder] = []
    outer_context = copy_context()
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield outer_context
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def task_count(spark: SparkSession) -> int:
    """Return a wide stage's task count: the shuffle partition count, but at least one per core."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def task_count_for(rows: DataFrame) -> int:
    """Return the larger of ``task_count`` and the tasks needed to scan the input files."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    return max(
        task_count(rows.sparkSession),
        -(-known_bytes // sql_conf.filesMaxPartitionBytes()),
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin to balance tasks before a step that multiplies the row count."""
    return rows.repartition(task_count_for(rows))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
