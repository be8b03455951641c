"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallbook.sources import files

T = TypeVar("T")

STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A long-running stream would otherwise retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Streaming state never expires in these jobs, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write accepted and rejected rows with concurrent writers to avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    **ROCKSDB_STATE_SETTINGS,
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_CONCURRENT_JOBS = 10

_folder_locks: dict[str, threading.Lock] = {}
_application_roots: dict[str, str] = {}
_root_lock = threading.Lock()
# Per session and config key: the original value, followed by each active override in order.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results.

    Cluster configuration and `settings` take precedence over `SQL_DEFAULTS`.
    """
    builder = SparkSession.builder.appName("stallbook")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration.

    Contexts in different threads may exit in any order; the last one restores the original values.
    """
    with ExitStack() as stack:
        for key, value in changes.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stallbook-")
        files.remove_at_exit(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
        return shared_folder(spark)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_application_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def application_folder(spark: SparkSession, purpose: str, source: str) -> Iterator[str]:
    """Yield this application's shared working directory for `source`, holding its thread lock."""
    work_dir = f"{_application_root(spark)}/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
    with _folder_locks.setdefault(work_dir, threading.Lock()):
        yield work_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage and clean up the upstream shuffle files.

    Unlike a checkpoint, the result is compressed, supports column pruning and provides size
    statistics to the optimizer.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialize like `stored`, bucketed by `key` so joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=scratch_folder(spark, purpose),
            compression="zstd",
        )
    # Bucketing requires a catalog table. The files and DataFrame remain valid after it is dropped.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors' Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with application_folder(spark, "code", package_dir.name) as work_dir:
        archive_path = f"{work_dir}/{package_dir.name}-workers.zip"
        # If the package is not a directory, it was imported from an already submitted archive.
        if not package_dir.is_dir() or files.exists(spark, archive_path):
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        files.create(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values_by_token = _overrides.setdefault((spark, key), {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            del values_by_token[token]
            *earlier_values, latest_value = values_by_token.values()
            if not earlier_values:
                del _overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def _application_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _root_lock:
        if app_id not in _application_roots:
            root = f"{shared_folder(spark)}/stallbook-{uuid.uuid4().hex}"
            files.make_folder(spark, root)
            files.remove_at_exit(spark, root)
            _application_roots[app_id] = root
        return _application_roots[app_id]
