"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

# Folders created and owned by this run, keyed by parent. Only these may be deleted.
_own_folders: dict[str, set[str]] = defaultdict(set)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each Parquet file at `path`, a folder or a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = {
        status.getPath().toString(): status for status in fs.listStatus(hadoop_path)
    }
    return {
        file: status.getLen() for file, status in statuses.items() if is_data_file(file)
    }


def is_data_file(path: str) -> bool:
    return path.endswith(".parquet")


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch folder just created by this run for deletion on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    make_folder(spark, parent(target))
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def allocate_folder(parent_dir: str) -> str:
    """Return a unique path under `parent_dir` and register it as owned by this run."""
    folder = f"{parent_dir}/{uuid.uuid4().hex}"
    _own_folders[parent_dir].add(folder)
    return folder


def list_owned_folders(parent_dir: str) -> list[str]:
    return list(_own_folders.get(parent_dir, ()))


def mark_permanent(paths: Iterable[str]) -> None:
    """Release ownership of the folders containing these paths, so that cleanup skips them."""
    for folder in _with_ancestors(paths):
        _own_folders.get(parent(folder), set()).discard(folder)


def remove_owned_folders(
    spark: SparkSession, folders: Iterable[str], needed: Iterable[str] = ()
) -> None:
    """Delete the `folders` owned by this run, preserving any `needed` paths inside them."""
    needed = set(needed)
    protected_paths = _with_ancestors(needed)

    def prune(path: str) -> None:
        if path not in protected_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            _own_folders.get(parent(path), set()).discard(path)
        elif path not in needed:
            for name in list_names(spark, path):
                prune(f"{path}/{name}")

    for folder in folders:
        if folder in _own_folders.get(parent(folder), ()):
            prune(folder)


def _with_ancestors(paths: Iterable[str]) -> set[str]:
    found: set[str] = set()
    for path in paths:
        while path and path not in found:
            found.add(path)
            path = parent(path)
    return found


def digest(text: str) -> str:
    """Return a short hash of `text` that is safe to use in paths and SQL."""
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint an input from the names, sizes and modification times of its files.

    A folder may hold any number of files, so Spark aggregates their metadata. A single file needs
    no Spark job.
    """
    signatures, folders = [], []
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if fs.isFile(hadoop_path):
            status = fs.getFileStatus(hadoop_path)
            signatures.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        else:
            folders.append(path)
    if folders:
        listing = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
        checksum = listing.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        signatures.append(tuple(*checksum.collect()))
    return digest(str(signatures))
