"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every change to a new subfolder. A numbered manifest lists the paths that make up each
table, and publishing creates the next manifest, a single small file. A job that fails midway
therefore leaves no changes visible to readers. A store supports one writer at a time.

A table declared `by_month` is partitioned into `ym=<year and month>` subfolders on each write, so
readers can prune partitions and a change touches only the affected months.
"""

from __future__ import annotations

import json
import logging
import re
import threading
from collections import defaultdict
from collections.abc import (
    Callable,
    Collection,
    Container,
    Iterable,
    Iterator,
    Sequence,
)
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from stallbook.functions.clock import year_month
from stallbook.operators.joins import is_broadcastable, null_safe_filter_join
from stallbook.schema import REASON, Table
from stallbook.session import settings, run_concurrently
from stallbook.sources import files

SMALL_FILE_BYTES = 32 << 20

Months = Container[int | None]
"""Month partition values such as 202311. None selects rows with a null timestamp."""

# Target file size for compaction, as a multiple of the small-file threshold.
_MERGED_SIZE = 4
# The data is mostly ids, which the default codec barely compresses.
_CODEC = "zstd"
# Rows take several times their on-disk size in memory, so use small splits for tasks that sort.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}

_log = logging.getLogger(__name__)


class _TableEntry(NamedTuple):
    types: dict[str, str]
    paths: list[str]
    by_month: str | None = None


class Store:
    """A snapshot of the tables at `root` as of a published version, by default the latest.

    Changes made through this object are visible only to its own reads until `publish`. `notes`
    holds small metadata values published with the tables, such as which input they contain.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.version = self._latest_version() if version is None else version
        self._drafts: list[str] = []
        self._extending = threading.Lock()
        self._load()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def paths(self, name: str, months: Months | None = None) -> list[str]:
        """Return the folders and files that make up a table, optionally pruned to `months`."""
        entry = self._tables[name]
        if months is None or not entry.by_month:
            return list(entry.paths)
        return [path for path in entry.paths if _parse_partition_month(path) in months]

    def file_sizes(self, name: str) -> dict[str, int]:
        listings = (
            files.data_file_sizes(self.spark, path) for path in self.paths(name)
        )
        return {file: size for listing in listings for file, size in listing.items()}

    def read(
        self, name: str, since: Store | None = None, months: Months | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to `months` or rows appended after snapshot `since`."""
        old_paths = (
            set(since.paths(name)) if since is not None and name in since else set()
        )
        return self._scan(
            name, [path for path in self.paths(name, months) if path not in old_paths]
        )

    def extends(self, snapshot: Store, name: str) -> bool:
        """Return whether the table existed in `snapshot` and has only been appended to since."""
        return name in snapshot and set(snapshot.paths(name)) <= set(self.paths(name))

    def at(self, version: int | None = None) -> Store:
        """Open a separate snapshot of a published version, by default this store's base version."""
        return Store(
            self.spark, self.root, self.version if version is None else version
        )

    def branch(self, root: str) -> Store:
        """Create a shallow clone at `root` that shares this store's files and copies no data."""
        branch = Store(self.spark, root, version=0)
        branch.adopt(self, self._tables)
        branch.publish(**self.notes)
        return branch

    def create(self, *tables: Table) -> None:
        """Create empty tables with the declared schemas, skipping any that already exist."""
        for table in tables:
            types = {field.name: field.type for field in table.fields}
            self._tables.setdefault(table.name, _TableEntry(types, [], table.by_month))

    def adopt(self, source: Store, names: Iterable[str]) -> None:
        """Shallow-clone these tables from `source`. Neither store deletes the shared files."""
        for name in names:
            self._tables[name] = source._tables[name]
            files.mark_permanent(self.paths(name))

    def clear(self, *names: str) -> None:
        """Truncate these tables. Earlier versions keep their rows."""
        for name in names:
            self._tables[name] = self._tables[name]._replace(paths=[])

    def replace(self, name: str, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the table with `df`. Set `arranged` if `df` is already partitioned by time."""
        by_month = self._tables[name].by_month if name in self else None
        paths = self._write(name, df, by_month, arranged)
        self._tables[name] = _TableEntry(dict(df.dtypes), paths, by_month)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df`, creating the table if needed, and return the rows as written."""
        self._require_types(name, dict(df.dtypes))
        paths = self._write(name, df, self._tables[name].by_month)
        self._extend(name, paths)
        return self._scan(name, paths)

    def append_screened(
        self, name: str, rejects_table: str, screened: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Append valid rows to `name` and rejected rows to `rejects_table` in a single pass.

        Returns the valid rows. Set `arranged` if the input is already partitioned by time.
        """
        types = dict(screened.dtypes)
        self._require_types(
            name, {column: types[column] for column in types if column != REASON}
        )
        self._require_types(rejects_table, types)
        flagged = screened.selectExpr("*", f"{REASON} IS NOT NULL AS refused")
        valid_paths = []
        for path in self._write(
            name, flagged, self._tables[name].by_month, arranged, screened=True
        ):
            if re.search("/refused=true(/[^/]*)?$", path):
                files.move(
                    self.spark, path, rejects_path := self._new_folder(rejects_table)
                )
                self._extend(rejects_table, [rejects_path])
            else:
                valid_paths.append(path)
        self._extend(name, valid_paths)
        return self._scan(name, valid_paths)

    def rewrite(
        self,
        name: str,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        months: Months | None = None,
        arranged: bool = False,
    ) -> None:
        """Rewrite files with a row matching `row_filter`, applying `transform` to all their rows.

        Set `arranged` if `transform` keeps each row in the same month and Spark partition.
        """
        if not self.paths(name, months):
            return
        matched = row_filter(
            self.read(name, months=months).select("*", "_metadata.file_path")
        )
        # Safe to collect: Spark has already listed all of these files to plan the scan.
        uris = matched.select("file_path").distinct().collect()
        if affected_files := {
            files.qualify_path(self.spark, unquote(uri)) for (uri,) in uris
        }:
            transformed = transform(self._scan(name, sorted(affected_files)))
            new_paths = self._write(
                name, transformed, self._tables[name].by_month, arranged
            )
            self._swap(name, affected_files, new_paths)

    def delete(self, name: str, keys: DataFrame, months: Months | None = None) -> None:
        """Delete the rows that match `keys`, rewriting only the files that contain a match."""
        can_broadcast = is_broadcastable(keys)
        keys = broadcast(keys) if can_broadcast else keys
        self.rewrite(
            name,
            lambda df: null_safe_filter_join(df, keys),
            lambda df: null_safe_filter_join(df, keys, "left_anti"),
            months,
            arranged=can_broadcast,
        )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same key. `df` must be unique on `key`."""
        self._require_types(name, dict(df.dtypes))
        paths = self._write(name, df, self._tables[name].by_month)
        self.delete(name, self._scan(name, paths).select(*key))
        self._extend(name, paths)

    def compact(self, name: str, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files under `small_file_bytes` until each month has at most one.

        Larger files are left untouched. Each task concatenates files from a single month, so no
        shuffle or sort is needed.
        """

        def merge_files(sizes: dict[str, int]) -> str:
            folder = self._new_folder(name)
            if self._tables[name].by_month:
                folder += "/" + files.parent(min(sizes)).rpartition("/")[2]
            num_files = sum(sizes.values()) // (_MERGED_SIZE * small_file_bytes) or 1
            _write_parquet(self._scan(name, sorted(sizes)).coalesce(num_files), folder)
            return folder

        while file_groups := self._small_files(name, small_file_bytes).values():
            merged = run_concurrently(
                self.spark, [partial(merge_files, sizes) for sizes in file_groups]
            )
            self._swap(name, {file for sizes in file_groups for file in sizes}, merged)

    @contextmanager
    def scratch(
        self, df: DataFrame, partition_by: str | None = None
    ) -> Iterator[DataFrame]:
        """Materialize `df` as a temporary table for the duration of the `with` block.

        Unlike with a checkpoint, Spark knows its actual size and broadcasts it if it is small.
        """
        folder = files.allocate_folder(f"{self.root}/_scratch")
        try:
            df.write.parquet(folder, partitionBy=partition_by, compression=_CODEC)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            files.remove_owned_folders(self.spark, [folder])

    def publish(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another writer has published in the meantime."""
        tables = {name: entry._asdict() for name, entry in self._tables.items()}
        manifest = json.dumps({"notes": self.notes | notes, "tables": tables}, indent=1)
        files.create_text(self.spark, self._manifest(self.version + 1), manifest)
        self.notes |= notes
        self.version += 1
        self._drafts = []
        _log.info("Published version %d of %s %s", self.version, self.root, notes or "")

    def discard(self) -> None:
        """Roll back unpublished changes and delete the files written for them."""
        self._load()
        files.remove_owned_folders(self.spark, self._drafts)
        self._drafts = []

    def expire(self, *names: str, versions: int = 1) -> None:
        """Delete these tables' files that none of the latest `versions` snapshots references.

        Only files written by this run are deleted, and never those shared with a branch.
        """
        retained = [
            self,
            *map(self.at, range(self.version, max(self.version - versions, 0), -1)),
        ]
        for name in names:
            live_paths = [
                path
                for store in retained
                if name in store
                for path in store.paths(name)
            ]
            files.remove_owned_folders(
                self.spark, files.list_owned_folders(f"{self.root}/{name}"), live_paths
            )

    def drop(self, *names: str) -> None:
        """Publish a version without these tables, and `expire` their files."""
        for name in names:
            self._tables.pop(name, None)
        self.publish()
        self.expire(*names)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        latest, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def _load(self) -> None:
        manifest = {"notes": {}, "tables": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(self.spark, self._manifest(self.version))
            )
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables = {
            name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
        }

    def _require_types(self, name: str, types: dict[str, str]) -> None:
        expected = self._tables.setdefault(name, _TableEntry(types, [])).types
        mismatched = {
            column: dtype
            for column, dtype in expected.items()
            if types.get(column) != dtype
        }
        if mismatched:
            raise TypeError(f"Rows for {name} must have the columns {mismatched}")

    def _extend(self, name: str, paths: Sequence[str]) -> None:
        with self._extending:
            self._tables[name] = self._tables[name]._replace(
                paths=[*self.paths(name), *paths]
            )

    def _swap(
        self, name: str, old_files: Collection[str], new_paths: Sequence[str]
    ) -> None:
        """Replace `old_files` with `new_paths`, expanding only affected folders into file lists."""
        affected_folders = set(map(files.parent, old_files))
        paths = [
            entry
            for path in self.paths(name)
            for entry in (
                files.data_file_sizes(self.spark, path)
                if path in affected_folders
                else [path]
            )
            if entry not in old_files
        ]
        self._tables[name] = self._tables[name]._replace(paths=[*paths, *new_paths])

    def _small_files(
        self, name: str, small_file_bytes: int
    ) -> dict[int, dict[str, int]]:
        """Return the small files' sizes for each month that has several. Key 0 means no month."""
        sizes_by_month: dict[int, dict[str, int]] = defaultdict(dict)
        for file, size in self.file_sizes(name).items():
            if size < small_file_bytes:
                sizes_by_month[_parse_partition_month(file) or 0][file] = size
        return {
            month: sizes for month, sizes in sizes_by_month.items() if len(sizes) > 1
        }

    def _new_folder(self, name: str) -> str:
        self._drafts.append(folder := files.allocate_folder(f"{self.root}/{name}"))
        return folder

    def _write(
        self,
        name: str,
        df: DataFrame,
        by_month: str | None,
        arranged: bool = False,
        screened: bool = False,
    ) -> list[str]:
        """Write `df` to a new folder and return the leaf folders that contain the data files."""
        partition_cols = ["refused"] if screened else []
        if by_month:
            month = year_month(by_month)
            df = df.withColumn(
                "ym", when(~col("refused"), month) if screened else month
            )
            partition_cols.append("ym")
            # Rebalancing coalesces small months into one task and splits skewed ones across many.
            df = df if arranged else df.hint("rebalance", "ym")
            df = df.sortWithinPartitions(*partition_cols, by_month)
        paths = [self._new_folder(name)]
        with settings(self.spark, _SMALL_SPLITS if by_month and arranged else {}):
            _write_parquet(df, paths[0], partition_cols)
        for _ in partition_cols:
            paths = [
                f"{p}/{part}"
                for p in paths
                for part in sorted(files.list_names(self.spark, p))
            ]
        return paths

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        types = self._tables[name].types.items()
        if not paths:
            nulls = [f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in types]
            return self.spark.range(0).selectExpr(*nulls).filter("false")
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in types)
        return self.spark.read.schema(schema).parquet(*paths)


def distinct_months(df: DataFrame, time_col: str) -> set[int | None]:
    """Return the distinct months in `time_col` as yyyyMM integers."""
    return {month for (month,) in df.select(year_month(time_col)).distinct().collect()}


def _write_parquet(
    df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(folder, partitionBy=partition_cols or None, compression=_CODEC)


def _parse_partition_month(path: str) -> int | None:
    match = re.search(r"/ym=(-?\d+)(/[^/]*)?$", path)
    return int(match[1]) if match else None
