"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails midway loses
data. Here every write goes to a new directory, and a small manifest, committed last, lists the directories that
make up the table. A failed job leaves the previous version readable, and nothing is ever deleted::

    <table>/_data/write=<id>/<partition column>=<value>/part-*.parquet
    <table>/_manifests/00000001.json

Parquet readers ignore directories that start with an underscore, so an external tool pointed at the table root finds
no data rather than a mix of stale and current rows. Pass it the paths from `StoredTable.folders` instead.

A table supports one writer at a time. Use a low-cardinality partition column to keep the manifest small.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgebook.session import cut_lineage
from pledgebook.sinks.files import CommitLog, Folder

# A partition value as a string. None represents the null partition, or the whole of an unpartitioned table.
Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SOURCE_TABLE = "source table"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for five years of monthly partitions. Beyond that, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64
_running_writes: Counter = Counter()
_running_writes_lock = threading.Lock()


class Load(NamedTuple):
    """Identifies a batch of changes for idempotent writes. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    edition: int = 0
    partition_by: str | None = None
    schema: dict = field(default_factory=dict)
    folders: dict[str, Partition] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A snapshot of the table at `path`, taken at construction and updated by commits made through this instance.

    `partition_by` only applies to a new table. An existing table keeps its partition column.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/_data"
        self._editions = CommitLog(spark, f"{self.path}/_manifests")
        self._manifest = self._manifest_of(self._editions.latest())
        self.partition_by = (
            self._manifest.partition_by if self.exists() else partition_by
        )

    @property
    def edition(self) -> int:
        """The table version, which is the number of commits so far."""
        return self._manifest.edition

    def exists(self) -> bool:
        return self.edition > 0

    def has_replaced_rows_since(self, version: int) -> bool:
        return (
            not self._manifest_of(version).folders.keys()
            <= self._manifest.folders.keys()
        )

    def has_applied(self, batch_id: Load | None) -> bool:
        return (
            batch_id is not None
            and self._manifest.loads.get(batch_id.source, -1) >= batch_id.number
        )

    def partitions(self) -> set[Partition]:
        """Return the table's partition values."""
        return set(self._manifest.folders.values())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        if self.partition_by is None:
            return {None}
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .selectExpr(f"string({self.partition_by})")
        )
        return {value for (value,) in values_df.collect()}

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the table's Parquet directories and individual files, optionally limited to `partitions`."""
        return [
            f"{self.data_path}/{folder}"
            for folder, partition in self._manifest.folders.items()
            if partitions is None or partition in partitions
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, optionally limited to `partitions`."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._read_folders(self.folders(partitions))

    def append(
        self,
        df: DataFrame,
        batch_id: Load | None = None,
        instead_of: Collection[Partition] = (),
    ) -> None:
        """Append `df` and, in the same commit, drop the existing rows of the partitions in `instead_of`."""
        if not self.has_applied(batch_id):
            self._commit(df, self._outside(instead_of) | self._write(df), batch_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._commit(df, self._write(df))

    def overwrite_except(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Overwrite the table with rows where `flag_col` isn't true. Stage the rest in the same pass and return them."""
        table_write_id = _new_write_id()
        staged_write_id = _new_write_id()
        routed_df = df.selectExpr(
            "*", f"IF({flag_col}, '{staged_write_id}', '{table_write_id}') AS write"
        ).drop(flag_col)
        partition_cols = ["write", *filter(None, [self.partition_by])]
        with _concurrent_partition_writers(df.sparkSession):
            routed_df.write.parquet(
                self.data_path, mode="append", partitionBy=partition_cols
            )
        self._commit(routed_df.drop("write"), self._folders_of(table_write_id))
        return self._read_folders(
            [
                f"{self.data_path}/{folder}"
                for folder in self._folders_of(staged_write_id)
            ]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        new_folders = self._write(df)
        self._commit(df, self._outside(set(new_folders.values())) | new_folders)

    def replace_files(
        self, uris: Collection[str], replacement_dfs: Sequence[DataFrame]
    ) -> None:
        """Write `replacement_dfs` sequentially, then atomically swap them in for the files at `uris`."""
        folders, replaced_files = dict(self._manifest.folders), {
            unquote(uri).rpartition("/_data/")[2] for uri in uris
        }
        for folder in folders.keys() & {
            file.rpartition("/")[0] for file in replaced_files
        }:
            names = Folder(self.spark, f"{self.data_path}/{folder}").names()
            files = (f"{folder}/{name}" for name in names if name.endswith(".parquet"))
            folders |= dict.fromkeys(files, folders.pop(folder))
        folders = {
            path: partition
            for path, partition in folders.items()
            if path not in replaced_files
        }
        for df in replacement_dfs:
            folders |= self._write(df)
        self._commit(replacement_dfs[0], folders)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: Load | None = None,
    ) -> None:
        """Upsert `updates_df`, rewriting only the affected partitions.

        `updates_df` must have the table's schema and one row per key. `merge_fn` receives the union of the updates
        and the existing rows of those partitions, and must reduce it to one row per key.
        """
        if not self.exists():
            self.append(updates_df, batch_id)
        elif not self.has_applied(batch_id):
            if self.partition_by:
                updates_df = cut_lineage(updates_df)
            affected_partitions = self.partitions_of(updates_df)
            self.append(
                merge_fn(self.read(affected_partitions).unionByName(updates_df)),
                batch_id,
                instead_of=affected_partitions,
            )

    def follow(
        self, source: StoredTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh from an identically partitioned `source`, recomputing only its changed partitions."""
        last_synced = source._manifest_of(self._manifest.loads.get(_SOURCE_TABLE, 0))
        changed_partitions = {
            partition
            for _, partition in last_synced.folders.items()
            ^ source._manifest.folders.items()
        }
        self.append(
            transform(source.read(changed_partitions)),
            Load(_SOURCE_TABLE, source.edition),
            instead_of=changed_partitions,
        )

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes, which a retention job may delete between runs."""
        referenced_folders = {folder.split("/")[0] for folder in self._manifest.folders}
        data_folder = Folder(self.spark, self.data_path)
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in referenced_folders
        ]

    def _manifest_of(self, version: int) -> _Manifest:
        return (
            _Manifest(**json.loads(self._editions.read(version)))
            if version
            else _Manifest()
        )

    def _outside(self, partitions: Collection[Partition]) -> dict[str, Partition]:
        return {
            folder: partition
            for folder, partition in self._manifest.folders.items()
            if partition not in partitions
        }

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest.schema)
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<{schema.simpleString()}>)) WHERE false"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _write(self, df: DataFrame) -> dict[str, Partition]:
        write_id = _new_write_id()
        with _concurrent_partition_writers(df.sparkSession):
            df.write.parquet(
                f"{self.data_path}/write={write_id}", partitionBy=self.partition_by
            )
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> dict[str, Partition]:
        folder = f"write={write_id}"
        names = Folder(self.spark, f"{self.data_path}/{folder}").names()
        if self.partition_by is None:
            return {folder: None} if names else {}
        partition_values = {
            name: name.partition("=")[2] for name in names if "=" in name
        }
        return {
            f"{folder}/{name}": None if value == _NULL_PARTITION else unquote(value)
            for name, value in partition_values.items()
        }

    def _commit(
        self, df: DataFrame, folders: dict[str, Partition], batch_id: Load | None = None
    ) -> None:
        previous = self._manifest
        manifest = _Manifest(
            edition=previous.edition + 1,
            partition_by=self.partition_by,
            schema=df.schema.jsonValue(),
            folders=folders,
            loads=previous.loads
            | ({batch_id.source: batch_id.number} if batch_id else {}),
        )
        self._editions.add(manifest.edition, json.dumps(asdict(manifest)))
        self._manifest = manifest


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures its own limit.

    By default a task first sorts its rows by partition, and decoded rows are about 30 times their Parquet size.
    A write planned without that sort needs the setting until it finishes, so active writes are reference-counted
    per session and the last one to finish unsets it.
    """
    jvm_session = spark._jsparkSession
    with _running_writes_lock:
        should_override = (
            jvm_session in _running_writes
            or int(spark.conf.get(_OPEN_FILES_SETTING)) <= 0
        )
        if should_override:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _running_writes[jvm_session] += 1
    try:
        yield
    finally:
        if should_override:
            with _running_writes_lock:
                _running_writes[jvm_session] -= 1
                if not _running_writes[jvm_session]:
                    del _running_writes[jvm_session]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def _new_write_id() -> str:
    return f"w{uuid.uuid4().hex[:12]}"
