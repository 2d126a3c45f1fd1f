"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place loses the table if the write fails. Instead, every write goes
to a new folder, and a numbered JSON manifest in ``releases/`` lists the folders that make up each
table. A job stages all its writes in a :class:`Release` and publishes them by adding the next
manifest. Readers always see a consistent snapshot of a single release, and any crash can be
recovered from by rerunning the job.
"""

import json
import logging
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketpanel.functions.sql import empty_query
from marketpanel.operators.constraints import CheckFailedError
from marketpanel.operators.joins import union_all
from marketpanel.operators.reshape import conform_columns
from marketpanel.runtime.files import Folder, OwnedFolder
from marketpanel.runtime.scratch import scratch_scope
from marketpanel.schema import Table

log = logging.getLogger(__name__)

_publish_lock = threading.Lock()

# A row's file path relative to the warehouse root: layer/table/write/status/partition/filename.
_RELATIVE_FILE_PATH = "substring_index(_metadata.file_path, '/', -6)"


class TableNotFound(LookupError):
    """The table does not exist in the warehouse."""


class ConcurrentReleaseError(RuntimeError):
    """Another job published a conflicting release. Nothing was committed; rerun this job."""


def _get_entry_folder(entry: str) -> str:
    """Return a manifest entry's folder. Entries are folders, or files after a partial rewrite."""
    return entry.rpartition("/")[0] if entry.endswith(".parquet") else entry


def _get_entry_partition(entry: str) -> int:
    return int(_get_entry_folder(entry).rpartition("=")[2])


def _get_write_targets(table: Table) -> dict[str, Table]:
    return {"accepted": table} | (
        {"rejected": table.rejects} if table.reject_columns else {}
    )


def _scan_parquet(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return spark.sql(empty_query(table.columns))
    return spark.read.schema(table.ddl).parquet(*paths, recursiveFileLookup=True)


def collect_partitions(table: Table, df: DataFrame) -> set[int]:
    """Collect the distinct ``table`` partition values in ``df`` (low cardinality by design)."""
    if table.partition is None:
        return {0}
    return {row[0] for row in df.selectExpr(table.partition).distinct().collect()}


class WarehouseSnapshot:
    """A read-only view of the tables as of one release, isolated from later releases.

    ``notes`` holds small metadata values, such as a watermark, published with the tables.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self._root = root
        manifest_path = root.last("releases/*.json")
        manifest = json.loads(root.read_text(manifest_path)) if manifest_path else {}
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def _stored(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self._tables else []

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's folder and file paths, optionally limited to ``partitions``."""
        if not self.has(table):
            raise TableNotFound(
                f"{table.name} has not been created in {self._root.uri}"
            )
        return [
            self._root.path(entry)
            for entry in self._stored(table.name)
            if partitions is None or _get_entry_partition(entry) in partitions
        ]

    def partitions(self, table: Table) -> set[int]:
        """Return the table's non-empty partitions."""
        return set(map(_get_entry_partition, self.folders(table)))

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        return _scan_parquet(
            spark or self.spark, table, self.folders(table, partitions)
        )

    def read_with_rejects(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table together with its rejected rows, which have a non-null ``reason``."""
        if not table.reject_columns:
            return self.read(table, partitions)
        paths = self.folders(table, partitions) + self.folders(
            table.rejects, partitions
        )
        return _scan_parquet(self.spark, table.rejects, paths)

    def superseded_folders(self) -> list[str]:
        """List folders and files this snapshot does not reference, for use by a retention policy.

        They are never deleted here, because readers of earlier snapshots may still need them.
        """
        referenced = {
            entry for table in self._tables.values() for entry in table["folders"]
        }
        all_folders = self._root.glob("*/*/*/rows=*/part=*")
        return [
            self._root.path(entry) for entry in self._without(all_folders, referenced)
        ]

    def _without(self, entries: list[str], excluded: set[str]) -> list[str]:
        """Filter out ``excluded``, expanding partly excluded folders to their remaining files."""
        partial_folders = set(map(_get_entry_folder, excluded)) - excluded
        expanded = (
            self._root.glob(f"{e}/*.parquet") if e in partial_folders else [e]
            for e in entries
        )
        return [entry for group in expanded for entry in group if entry not in excluded]


class Release(WarehouseSnapshot):
    """A transaction on the current snapshot. Its writes are visible only to itself until published.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        super().__init__(spark, root)
        self._initial_notes = dict(self.notes)
        self._changed: set[str] = set()
        self._relied_on: dict[str, list[str]] = {}
        self._written: list[OwnedFolder] = []

    def _stored(self, name: str) -> list[str]:
        entries = super()._stored(name)
        if name not in self._changed:
            self._relied_on[name] = entries
        return entries

    def _store(self, table: Table, entries: list[str]) -> None:
        self._changed.add(table.name)
        self._tables[table.name] = {"schema": table.ddl, "folders": entries}

    def create(self, *tables: Table) -> None:
        """Create each table, empty and with its declared schema, if it does not exist."""
        for table in tables:
            for target in _get_write_targets(table).values():
                if not self.has(target):
                    self._store(target, self._stored(target.name))

    def truncate(self, *tables: Table) -> None:
        """Truncate the tables and their reject tables, creating them if needed."""
        for table in tables:
            for target in _get_write_targets(table).values():
                self._store(target, [])

    def replace(self, table: Table, df: DataFrame) -> None:
        self.truncate(table)
        self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append accepted and rejected rows to separate folders in a single pass."""
        table_dir = f"{table.layer}/{table.short_name}"
        folder = OwnedFolder(self.spark, self._root.path(table_dir))
        self._written.append(folder)
        if table.reject_columns:
            columns = table.rejects.columns
            status_expr = "if(reason IS NULL, 'accepted', 'rejected')"
        else:
            columns, status_expr = table.columns, "'accepted'"
        (
            conform_columns(df, columns)
            .selectExpr(
                "*", f"{status_expr} AS rows", f"{table.partition or 0} AS part"
            )
            .write.partitionBy("rows", "part")
            .parquet(folder.uri)
        )
        for status, target in _get_write_targets(table).items():
            added = [
                f"{table_dir}/{folder.name}/{name}"
                for name in folder.glob(f"rows={status}/*")
            ]
            self._store(target, self._stored(target.name) + added)
        log.info("staged %s", table.name)

    def append_and_read(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and read back only the new rows, avoiding a separate materialization."""
        targets = list(_get_write_targets(table).values())
        existing = {entry for target in targets for entry in self._stored(target.name)}
        self.append(table, df)
        added = (
            e
            for target in targets
            for e in self._stored(target.name)
            if e not in existing
        )
        return _scan_parquet(
            self.spark, targets[-1], [self._root.path(entry) for entry in added]
        )

    def locate(
        self,
        table: Table,
        keys_df: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the stored rows matching ``keys_df``, including rejects, with a ``_file`` column.

        Only ``partitions`` are scanned. If omitted, they are derived from ``keys_df``.
        """
        if partitions is None:
            partitions = collect_partitions(table, keys_df)
        existing_df = self.read_with_rejects(table, partitions)
        file_expr = _RELATIVE_FILE_PATH if existing_df.inputFiles() else "string(NULL)"
        with_file_df = existing_df.selectExpr("*", f"{file_expr} AS _file")
        return with_file_df.join(keys_df, keys_df.columns, "left_semi")

    def withdraw(self, table: Table, located: DataFrame) -> DataFrame:
        """Drop files containing ``located`` rows from the manifest and return all their rows."""
        files = set()
        if located.inputFiles():
            files = set(located.selectExpr("collect_set(_file)").first()[0])
        targets = list(_get_write_targets(table).values())
        for target in targets:
            self._store(target, self._without(self._stored(target.name), files))
        return _scan_parquet(
            self.spark, targets[-1], [self._root.path(file) for file in files]
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        replacing: DataFrame | None = None,
        partitions: Collection[int] | None = None,
        located: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows with the same key.

        If ``replacing`` is given, existing rows that match it on all its columns are removed
        instead, which also supports deletes. Matches are looked up in ``partitions`` unless the
        caller passes them as ``located``. Only files containing a replaced row are rewritten.
        """
        self.create(table)
        if replacing is None:
            replacing = df.select(*table.key)
        if located is None:
            located = self.locate(table, replacing, partitions)
        affected_df = self.withdraw(table, located)
        if affected_df.inputFiles():
            df = union_all(
                [affected_df.join(replacing, replacing.columns, "left_anti"), df]
            )
        self.append(table, df)

    def compact(self, *tables: Table) -> None:
        """Rewrite the tables to merge small files, skipping tables that do not exist."""
        for table in filter(self.has, tables):
            self.replace(table, self.read_with_rejects(table))

    def publish(self) -> None:
        """Commit all staged changes atomically.

        Uses optimistic concurrency: other jobs may have published in the meantime, provided they
        did not modify the tables this release depends on.
        """
        changed_notes = dict(self.notes.items() - self._initial_notes.items())
        if not self._changed and not changed_notes:
            return
        with _publish_lock:
            latest = WarehouseSnapshot(self.spark, self._root)
            if conflicts := [
                n
                for n, entries in self._relied_on.items()
                if latest._stored(n) != entries
            ]:
                raise ConcurrentReleaseError(
                    f"another job has changed {', '.join(conflicts)}"
                )
            manifest = {
                "number": latest.number + 1,
                "notes": latest.notes | changed_notes,
                "tables": latest._tables
                | {name: self._tables[name] for name in self._changed},
            }
            temp_path = f"releases/{uuid.uuid4().hex}.draft"
            self._root.write_text(
                temp_path, json.dumps(manifest, indent=1, sort_keys=True)
            )
            try:
                self._root.rename(temp_path, f"releases/{manifest['number']:012d}.json")
            except FileExistsError as exc:
                raise ConcurrentReleaseError(
                    f"another application has just published {exc}"
                ) from None
        log.info("published release %d of %s", manifest["number"], self._root.uri)

    def _abandon(self) -> None:
        for folder in self._written:
            folder.remove()


class Warehouse:
    """Entry point for reading and writing the tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def current(self) -> WarehouseSnapshot:
        return WarehouseSnapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def draft(self) -> Iterator[Release]:
        """Yield a release for the caller to publish later.

        If the block raises, its writes are rolled back. Violations from a failed data quality
        check are saved under ``stopped/``.
        """
        release = Release(self.spark, self.root)
        with scratch_scope(self.spark):
            try:
                yield release
            except Exception as exc:
                if isinstance(exc, CheckFailedError):
                    exc.keep(self.root.path(f"stopped/{exc.check}-{uuid.uuid4().hex}"))
                release._abandon()
                raise

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release that is published on success and rolled back on error."""
        with self.draft() as release:
            yield release
        release.publish()
