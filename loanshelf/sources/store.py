"""Versioned database storage: Parquet directories, listed in one small manifest per version.

    root/versions/00000002.json     the directories that make up each table in version 2
    root/data/<table>/<unique>/     immutable Parquet files

A job writes its data first and its manifest last. As a result, commits are atomic across tables, readers never see a
partial version, an interrupted job leaves the latest version intact, and earlier versions remain readable.

Writes are incremental. Appended rows go to a new *part* of the table. Upserts and deletes go to a merge-on-read
*overlay*, which masks the rows with the same key. An overlay that exceeds the size limit is compacted into its table
immediately, so overlay keys can always be broadcast and reading a table never shuffles it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from loanshelf.operators.frames import empty_dataframe, union_all
from loanshelf.operators.joins import prefilter_by_keys, exclude_by_keys
from loanshelf.operators.parallel import map_concurrently
from loanshelf.schema import STORED_TABLES
from loanshelf.sources.database import Database, read_table, table_path
from loanshelf.sources.files import Location
from loanshelf.sources.scratch import temporary_folder

_log = logging.getLogger(__name__)

MAX_OVERLAY_ROWS_SETTING = "spark.loanshelf.maxOverlayRows"
_DEFAULT_MAX_OVERLAY_ROWS = 2_000_000
# Every upsert or delete rewrites the overlay. Once it exceeds this fraction of the table, the next triggers compaction.
_MAX_OVERLAY_SHARE = 0.2

_STORED_TABLE_NAMES = [table.name for table in STORED_TABLES]
_DATA_PREFIX = "data/"
_DELETED = "_deleted"


class VersionConflictError(RuntimeError):
    """Raised when another job has modified the store concurrently."""


@dataclass(frozen=True)
class TableChange:
    """The changes a job applies to one table, keyed on the table's first column.

    ``replace`` overwrites the whole table. Otherwise, ``append`` holds rows with previously unused keys, ``upsert``
    holds rows to insert or update by key, and ``delete`` holds the keys to remove.
    """

    replace: DataFrame | None = None
    append: DataFrame | None = None
    upsert: DataFrame | None = None
    delete: DataFrame | None = None


@dataclass(frozen=True)
class TableFiles:
    """The manifest entry for one table in one version. ``columns`` maps each column name to its type.

    For a stored table whose files the store manages, ``rows`` is the row count of the parts and ``highest_id`` is the
    key's high-water mark. If the first part came from compacting an oversized overlay, ``folded_from`` lists the source
    parts and overlays, which can still be used to identify changed keys.
    """

    columns: dict[str, str]
    parts: list[str] = field(default_factory=list)
    overlay: str | None = None
    overlay_rows: int | None = None
    rows: int | None = None
    highest_id: int | None = None
    folded_from: list[str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def trail(self) -> list[str]:
        """The directories that the parts' rows were originally written to, oldest first."""
        return [*self.folded_from, *self.parts[1:]] if self.folded_from else self.parts

    @property
    def is_plain(self) -> bool:
        return (
            not self.overlay
            and len(self.parts) == 1
            and self.parts[0].startswith(_DATA_PREFIX)
        )


@dataclass(frozen=True)
class VersionLineage:
    """Lineage metadata for a version.

    ``origin`` is the version in which the stored tables were loaded, and ``revision`` increments whenever they change.
    ``progress`` records the position of each stream.
    """

    origin: int = 1
    revision: int = 0
    progress: dict[str, dict] = field(default_factory=dict)


class VersionedStore:
    """Database versions under one root directory. Without a root, the store is temporary and is deleted on exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or temporary_folder(spark)).rstrip("/")
        self._is_trial = not root
        self._manifests = Location(spark, f"{self.root}/versions")

    def is_at(self, other: VersionedStore) -> bool:
        return str(self._manifests) == str(other._manifests)

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._manifests.names()]

    def open(self, version: int | None = None) -> Snapshot:
        """Open a published version, by default the latest. Version 0 is the initial empty database."""
        version = max(self.versions(), default=0) if version is None else version
        if version == 0:
            return Snapshot(self, 0, {})
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        history = {
            name: manifest.get(name, default)
            for name, default in asdict(VersionLineage()).items()
        }
        return Snapshot(self, version, tables, VersionLineage(**history))

    def open_or_adopt(self, data_dir: str, copied: Collection[str] = ()) -> Snapshot:
        """Open the latest version, first importing any missing stored tables from ``data_dir`` as a new version.

        The tables are copied, so later changes to the input don't affect any version. A temporary store reads them in
        place instead, except for those in ``copied``.
        """
        latest = self.open()
        paths = {
            name: Location(self.spark, table_path(data_dir, name))
            for name in _STORED_TABLE_NAMES
            if name not in latest
        }
        import_names = [name for name, path in paths.items() if path.exists()]
        if not import_names and len(paths) == len(_STORED_TABLE_NAMES):
            raise FileNotFoundError(f"No tables in {data_dir}")
        if not import_names:
            return latest
        input_dfs = dict(
            zip(
                import_names,
                map_concurrently(
                    self.spark, partial(read_table, self.spark, data_dir), import_names
                ),
            )
        )
        external_tables = {
            name: TableFiles(dict(df.dtypes), [str(paths[name])])
            for name, df in input_dfs.items()
        }
        copies = {
            name: TableChange(replace=df)
            for name, df in input_dfs.items()
            if name in copied or not self._is_trial
        }
        staged = latest.with_tables(
            {name: external_tables[name] for name in input_dfs if name not in copies}
        ).stage(copies)
        return self.publish(staged.with_history(origin=latest.version + 1))

    def publish(self, staged: Snapshot) -> Snapshot:
        """Commit a staged snapshot as the next version and reopen it."""
        version = staged.version + 1
        manifest = {
            "tables": {name: asdict(files) for name, files in staged.tables.items()},
            **asdict(staged.history),
        }
        try:
            self._manifest(version).create_text(json.dumps(manifest, indent=2))
        except FileExistsError as error:
            raise VersionConflictError(
                f"Another job has published version {version} of {self.root}."
            ) from error
        _log.info("Published version %d of %s", version, self.root)
        return self.open(version)

    def compact(self) -> Snapshot:
        """Compact each table into one plain Parquet directory under the root and return the resulting version."""
        latest = self.open()
        if latest.version == 0:
            raise FileNotFoundError(f"{self.root} holds no saved database.")
        staged = latest.compacted()
        return latest if staged.tables == latest.tables else self.publish(staged)

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:08d}.json"


class Snapshot(Database):
    """A published version of a store, or an unpublished snapshot derived from one by ``stage``."""

    def __init__(
        self,
        store: VersionedStore,
        version: int,
        tables: Mapping[str, TableFiles],
        history: VersionLineage | None = None,
    ):
        super().__init__(store.spark, self._read_table)
        self.store = store
        self.version = version
        self.tables = tables
        self.history = history or VersionLineage()

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name) if name in self else super().__getitem__(name)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Return a job's state table, or an empty DataFrame with the schema of ``like`` before the job's first run."""
        return self[name] if name in self else like.limit(0)

    def stage(self, changes: Mapping[str, TableChange]) -> Snapshot:
        """Write the changes and return the resulting snapshot. Other readers don't see it until it is published."""
        staged_files = map_concurrently(
            self.spark, lambda name: self._stage_table(name, changes[name]), changes
        )
        revision = self.history.revision + any(
            name in _STORED_TABLE_NAMES for name in changes
        )
        return self.with_tables(dict(zip(changes, staged_files))).with_history(
            revision=revision
        )

    def compacted(self) -> Snapshot:
        """Return a staged snapshot with every table compacted, skipping those that already are."""
        names = [name for name, files in self.tables.items() if not files.is_plain]
        compacted_files = map_concurrently(
            self.spark, lambda name: self._folded(name, self.tables[name]), names
        )
        return self.with_tables(dict(zip(names, compacted_files)))

    def copied_to(self, store: VersionedStore) -> Snapshot:
        """Stage a copy of all tables, including logs, in another store. Stream progress is not copied."""
        target = Snapshot(store, store.open().version, {})

        def copy_table(name: str) -> TableFiles:
            return target._rewritten(
                name,
                self[name],
                (
                    self._highest_key(self.tables[name])
                    if name in _STORED_TABLE_NAMES
                    else None
                ),
            )

        return target.with_tables(
            dict(
                zip(self.tables, map_concurrently(self.spark, copy_table, self.tables))
            )
        )

    def with_tables(self, tables: Mapping[str, TableFiles]) -> Snapshot:
        return Snapshot(
            self.store, self.version, {**self.tables, **tables}, self.history
        )

    def without_tables(self, *names: str) -> Snapshot:
        tables = {
            name: files for name, files in self.tables.items() if name not in names
        }
        return Snapshot(self.store, self.version, tables, self.history)

    def with_history(self, **changes: object) -> Snapshot:
        return Snapshot(
            self.store, self.version, self.tables, replace(self.history, **changes)
        )

    def original(self) -> Snapshot:
        """Open the version in which the stored tables were loaded."""
        return self.store.open(self.history.origin)

    def highest_id(self, *names: str) -> int:
        """Return the key high-water mark across the named tables, or 0. Only a temporary store needs a scan."""
        max_keys = (
            self._highest_key(self.tables[name]) for name in names if name in self
        )
        return max((key for key in max_keys if key is not None), default=0)

    def _highest_key(self, files: TableFiles) -> int | None:
        if files.rows is not None:
            return files.highest_id
        return self._measure(files, *files.parts, *filter(None, [files.overlay]))[1]

    def _measure(self, files: TableFiles, *paths: str) -> tuple[int, int | None]:
        """Return the row count of ``paths`` and the table's key high-water mark, including those rows."""
        df = self._scan(files.columns, list(paths))
        row_count, max_key = df.agg(
            count("*"), F.max(col(files.key).try_cast("long"))
        ).collect()[0]
        return row_count, max(
            (key for key in (max_key, files.highest_id) if key is not None),
            default=None,
        )

    def differing_from(
        self, earlier: Snapshot, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return a table as of ``earlier`` and as of this version, excluding rows known to be unchanged."""
        new_files = self.tables[name]
        old_files = earlier.tables[name]
        if (
            not old_files.parts
            or new_files.trail[: len(old_files.trail)] != old_files.trail
        ):
            return earlier[name], self[name]
        changed_keys_df = self._scan(
            new_files.columns,
            [
                *new_files.trail[len(old_files.trail) :],
                *filter(None, [new_files.overlay]),
            ],
        )

        def filter_changed(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, changed_keys_df, new_files.key).join(
                changed_keys_df, new_files.key, "left_semi"
            )

        if new_files.folded_from != old_files.folded_from:
            return filter_changed(earlier[name]), filter_changed(self[name])
        return filter_changed(earlier[name]), self._read_files(
            replace(new_files, parts=new_files.parts[len(old_files.parts) :])
        )

    def _read_table(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"Version {self.version} of {self.store.root} has no table {name}."
            )
        return self._read_files(self.tables[name])

    def _read_files(self, files: TableFiles) -> DataFrame:
        base_df = self._scan(files.columns, files.parts)
        if files.overlay is None:
            return base_df
        overlay_df = self._read_overlay(files)
        overlay_keys_df = overlay_df.select(files.key)
        if self._has_small_overlay(files):
            unchanged_df = base_df.join(
                broadcast(overlay_keys_df), files.key, "left_anti"
            )
        else:
            unchanged_df = exclude_by_keys(base_df, overlay_keys_df, files.key)
        return unchanged_df.unionByName(
            overlay_df.filter(~col(_DELETED)).drop(_DELETED)
        )

    def _has_small_overlay(self, files: TableFiles) -> bool:
        max_rows = int(
            self.spark.conf.get(
                MAX_OVERLAY_ROWS_SETTING, str(_DEFAULT_MAX_OVERLAY_ROWS)
            )
        )
        return files.overlay_rows is not None and files.overlay_rows <= max_rows

    def _read_overlay(self, files: TableFiles) -> DataFrame:
        return self._scan({**files.columns, _DELETED: "boolean"}, [files.overlay])

    def _scan(self, columns: Mapping[str, str], paths: list[str]) -> DataFrame:
        """Read and union ``paths``. Each external directory is read separately because it may be partitioned."""
        reader = self.spark.read.schema(
            ", ".join(f"{name} {type_name}" for name, type_name in columns.items())
        )
        managed_paths = [
            f"{self.store.root}/{path}"
            for path in paths
            if path.startswith(_DATA_PREFIX)
        ]
        dfs = [
            reader.parquet(path).select(*columns)
            for path in paths
            if not path.startswith(_DATA_PREFIX)
        ]
        if managed_paths:
            dfs.append(reader.parquet(*managed_paths))
        return union_all(dfs) if dfs else empty_dataframe(self.spark, columns)

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{_DATA_PREFIX}{name}/{uuid4().hex}"
        df.write.parquet(f"{self.store.root}/{path}")
        return path

    def _rewritten(
        self, name: str, df: DataFrame, highest_id: int | None
    ) -> TableFiles:
        empty_table = TableFiles(
            dict(df.dtypes),
            rows=0 if name in _STORED_TABLE_NAMES else None,
            highest_id=highest_id,
        )
        return self._with_part(name, empty_table, df)

    def _folded(self, name: str, files: TableFiles) -> TableFiles:
        return self._rewritten(
            name,
            self._read_files(files),
            self._highest_key(files) if name in _STORED_TABLE_NAMES else None,
        )

    def _with_part(self, name: str, files: TableFiles, df: DataFrame) -> TableFiles:
        files = replace(files, parts=[*files.parts, self._write(name, df)])
        if files.rows is None:
            return files
        row_count, highest_id = self._measure(files, files.parts[-1])
        return replace(files, rows=files.rows + row_count, highest_id=highest_id)

    def _with_overlay(self, name: str, files: TableFiles, df: DataFrame) -> TableFiles:
        compaction_due = (
            files.rows is not None
            and (files.overlay_rows or 0) > _MAX_OVERLAY_SHARE * files.rows
        )
        # Rebalance to avoid one small file per task, since the few changed rows come from a full table scan.
        overlay_path = self._write(name, df.hint("rebalance"))
        row_count, highest_id = self._measure(files, overlay_path)
        files = replace(
            files,
            overlay=overlay_path if row_count else None,
            overlay_rows=row_count,
            highest_id=highest_id,
        )
        if self._has_small_overlay(files) and not compaction_due:
            return files
        return replace(
            self._folded(name, files), folded_from=[*files.trail, overlay_path]
        )

    def _stage_table(self, name: str, change: TableChange) -> TableFiles:
        if change.replace is not None:
            has_existing_ids = name in _STORED_TABLE_NAMES and name in self
            return self._rewritten(
                name,
                change.replace,
                self._highest_key(self.tables[name]) if has_existing_ids else None,
            )

        # Widen each column to the wider of its stored and incoming types, so that balances are never truncated.
        incoming_dfs = [df for df in (change.append, change.upsert) if df is not None]
        stored_dfs = (
            [empty_dataframe(self.spark, self.tables[name].columns)]
            if name in self
            else []
        )
        schema_df = union_all(stored_dfs + incoming_dfs).limit(0)
        files = replace(
            self.tables.get(name, TableFiles({})), columns=dict(schema_df.dtypes)
        )

        if change.append is not None:
            files = self._with_part(name, files, schema_df.unionByName(change.append))
        if change.upsert is not None or change.delete is not None:
            files = self._with_overlay(
                name, files, self._next_overlay(files, schema_df, change)
            )
        return files

    def _next_overlay(
        self, files: TableFiles, schema_df: DataFrame, change: TableChange
    ) -> DataFrame:
        changes_df = schema_df.withColumn(_DELETED, lit(False))
        if change.upsert is not None:
            changes_df = changes_df.unionByName(
                change.upsert.withColumn(_DELETED, lit(False))
            )
        if change.delete is not None:
            tombstones_df = change.delete.select(files.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if files.overlay is None:
            return changes_df
        return changes_df.unionByName(
            self._read_overlay(files).join(
                changes_df.select(files.key), files.key, "left_anti"
            )
        )


def open_database(spark: SparkSession, location: str) -> Database:
    """Open the latest version if ``location`` is a store root; otherwise read it as an input directory."""
    store = VersionedStore(spark, location)
    return store.open() if store.versions() else Database.from_folder(spark, location)
