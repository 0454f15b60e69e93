"""Versioned Parquet tables for job output, with atomic multi-table commits.

Rows are always written to a new directory, ``<root>/<table>/<commit>-<random>``. They become
visible once the next numbered manifest in ``<root>/_commits`` lists that directory. A job that
fails before committing therefore leaves the previous version current, and no files are overwritten
or deleted. Each root supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import (
    TableSize,
    materialize,
    get_table_size,
    with_size,
    write_table,
)
from forkcast.operators.ranking import first_per_group
from forkcast.session import run_concurrently, new_scratch_path
from forkcast.sources.buckets import (
    compute_bucket_count,
    get_bucket_ids,
    read_buckets,
    write_buckets,
)
from forkcast.sources.files import HadoopFolder

# This many directories at one level are compacted into one directory at the next level.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by key. Only these rows are written; versions are merged on read.

    Attributes:
        rows: Rows to upsert, at most one per key.
        keys: Primary key columns.
        newest_by: Ordering columns. The row with the highest values takes precedence, even if it
            was committed earlier.
        remove_if: SQL predicate that marks a row as a tombstone, deleting its key.
        bucket_by: Subset of the key columns to bucket by for lookups. Defaults to all of them.
    """

    rows: DataFrame
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    remove_if: str = "false"
    bucket_by: Sequence[str] = ()


TableWrite = DataFrame | Append | Upsert


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored in a commit manifest.

    ``folders`` maps each data directory to its compaction level. ``buckets`` maps a keyed table's
    large directories to their bucket counts. ``size`` is the size of the last directory written.
    """

    schema: str
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    folders: Mapping[str, int] = field(default_factory=dict)
    buckets: Mapping[str, int] = field(default_factory=dict)
    size: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """The tables under a root directory, as of a given commit.

    Attributes:
        root: Root directory of the store.
        version: Commit version, starting at 1, or 0 if nothing has been committed.
        notes: JSON metadata recorded with the commit.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, version: int | None = None
    ):
        """Open ``root`` (a new scratch path if ``None``) at ``version`` (the latest by default)."""
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self._commits = HadoopFolder(spark, f"{self.root}/_commits")
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commits.read(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        """Names of the committed tables."""
        return sorted(self._tables)

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows.

        Args:
            name: Table name.
            only: Distinct values of one or more key columns to filter by. If these include the
                bucketing columns, only the matching buckets are read.
        """
        if name not in self._tables:
            raise FileNotFoundError(
                f"No table named {name} has been committed to {self.root}."
            )
        table = self._tables[name]
        bucket_ids = None
        if (
            table.buckets
            and only is not None
            and set(table.bucket_by) <= set(only.columns)
        ):
            only = materialize(only)
            bucket_ids = get_bucket_ids(
                only, table.bucket_by, max(table.buckets.values())
            )
        df = self._scan(table, list(table.folders), bucket_ids)
        if len(table.folders) == 1 and bucket_ids is None:
            df = with_size(df, TableSize(**table.size))
        if only is not None:
            df = lookup_join(df, only, only.columns, "semi").select(*df.columns)
        if not table.keys:
            return df
        if len(table.folders) > 1:
            df = _get_latest_records(df, table)
        return df.filter("NOT _removed").drop("_version", "_removed")

    def commit(
        self, writes: Mapping[str, TableWrite], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Commit writes to multiple tables atomically. A plain DataFrame replaces its table."""
        updated_tables = run_concurrently(
            self.spark, *(partial(self._write, *w) for w in writes.items())
        )
        tables = {**self._tables, **dict(zip(writes, updated_tables))}
        notes = dict(notes or {})
        manifest = {
            "notes": notes,
            "tables": {name: asdict(t) for name, t in tables.items()},
        }
        self._commits.create(
            _commit_file_name(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self.notes, self._tables = self.version + 1, notes, tables

    def _write(self, name: str, write: TableWrite) -> _TableMetadata:
        if isinstance(write, DataFrame):
            return self._add_folder(name, _TableMetadata(_nullable_ddl(write)), write)
        df = write.rows
        keys = ()
        newest_by = ()
        bucket_by = ()
        if isinstance(write, Upsert):
            metadata_exprs = (
                f"{self.version + 1}L AS _version",
                f"{write.remove_if} AS _removed",
            )
            df = df.selectExpr("*", *metadata_exprs)
            keys = write.keys
            newest_by = write.newest_by
            bucket_by = write.bucket_by or keys
        table = self._tables.get(name) or _TableMetadata(
            _nullable_ddl(df), keys, newest_by, bucket_by
        )
        if list(table.keys) != list(keys):
            raise ValueError(
                f"{name} is keyed by {list(table.keys)}, not by {list(keys)}."
            )
        return self._add_folder(name, table, df)

    def _add_folder(
        self, name: str, table: _TableMetadata, df: DataFrame
    ) -> _TableMetadata:
        """Write ``df`` to a new directory, compacting any levels that this write fills.

        Tiered compaction rewrites each row O(log n) times and keeps the directory count low.
        """
        level, to_compact = 0, []
        while True:
            level_folders = [
                folder for folder, lvl in table.folders.items() if lvl == level
            ]
            if len(level_folders) + 1 < FOLDERS_PER_MERGE:
                break
            level, to_compact = level + 1, to_compact + level_folders
        if to_compact:
            df = self._scan(table, to_compact).unionByName(df)
            df = _get_latest_records(df, table) if table.keys else df
            if (
                table.keys
                and not table.newest_by
                and len(to_compact) == len(table.folders)
            ):
                df = df.filter("NOT _removed")
        new_folder = f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        folders, buckets = (
            {
                folder: value
                for folder, value in mapping.items()
                if folder not in to_compact
            }
            for mapping in (table.folders, table.buckets)
        )
        if (
            table.bucket_by
            and (num_buckets := compute_bucket_count(df := materialize(df))) > 1
        ):
            write_buckets(df, f"{self.root}/{new_folder}", table.bucket_by, num_buckets)
            buckets[new_folder] = num_buckets
        else:
            df = write_table(df, f"{self.root}/{new_folder}")
        folders[new_folder] = level
        return replace(
            table, folders=folders, buckets=buckets, size=asdict(get_table_size(df))
        )

    def _scan(
        self,
        table: _TableMetadata,
        folders: Sequence[str],
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        dfs = [
            read_buckets(
                self.spark,
                f"{self.root}/{folder}",
                table.schema,
                num_buckets,
                bucket_ids,
            )
            for folder, num_buckets in table.buckets.items()
            if folder in folders
        ]
        if unbucketed_paths := [
            f"{self.root}/{folder}" for folder in folders if folder not in table.buckets
        ]:
            dfs.append(self.spark.read.schema(table.schema).parquet(*unbucketed_paths))
        return reduce(DataFrame.union, dfs)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        This relies on commit versions being consecutive.
        """
        version, step = 0, 1
        while step:
            if self._commits.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def publish(
    spark: SparkSession, root: str | None, tables: Mapping[str, DataFrame]
) -> Store:
    """Replace the given tables under ``root`` in one commit, and return the store."""
    store = Store(spark, root)
    store.commit(tables)
    return store


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _get_latest_records(df: DataFrame, table: _TableMetadata) -> DataFrame:
    return first_per_group(
        df, table.keys, [desc(c) for c in (*table.newest_by, "_version")]
    )
