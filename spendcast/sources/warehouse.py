"""A catalog namespace of versioned Parquet tables, with support for idempotent writes."""

import re
import threading
from collections.abc import Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.names import quoted
from spendcast.operators.frames import cached
from spendcast.sources import files
from spendcast.sources.scratch import ensure_checkpoint_dir, unique_name

_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_VERSION_SEPARATOR = "__v"
# Table names cannot contain a dash, so this never collides with a table directory.
_FILES_FOLDER = "job-files"
# Files that Spark writes to a table directory on a successful commit.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata/0")
_DROPPED_MARKER = "_DROPPED"
# A session's current namespace is shared by all threads.
_NAMESPACE_LOCK = threading.Lock()


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name.lower()


class Warehouse:
    """Manage a project's tables and files. Assumes a single writer per table at a time.

    Each table is stored as numbered versions, and reads use the latest committed one. The table
    name is registered in the catalog as a view of that version.

    The namespace is created if it does not exist. Without a metastore, a new session starts with an
    empty catalog, so tables written to ``location`` by earlier sessions are registered as external
    tables on first use. Directories that are not recognized as tables are never overwritten.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = _validate_name(namespace)
        location_clause = (
            f"LOCATION {files.qualify_path(spark, str(location))!r}" if location else ""
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} {location_clause}"
        )
        self.location = unquote(
            spark.catalog.getDatabase(self.namespace).locationUri
        ).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "scratch") -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        namespace = unique_name(prefix)
        return cls(spark, namespace, f"{ensure_checkpoint_dir(spark)}/{namespace}")

    def identifier(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return f"{quoted(self.namespace)}.{quoted(_validate_name(name))}"

    def folder(self, name: str) -> str:
        """Return the directory of the table's current version."""
        return f"{self.location}/{self._current(name) or _validate_name(name)}"

    def file_path(self, *parts: str) -> str:
        """Build a path for non-table artifacts: settings, models and streaming checkpoints."""
        return "/".join([self.location, _FILES_FOLDER, *parts])

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, including data written by streams and other sessions."""
        if not (physical_name := self._current(name)):
            raise LookupError(f"There is no table {name} in {self.namespace}")
        self.spark.catalog.refreshTable(self.identifier(physical_name))
        return self.spark.table(self.identifier(physical_name))

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this warehouse."""
        entries = filter(
            _NAME_PATTERN.fullmatch, files.list_names(self.spark, self.location)
        )
        for name in {entry.partition(_VERSION_SEPARATOR)[0] for entry in entries}:
            if physical_name := self._current(name):
                self._point(name, physical_name)
        with _NAMESPACE_LOCK:
            previous_namespace = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.namespace)
            try:
                return self.spark.sql(statement)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_namespace)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the table as read back from storage.

        The rows are written once, as a new version, so they may be derived from the table itself
        and a failed write leaves the table unchanged. The previous version is retained until the
        next overwrite, so that in-flight reads can finish.
        """
        previous_versions = list(filter(self._find, self._versions(name)))
        self._create(name, rows, partition_by)
        for physical_name in previous_versions[1:]:
            if physical_name != _validate_name(name):
                self._drop(physical_name)
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name. Create the table if it does not exist."""
        if physical_name := self._current(name):
            self._aligned(physical_name, rows).write.insertInto(
                self.identifier(physical_name)
            )
        else:
            self._create(name, rows)

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Use this for idempotent appends: a retried run overwrites its own partitions.
        """
        if physical_name := self._current(name):
            writer = self._aligned(physical_name, rows).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(
                f"{self.location}/{physical_name}",
                mode="overwrite",
                partitionBy=partition_by,
            )
            self.spark.catalog.recoverPartitions(self.identifier(physical_name))
        else:
            self._create(name, rows, [partition_by])

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same non-null ``keys``.

        Parquet files are immutable, so this atomically rewrites the whole table.
        """
        if not self.exists(name):
            return self.replace(name, rows)
        with cached(rows):
            unchanged_df = self.read(name).join(rows, list(keys), "left_anti")
            return self.replace(name, rows.unionByName(unchanged_df))

    def mark_finished(self, name: str, run_id: str, version: str = "1") -> None:
        """Write a run's completion marker. It is stored in the table directory and shares its lifecycle."""
        files.write_text(self.spark, self._run_mark(name, run_id), version)

    def mark_unfinished(self, name: str, run_id: str) -> None:
        """Clear a run's completion marker before the run writes again."""
        files.write_text(self.spark, self._run_mark(name, run_id), "")

    def is_finished(self, name: str, run_id: str, version: str = "1") -> bool:
        """Return whether the run has a completion marker that matches ``version``."""
        marker_path = self._run_mark(name, run_id)
        has_marker = files.exists(self.spark, marker_path) and self.exists(name)
        return has_marker and files.read_text(self.spark, marker_path) == version

    def drop(self, *names: str) -> None:
        """Drop tables from the catalog, ignoring missing ones. External tables keep their files."""
        for name in names:
            for physical_name in reversed(self._versions(name)):
                self._drop(physical_name)

    def _run_mark(self, name: str, run_id: str) -> str:
        return f"{self.folder(name)}/_finished/{run_id}"

    def _numbers(self, name: str) -> list[int]:
        version_pattern = re.compile(
            rf"{_validate_name(name)}{_VERSION_SEPARATOR}(\d+)"
        )
        matches = map(
            version_pattern.fullmatch, files.list_names(self.spark, self.location)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _versions(self, name: str) -> list[str]:
        """List version names, newest first, then the unversioned name used by streams and external writers."""
        return [
            *(
                f"{_validate_name(name)}{_VERSION_SEPARATOR}{number}"
                for number in self._numbers(name)
            ),
            _validate_name(name),
        ]

    def _current(self, name: str) -> str | None:
        return next(filter(self._find, self._versions(name)), None)

    def _has(self, physical_name: str, *markers: str) -> bool:
        return any(
            files.exists(self.spark, f"{self.location}/{physical_name}/{marker}")
            for marker in markers
        )

    def _find(self, physical_name: str) -> bool:
        """Return whether a version exists, registering its committed directory in the catalog if needed."""
        catalog = self.spark.catalog
        table = self.identifier(physical_name)
        if catalog.tableExists(table):
            return True
        if self._has(physical_name, _DROPPED_MARKER) or not self._has(
            physical_name, *_COMMIT_MARKERS
        ):
            return False
        catalog.createTable(table, f"{self.location}/{physical_name}", "parquet")
        if any(column.isPartition for column in catalog.listColumns(table)):
            catalog.recoverPartitions(table)
        return True

    def _is_view(self, name: str) -> bool:
        catalog = self.spark.catalog
        table = self.identifier(name)
        return (
            catalog.tableExists(table) and catalog.getTable(table).tableType == "VIEW"
        )

    def _create(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        physical_name = (
            f"{name}{_VERSION_SEPARATOR}{max(self._numbers(name), default=0) + 1}"
        )
        writer = rows.write.format("parquet").option("partitionOverwriteMode", "static")
        writer.saveAsTable(
            self.identifier(physical_name), partitionBy=list(partition_by)
        )
        self._point(name, physical_name)

    def _point(self, name: str, physical_name: str) -> None:
        """Create or update the table's catalog view to select from the given version."""
        view_definition = f"VIEW {self.identifier(name)} AS SELECT * FROM {self.identifier(physical_name)}"
        if self._is_view(name):
            self.spark.sql(f"ALTER {view_definition}")
        elif physical_name != _validate_name(name):
            self._drop(_validate_name(name))
            self.spark.sql(f"CREATE {view_definition}")

    def _drop(self, physical_name: str) -> None:
        if self._is_view(physical_name):
            self.spark.sql(f"DROP VIEW {self.identifier(physical_name)}")
        elif self._find(physical_name):
            self.spark.sql(f"DROP TABLE {self.identifier(physical_name)}")
            if self._has(physical_name, *_COMMIT_MARKERS):
                files.write_text(
                    self.spark, f"{self.location}/{physical_name}/{_DROPPED_MARKER}", ""
                )

    def _aligned(self, name: str, rows: DataFrame) -> DataFrame:
        table_schema = self.spark.table(self.identifier(name)).schema
        if sorted(table_schema.names) != sorted(rows.columns):
            raise ValueError(
                f"Table {name} has the columns {table_schema.names}, not {rows.columns}"
            )
        return rows.to(table_schema)
