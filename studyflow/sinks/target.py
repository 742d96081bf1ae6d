"""Atomic loads into a Spark catalog database.

Overwriting a Parquet table deletes the old rows before the new ones are durable. A :class:`Target`
therefore stages its writes: replacements go to a new managed table and appends to a new partition.
Nothing is visible until a single ``ALTER VIEW`` updates the target's commit record, which can cover
multiple tables and the progress of the job that wrote them. Each table also has a view of the same
name for SQL users, which is updated immediately after the commit.

Files are only deleted through the catalog, by dropping a managed table or partition. Only one
application may open a target at a time; all others read its views.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studyflow.functions.sql_text import (
    sanitize_identifier,
    quote_identifier,
    quote_literal,
)
from studyflow.session import run_in_parallel, create_scratch_dir
from studyflow.sinks.changes import Change, StoredTable

# Cannot collide with a published table's view, since those names never start with an underscore.
_COMMIT_VIEW = "_studyflow_commit"
_COMMIT_LOCK = threading.Lock()

# A managed table is named <table>__<kind><random id>, with one of these kinds.
_VERSION, _WORK = "v", "w"


class MissingTableError(LookupError):
    """A required table does not exist in the target."""


@dataclass
class _Commit:
    """Commit record: published tables, job progress markers and the views this commit updates."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)


class Target:
    """A catalog database that jobs publish tables to. It is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not database:
            raise ValueError("a target database is required")
        self.spark = spark
        self.database = database.lower()
        location_clause = f" LOCATION {quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}{location_clause}"
        )
        if _COMMIT_VIEW in self._catalog_names():
            # The last writer may have crashed after committing but before updating its views.
            self._switch_views(self._read_commit())
        else:
            self._write_commit("CREATE", _Commit())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Target:
        """Create an empty target in shared scratch space for a trial run.

        Its files are deleted when the application exits. A persistent catalog retains the
        ``studyflow_<id>`` entry until that database is dropped.
        """
        return cls(
            spark, f"studyflow_{uuid.uuid4().hex}", create_scratch_dir(spark, "target")
        )

    @property
    def location(self) -> str:
        """The location URI of the target database."""
        return self.spark.catalog.getDatabase(
            quote_identifier(self.database)
        ).locationUri

    def tables(self) -> list[str]:
        """List the published tables."""
        return sorted(self._read_commit().tables)

    def exists(self, name: str) -> bool:
        return name in self._read_commit().tables

    def read(self, name: str) -> DataFrame:
        """Return a published table, or raise :class:`MissingTableError`."""
        return self.read_together([name])[name]

    def read_together(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return a consistent snapshot of several published tables from a single commit."""
        tables = self._read_commit().tables
        if missing := [name for name in names if name not in tables]:
            raise MissingTableError(
                f"{self.database} has no table {', '.join(missing)}"
            )
        return {name: self.spark.sql(tables[name].query()) for name in names}

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of an upserted table whose key appears in ``keys_df``."""
        return self._read_commit().tables[name].rows_of(keys_df)

    def mark(self, key: str) -> str | None:
        """Return the last progress marker committed under ``key``."""
        return self._read_commit().marks.get(key)

    def publish(
        self, changes: Mapping[str, Change], markers: Mapping[str, str] | None = None
    ) -> None:
        """Write the changes in parallel, then commit them atomically with the progress markers.

        If any write fails, all writes are rolled back and the exception is re-raised. A replaced
        table's previous version is retained until the next load for queries still reading it.
        """
        current_tables = self._read_commit().tables
        write_tasks = {
            name: partial(
                change.write, self.spark, current_tables.get(name), self._new_name(name)
            )
            for name, change in changes.items()
        }
        try:
            staged_tables = run_in_parallel(self.spark, write_tasks)
        except BaseException:
            self._drop_versions(changes, keep=current_tables)
            for name in changes.keys() & current_tables.keys():
                current_tables[name].drop_next_load(self.spark)
            raise
        with _COMMIT_LOCK:
            commit = self._read_commit()
            commit = _Commit(
                commit.tables | staged_tables,
                {**commit.marks, **(markers or {})},
                [*staged_tables],
            )
            self._write_commit("ALTER", commit)
            self._switch_views(commit)
        self._drop_versions(changes, keep=staged_tables)

    def drop(self, *names: str) -> None:
        """Drop the tables if they exist, deleting the files of all versions and work tables."""
        with _COMMIT_LOCK:
            commit = self._read_commit()
            if dropped_names := [
                name for name in names if commit.tables.pop(name, None)
            ]:
                self._write_commit(
                    "ALTER", _Commit(commit.tables, commit.marks, dropped_names)
                )
            for name in names:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.catalog_name(name)}")
        self._drop_versions(names, keep={}, kinds=_VERSION + _WORK)

    def drop_work_tables(self, owners: Collection[str]) -> None:
        """Drop work tables orphaned by killed loads of the given tables."""
        self._drop_versions(owners, keep={}, kinds=_WORK)

    @contextmanager
    def work_table(
        self, owner: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Materialize ``df`` in a temporary work table for reuse within a ``with`` block.

        The data stays inside the target. A work table orphaned by a killed run is removed when the
        table ``owner`` is next loaded or is dropped.
        """
        self.drop_work_tables([owner])
        table = self._new_name(owner, _WORK)
        columns_ddl = df.schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause}"
        )
        try:
            df.sparkSession.sql(
                f"INSERT INTO {table} BY NAME SELECT * FROM {{rows}}", rows=df
            )
            yield self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table} PURGE")

    def catalog_name(self, name: str) -> str:
        """Return the qualified name used to query a published table from SQL."""
        return self._qualified(sanitize_identifier(name))

    def _qualified(self, identifier: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(identifier)}"

    def _new_name(self, name: str, kind: str = _VERSION) -> str:
        return self._qualified(
            f"{sanitize_identifier(name)}__{kind}{uuid.uuid4().hex[:12]}"
        )

    def _catalog_names(self) -> set[str]:
        catalog_tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect()
        return {table.tableName for table in catalog_tables if not table.isTemporary}

    def _read_commit(self) -> _Commit:
        (row,) = self.spark.table(self._qualified(_COMMIT_VIEW)).collect()
        record = json.loads(row.record)
        tables = {
            name: StoredTable(**table) for name, table in record.pop("tables").items()
        }
        return _Commit(tables, **record)

    def _write_commit(self, ddl_command: str, commit: _Commit) -> None:
        record = quote_literal(json.dumps(asdict(commit)))
        view = self._qualified(_COMMIT_VIEW)
        self.spark.sql(
            f"{ddl_command} VIEW {view} AS SELECT * FROM VALUES ({record}) AS t(record)"
        )

    def _switch_views(self, commit: _Commit) -> None:
        existing_names = self._catalog_names()
        for name in commit.changed:
            view = self.catalog_name(name)
            if name in commit.tables:
                ddl_command = (
                    "ALTER" if sanitize_identifier(name) in existing_names else "CREATE"
                )
                self.spark.sql(
                    f"{ddl_command} VIEW {view} AS {commit.tables[name].query()}"
                )
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")

    def _drop_versions(
        self,
        names: Collection[str],
        keep: Mapping[str, StoredTable],
        kinds: str = _VERSION,
    ) -> None:
        """Drop the managed tables created for ``names``, except those referenced by ``keep``."""
        owners = {sanitize_identifier(name) for name in names}
        retained_versions = {
            version
            for table in keep.values()
            for version in (table.storage, table.previous)
        }
        for table_name in self._catalog_names():
            name_match = re.fullmatch(rf"(.+)__[{kinds}][0-9a-f]{{12}}", table_name)
            if (
                name_match
                and name_match[1] in owners
                and self._qualified(table_name) not in retained_versions
            ):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._qualified(table_name)} PURGE"
                )
