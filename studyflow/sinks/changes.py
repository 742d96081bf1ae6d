"""Write operations that a load can apply to a target table.

Each table is backed by a managed Parquet table partitioned by load number. A change writes data
that is not yet visible to readers and returns the table metadata that takes effect once the
target commits it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyflow.functions.sql_text import quote_identifier, quote_literal
from studyflow.operators.joins import join_null_safe, filter_by_keys

_LOAD_COLUMN = "studyflow_load"
_LIVE = "studyflow_live"

# Maximum number of loads that readers of an upserted table scan to find a key's latest row.
LOADS_BETWEEN_COMPACTIONS = 16


@dataclass(frozen=True)
class StoredTable:
    """Metadata identifying a published table's backing managed table and its visible rows."""

    storage: str
    previous: str | None = None
    last_load: int = 0
    key: Sequence[str] = ()
    slice_by: str | None = None
    slice_loads: dict[str, int] = field(default_factory=dict)

    def query(self) -> str:
        """Return the SQL that selects the visible rows."""
        predicate = f"{_LOAD_COLUMN} <= {self.last_load}"
        if self.slice_loads:
            cases = (
                f"WHEN {quote_literal(v)} THEN {n}" for v, n in self.slice_loads.items()
            )
            predicate = f"{_LOAD_COLUMN} = CASE {quote_identifier(self.slice_by)} {' '.join(cases)} ELSE 0 END"
        return self._newest(f"{self.storage} WHERE {predicate}")

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the visible rows matching ``keys_df``, filtering by key before ranking."""
        spark = keys_df.sparkSession
        spark.catalog.refreshTable(self.storage)
        committed_df = spark.table(self.storage).filter(
            F.col(_LOAD_COLUMN) <= self.last_load
        )
        matched_df = filter_by_keys(committed_df, keys_df.select(*self.key))
        return spark.sql(self._newest("{rows}"), rows=matched_df)

    def _newest(self, rows: str) -> str:
        if not self.key:
            return f"SELECT * EXCEPT ({_LOAD_COLUMN}) FROM {rows}"
        window_spec = f"PARTITION BY {', '.join(map(quote_identifier, self.key))} ORDER BY {_LOAD_COLUMN} DESC"
        ranked_sql = f"SELECT *, rank() OVER ({window_spec}) AS _age FROM {rows}"
        return f"SELECT * EXCEPT ({_LOAD_COLUMN}, {_LIVE}, _age) FROM ({ranked_sql}) WHERE _age = 1 AND {_LIVE}"

    def create(self, spark: SparkSession, schema: StructType | str) -> StoredTable:
        """Create the managed table."""
        columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        partition_cols = ", ".join(
            map(quote_identifier, filter(None, [_LOAD_COLUMN, self.slice_by]))
        )
        spark.sql(
            f"CREATE TABLE {self.storage} ({columns_ddl}, {_LOAD_COLUMN} int)"
            " USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({partition_cols})"
        )
        return self

    def fill(self, rows: DataFrame) -> StoredTable:
        """Write ``rows`` as the initial load of a newly created table."""
        slice_spec = f", {quote_identifier(self.slice_by)}" if self.slice_by else ""
        destination = f"{self.storage} PARTITION ({_LOAD_COLUMN} = 0{slice_spec})"
        rows.sparkSession.sql(
            f"INSERT INTO {destination} BY NAME SELECT * FROM {{rows}}", rows=rows
        )
        return self

    def add_load(self, rows: DataFrame) -> StoredTable:
        """Write ``rows`` to the next load partition, replacing any uncommitted data in it.

        A plain append would pick up files from the completed tasks of a killed job. A dynamic
        partition overwrite stages its files separately and replaces the whole load directory.
        """
        self.drop_next_load(rows.sparkSession)
        load_number = self.last_load + 1
        select_sql = f"SELECT *, {load_number} AS {_LOAD_COLUMN} FROM {{rows}}"
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {self.storage} BY NAME {select_sql}", rows=rows
        )
        return replace(self, last_load=load_number)

    def drop_next_load(self, spark: SparkSession) -> None:
        partition_spec = f"PARTITION ({_LOAD_COLUMN} = {self.last_load + 1})"
        spark.sql(f"ALTER TABLE {self.storage} DROP IF EXISTS {partition_spec}")

    def drop_old_slices(self, spark: SparkSession, value: str) -> None:
        """Drop a slice's partitions that are older than its visible version."""
        slice_spec = f"{quote_identifier(self.slice_by)} = {quote_literal(value)}"
        partitions_df = spark.sql(
            f"SHOW PARTITIONS {self.storage} PARTITION ({slice_spec})"
        )
        for (path,) in partitions_df.collect():
            load_number = int(path.split("/")[0].removeprefix(f"{_LOAD_COLUMN}="))
            if load_number < self.slice_loads.get(value, 0):
                partition_spec = (
                    f"PARTITION ({_LOAD_COLUMN} = {load_number}, {slice_spec})"
                )
                spark.sql(f"ALTER TABLE {self.storage} DROP {partition_spec}")


class Change(Protocol):
    """A write operation on a single table within a load."""

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        """Write to the existing ``table``, or to a new managed table named ``spare``."""


@dataclass(frozen=True)
class Empty:
    """Replace the table with an empty one."""

    schema: StructType | str

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        return StoredTable(spare, table and table.storage).create(spark, self.schema)


@dataclass(frozen=True)
class Ensure:
    """Create an empty table if it does not already exist."""

    schema: StructType | str

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        return table or StoredTable(spare).create(spark, self.schema)


@dataclass(frozen=True)
class Replace:
    """Replace the table's schema and data. ``slice_by`` names a string column to partition by."""

    rows: DataFrame
    slice_by: str | None = None

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        new_version = StoredTable(
            spare, table and table.storage, slice_by=self.slice_by
        )
        return new_version.create(spark, self.rows.schema).fill(self.rows)


@dataclass(frozen=True)
class Erase:
    """Rewrite the table with only the rows ``without`` returns, retaining no previous version."""

    without: Callable[[DataFrame], DataFrame]

    def write(self, spark: SparkSession, table: StoredTable, spare: str) -> StoredTable:
        rows = self.without(spark.sql(table.query()))
        if table.key:
            rows = rows.withColumn(_LIVE, F.lit(True))
        new_version = StoredTable(spare, key=table.key, slice_by=table.slice_by)
        return new_version.create(spark, rows.schema).fill(rows)


@dataclass(frozen=True)
class ReplaceSlice:
    """Replace the partition where ``slice_by`` equals ``value``, leaving other files untouched."""

    rows: DataFrame
    slice_by: str
    value: str

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        table = table or StoredTable(spare, slice_by=self.slice_by).create(
            spark, self.rows.schema
        )
        table.drop_old_slices(spark, self.value)
        table = table.add_load(self.rows)
        return replace(
            table, slice_loads={**table.slice_loads, self.value: table.last_load}
        )


@dataclass(frozen=True)
class Append:
    """Append rows to the table, creating it if it does not exist."""

    rows: DataFrame

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        return (
            table.add_load(self.rows)
            if table
            else Replace(self.rows).write(spark, None, spare)
        )


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, replacing all stored rows that have the same ``key``.

    Stored rows matching ``replaced_keys`` are deleted even if they have no replacement. Each load
    writes only its changes, and periodic compaction rewrites the table without superseded rows.
    """

    rows: DataFrame
    key: Sequence[str]
    replaced_keys: DataFrame | None = None

    def write(
        self, spark: SparkSession, table: StoredTable | None, spare: str
    ) -> StoredTable:
        rows = self.rows.withColumn(_LIVE, F.lit(True))
        if self.replaced_keys is not None:
            tombstones_df = self.replaced_keys.select(
                *self.key, F.lit(False).alias(_LIVE)
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        if table and table.last_load + 1 < LOADS_BETWEEN_COMPACTIONS:
            return table.add_load(rows)
        if table:
            unchanged_df = join_null_safe(
                spark.sql(table.query()), rows, self.key, "left_anti"
            )
            rows = rows.unionByName(unchanged_df.withColumn(_LIVE, F.lit(True)))
        return replace(
            Replace(rows.filter(_LIVE)).write(spark, table, spare), key=self.key
        )
