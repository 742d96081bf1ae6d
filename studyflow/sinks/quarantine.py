"""Rejected row handling: quarantine invalid rows, or fail the load in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame


class RejectedRowsError(ValueError):
    """A strict load found invalid rows. The message gives counts by reason but no row data."""

    def __init__(self, table: str, counts: dict[str, int]):
        reasons = ", ".join(
            f"{count} {reason}" for reason, count in sorted(counts.items())
        )
        super().__init__(f"{table} was not loaded: {reasons}")
        self.table = table
        self.counts = counts


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_rejects"


def raise_on_rejects(table: str, rejects_df: DataFrame) -> None:
    """Raise :class:`RejectedRowsError` with counts by ``reason`` if ``rejects_df`` is not empty."""
    if counts := dict(rejects_df.groupBy("reason").count().collect()):
        raise RejectedRowsError(table, counts)
