"""Consecutive row numbers without a global sort or a single-partition window."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast the per-file offsets (about 100 bytes each) for up to this many files.
MAX_BROADCAST_FILES = 1_000_000


def number_stored_rows(df: DataFrame, output_col: str = "id") -> DataFrame:
    """Prepend a column of row numbers from 1 to N to an unfiltered scan of Parquet files.

    A row's number is its position in its file plus the row count of all earlier files. Both depend
    only on the stored data, so the rows are not shuffled and task retries assign the same numbers.
    """
    position = (F.col("_metadata.row_index") + 1).alias("_place")
    with_position = df.select(
        "*", F.col("_metadata.file_name").alias("_file"), position
    )
    return number_by_file(with_position, F.col("_place"), output_col).drop("_place")


def number_by_file(df: DataFrame, position: Column, output_col: str) -> DataFrame:
    """Number rows by their ``_file`` column and their consecutive, 1-based ``position`` in it.

    One count per file is collected to the driver, which is less than Spark holds to plan the scan.
    """
    row_counts = dict(sorted(df.groupBy("_file").count().collect()))
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(row_counts, pa.string()),
                "_offset": pa.array(
                    [0, *accumulate(row_counts.values())][:-1], pa.int64()
                ),
            }
        )
    )
    if len(row_counts) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    data_cols = [column for column in df.columns if column != "_file"]
    return df.join(offsets, "_file").select(
        (F.col("_offset") + position).alias(output_col), *data_cols
    )
