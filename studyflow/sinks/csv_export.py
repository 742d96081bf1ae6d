"""Globally sorted CSV exports, whose row order is preserved when files are read in name order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyflow.operators.numbering import number_by_file
from studyflow.sinks.target import Target

# RFC 4180 quoting that preserves whitespace, line breaks and microseconds. Nulls and empty strings
# are indistinguishable.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark pads part file numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000


def export_ordered(
    target: Target, name: str, df: DataFrame, sort_cols: Sequence[Column]
) -> str:
    """Export ``df`` as sorted CSV files to the target's directory ``name`` and return its location.

    Each task sorts one range partition and writes it as one file. The directory backs a CSV table
    in the catalog. An existing export is renamed to ``<name>__previous`` only after the new one is
    fully written, and is dropped only after the new one has been swapped in.
    """
    spark = target.spark
    export_table, staging_table, backup_table = (
        target.catalog_name(name + suffix)
        for suffix in ("", "__unfinished", "__previous")
    )
    aqe_conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = max(
        int(spark.conf.get(key, "1"))
        for key in (aqe_conf_key, "spark.sql.shuffle.partitions")
    )
    partitioned_df = df.repartitionByRange(
        *([MAX_FILES] if num_partitions > MAX_FILES else []), *sort_cols
    )
    writer = partitioned_df.sortWithinPartitions(*sort_cols).write.format("csv")
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=0).mode("overwrite").saveAsTable(
        staging_table
    )
    if spark.catalog.tableExists(export_table):
        spark.sql(f"DROP TABLE IF EXISTS {backup_table}")
        spark.sql(f"ALTER TABLE {export_table} RENAME TO {backup_table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {export_table}")
    spark.sql(f"DROP TABLE IF EXISTS {backup_table}")
    return dict(
        row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {export_table}").collect()
    )["Location"]


def read_ordered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, adding each record's global row number as ``record_no``.

    Ordering relies on each multi-line CSV file being read sequentially by a single task.
    """
    records_df = (
        spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
    )
    indexed_df = records_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_read": F.monotonically_increasing_id(),
        }
    )
    file_row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_read"))
    return number_by_file(indexed_df, file_row_number, "record_no").drop("_read")
