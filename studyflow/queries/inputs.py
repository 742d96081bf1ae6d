"""Helpers for opening a folder of raw feeds as query input."""

from __future__ import annotations

from pyspark.sql import SparkSession

from studyflow.plans.warehouse import Warehouse
from studyflow.session import apply_defaults
from studyflow.sources.feeds import Feeds, ParquetFeeds


def open_feeds(spark: SparkSession, folder: str) -> Feeds:
    return ParquetFeeds(apply_defaults(spark), folder)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(open_feeds(spark, folder))
