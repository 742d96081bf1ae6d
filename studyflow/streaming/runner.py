"""Run file-source streaming queries with exactly-once commits to a target.

These jobs use no watermarks because clinical data can arrive months late and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studyflow.sinks.changes import Change
from studyflow.sinks.target import Target
from studyflow.sources.feeds import SCHEMAS

Commit = Callable[[Mapping[str, Change]], None]
"""Callback that atomically publishes a micro-batch's changes together with its batch ID."""

# State is never evicted, so keep it on disk with RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and state partitioning settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available data and
    stops. ``state_partitions`` is fixed on the query's first run and defaults to the session's
    number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_feed_stream(
    spark: SparkSession, feed: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files of the input table ``feed`` as they arrive in ``path``."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    # With the default maxFileAge, Spark skips files more than a week older than the newest one.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def start(
    stream_df: DataFrame,
    target: Target,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch to ``process_batch``.

    Spark replays a batch if the query stopped before checkpointing its completion. The target
    records the last committed batch ID, so replays are not written twice. The checkpoint is stored
    under the target's location so that the two stay in sync.
    """
    marker_key = f"stream_{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > int(target.mark(marker_key) or -1):
            process_batch(
                batch_df,
                lambda changes: target.publish(changes, {marker_key: str(batch_id)}),
            )
        else:
            # A replayed batch must still be fully consumed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(process_batch_once).outputMode(
        output_mode
    )
    trigger_options = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_CONFIG.items()
    }
    if schedule.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    with _override_spark_conf(spark, settings):
        return writer.trigger(**trigger_options).start(
            checkpointLocation=f"{target.location}/_streams/{name}"
        )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, which a streaming query copies at startup."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
