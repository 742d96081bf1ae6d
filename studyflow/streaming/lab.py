"""Streaming jobs that monitor lab intake and stock as aliquots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyflow.functions.text import empty_to_null
from studyflow.jobs.merges import fold_into
from studyflow.plans.lab_rules import is_active, is_available, is_disposed
from studyflow.session import materialize, materialize_temporarily
from studyflow.sinks.changes import Upsert
from studyflow.sinks.target import Target
from studyflow.sources.feeds import Feeds
from studyflow.streaming.runner import Commit, Schedule, start

DAILY_RECEIPTS = "daily_receipts"
NAME_ALERTS = "aliquot_name_alerts"
STOCK = "stock_by_location"
UNPAIRED = "stock_unpaired"

# Maximum number of sample IDs (8 bytes each) to broadcast per micro-batch.
MAX_BROADCAST_SAMPLES = 2_000_000


def stream_daily_receipts(
    aliquots: DataFrame, lab: Feeds, target: Target, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Count active aliquots received per study and day, including all late-arriving records.

    Aliquots with no matching study in the static ``lab`` tables are counted under a null study.
    Each batch is pre-aggregated by sample before the join to reduce skew from pooled samples.
    The sample-to-study lookup is materialized once, when the stream starts.
    """
    study_lookup_df = materialize(
        lab["lab_sample"]
        .join(lab["sdg_user"], "sdg_id")
        .select("sample_id", empty_to_null(F.col("u_sd_study_name")).alias("study"))
    )
    agg_exprs = {
        "aliquots": F.sum("aliquots"),
        "disposed": F.sum("disposed"),
        "last_received": F.max("last_received"),
    }

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        per_sample_df = batch_df.groupBy(
            "sample_id", F.to_date("received_on").alias("received_day")
        ).agg(
            F.count("*").alias("aliquots"),
            F.count_if(is_disposed(F.col("location_id"))).alias("disposed"),
            F.max("received_on").alias("last_received"),
        )
        with materialize_temporarily(per_sample_df) as counts_df:
            sample_ids_df = counts_df.select("sample_id")
            if counts_df.count() <= MAX_BROADCAST_SAMPLES:
                sample_ids_df = F.broadcast(sample_ids_df)
            batch_studies_df = study_lookup_df.join(
                sample_ids_df, "sample_id", "left_semi"
            )
            with materialize_temporarily(
                counts_df.join(batch_studies_df, "sample_id", "left")
            ) as receipts_df:
                key_cols = ["study", "received_day"]
                commit(
                    {
                        DAILY_RECEIPTS: fold_into(
                            target, DAILY_RECEIPTS, receipts_df, key_cols, agg_exprs
                        )
                    }
                )

    received_df = aliquots.filter(
        is_active(F.col("status")) & F.col("received_on").isNotNull()
    )
    projected_df = received_df.select("sample_id", "received_on", "location_id")
    return start(projected_df, target, DAILY_RECEIPTS, process_batch, schedule)


def stream_name_alerts(
    aliquots: DataFrame, target: Target, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Report duplicate names among active aliquots before they break an inventory load."""
    named_aliquots_df = aliquots.filter(
        is_active(F.col("status")) & (F.col("name") != "")
    )
    name_counts_df = named_aliquots_df.groupBy("name").agg(
        F.count("*").alias("aliquots"),
        F.min("aliquot_id").alias("first_aliquot_id"),
        F.max("aliquot_id").alias("last_aliquot_id"),
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with target.work_table(
            NAME_ALERTS, batch_df.filter(F.col("aliquots") > 1)
        ) as alerts_df:
            commit({NAME_ALERTS: Upsert(alerts_df, ["name"])})

    return start(
        name_counts_df,
        target,
        NAME_ALERTS,
        process_batch,
        schedule,
        output_mode="update",
    )


def stream_stock(
    aliquots: DataFrame,
    details: DataFrame,
    target: Target,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Count active and available aliquots per storage location and type code from two streams.

    An aliquot is counted once both of its rows have arrived, regardless of order or delay. Without
    a watermark, a stream-stream join would keep every row in state indefinitely. Since an aliquot
    has only one row in each stream, this job stores just the unmatched rows, in a target table.
    Each batch looks up only its own IDs there and writes only the rows that it adds or matches.
    """
    aliquot_struct = F.struct("location_id", is_active(F.col("status")).alias("active"))
    detail_struct = F.struct(
        empty_to_null(F.col("u_sample_type")).alias("sample_type_code"), "u_alq_status"
    )
    events_df = aliquots.select(
        "aliquot_id", aliquot_struct.alias("place")
    ).unionByName(
        details.select("aliquot_id", detail_struct.alias("kind")),
        allowMissingColumns=True,
    )
    is_matched = F.col("place").isNotNull() & F.col("kind").isNotNull()
    available = is_available(F.col("u_alq_status"), F.col("location_id"))
    count_cols = {"aliquots": F.lit(1), "available": available.cast("int")}

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with materialize_temporarily(batch_df) as incoming_df:
            pending_df = incoming_df.limit(0)
            if target.exists(UNPAIRED):
                pending_df = target.read_keys(UNPAIRED, incoming_df)
            combined_df = incoming_df.withColumn("waited", F.lit(False)).unionByName(
                pending_df.withColumn("waited", F.lit(True))
            )
            merge_exprs = (
                F.first(col_name, ignorenulls=True).alias(col_name)
                for col_name in ("place", "kind")
            )
            merged_df = combined_df.groupBy("aliquot_id").agg(
                *merge_exprs, F.bool_or("waited").alias("waited")
            )
            with target.work_table(STOCK, merged_df) as staged_df:
                matched_df = (
                    staged_df.filter(is_matched)
                    .select("place.*", "kind.*")
                    .filter("active")
                )
                key_cols = ["location_id", "sample_type_code"]
                agg_exprs = {n: F.sum(n) for n in count_cols}
                stock_change = fold_into(
                    target,
                    STOCK,
                    matched_df.withColumns(count_cols),
                    key_cols,
                    agg_exprs,
                )
                resolved_df = staged_df.filter(is_matched & F.col("waited"))
                unpaired_change = Upsert(
                    staged_df.filter(~is_matched).drop("waited"),
                    ["aliquot_id"],
                    resolved_df,
                )
                commit({STOCK: stock_change, UNPAIRED: unpaired_change})

    return start(events_df, target, STOCK, process_batch, schedule)
