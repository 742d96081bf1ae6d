"""Streaming jobs that append incoming exports to form tables and typed visits.

A ledger table in the target records every processed export, so redeliveries are always ignored.
Unlike Spark's streaming deduplication, this drops duplicates within a batch before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from studyflow.jobs import tables
from studyflow.jobs.merges import ledger_of, unconsumed
from studyflow.jobs.staging import route_exports_by_form
from studyflow.plans import clinical, forms
from studyflow.plans.dictionary import Form
from studyflow.sinks.changes import Append, Change, Ensure
from studyflow.sinks.quarantine import quarantine_table_name
from studyflow.sinks.target import Target
from studyflow.streaming.runner import Commit, Schedule, start

STREAMED_VISITS = "visit_by_record"

_EXPORT_KEY = ("export_id", "project", "form_name")


def stream_forms(
    exports: DataFrame,
    staged: Sequence[Form],
    target: Target,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append each incoming export to its form's table, or to the quarantine table if rejected.

    This is an alternative to batch form staging; do not use both on the same target.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        unprocessed_df = unconsumed(target, tables.EXPORT, batch_df)
        form_exports_df = forms.select_form_exports(unprocessed_df, staged)
        with route_exports_by_form(target, form_exports_df, staged) as (
            form_tables,
            rejects_df,
        ):
            changes: dict[str, Change] = {
                quarantine_table_name(tables.EXPORT): Append(rejects_df),
                ledger_of(tables.EXPORT): Append(
                    unprocessed_df.select(*_EXPORT_KEY).distinct()
                ),
            }
            for form in staged:
                form_df = form_tables[form.name]
                changes[form.name] = (
                    Ensure(form_df.schema) if form.is_legacy else Append(form_df)
                )
            commit(changes)

    return start(exports, target, tables.EXPORT, process_batch, schedule)


def stream_visits(
    exports: DataFrame,
    visit_form: Form,
    link: DataFrame,
    target: Target,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append typed, pseudonymized visits, keyed by export ID and record number.

    ``link`` is a stored, pseudonymized crosswalk that is read in every micro-batch.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        unprocessed_df = unconsumed(target, STREAMED_VISITS, batch_df)
        form_exports_df = forms.select_form_exports(unprocessed_df, [visit_form])
        with target.work_table(
            STREAMED_VISITS, forms.validate_exports(form_exports_df)
        ) as validated_df:
            records_df = forms.to_form_table(
                forms.accepted_records(validated_df), visit_form.columns
            )
            visits_df = clinical.visits(
                records_df, link, keep=["export_id", "record_no"]
            )
            rejects_df = clinical.find_unparseable_measures(records_df).unionByName(
                forms.rejected_exports(validated_df).select("export_id", "reason"),
                allowMissingColumns=True,
            )
            commit(
                {
                    STREAMED_VISITS: Append(visits_df),
                    quarantine_table_name(STREAMED_VISITS): Append(rejects_df),
                    ledger_of(STREAMED_VISITS): Append(
                        validated_df.select("export_id").distinct()
                    ),
                }
            )

    return start(exports, target, STREAMED_VISITS, process_batch, schedule)
