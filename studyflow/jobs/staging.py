"""Validate the identity and form feeds and replace their staging tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyflow.functions.expressions import lookup
from studyflow.jobs import tables
from studyflow.operators.numbering import number_stored_rows
from studyflow.plans import dictionary, forms, identity, lab, portal, raw_exports
from studyflow.session import run_in_parallel, materialize_temporarily
from studyflow.sinks.changes import Change, Empty, Ensure, Replace
from studyflow.sinks.quarantine import quarantine_table_name, raise_on_rejects
from studyflow.sinks.target import Target
from studyflow.sources.csv_files import read_export_files
from studyflow.sources.feeds import Feeds

FEEDS = ("identity", "forms")
PROTOCOL_SOURCES = "protocol_sources"
SOURCE_OUTCOMES = "source_outcomes"


class PortalOutageError(RuntimeError):
    """Raised when all protocol requests, or all requests for their sources, go unanswered."""


def stage_all(
    target: Target, feeds: Feeds, only: Collection[str] = FEEDS, strict: bool = False
) -> None:
    """Stage the identity crosswalk and the forms in parallel, or just the feeds in ``only``."""
    jobs = {
        "identity": lambda: stage_links(target, feeds["portal_responses"], strict),
        "forms": lambda: stage_forms(
            target, feeds["form_exports"], feeds["form_dictionary"], strict
        ),
    }
    run_in_parallel(target.spark, {feed: jobs[feed] for feed in only})


def stage_links(target: Target, responses: DataFrame, strict: bool = False) -> None:
    """Replace the crosswalk with the records of all listed sources and ensure the run log exists.

    Invalid rows, undecodable bodies and unanswered paths are quarantined. With ``strict``, they
    fail the load instead. An outage always fails the load if the target already has subject tables.
    """
    listings_df = portal.decode_listings(portal.LISTINGS.latest(responses))
    with ExitStack() as stack:
        listings_df = stack.enter_context(materialize_temporarily(listings_df))
        sources_df = portal.explode_listings(listings_df)
        path_statuses = portal.expected_path_statuses(responses, sources_df)
        if {tables.LINK, tables.PORTAL_SUBJECT} & set(target.tables()):
            raise_on_outage(path_statuses)
        candidates_df = identity.build_listed_candidates(responses, sources_df)
        candidates_df = candidates_df.withColumn(
            "rejected", F.col("reason").isNotNull()
        )
        stored_df = stack.enter_context(
            target.work_table(tables.LINK, candidates_df, ["rejected"])
        )
        unanswered_df = path_statuses.filter("NOT answered").withColumn(
            "reason", F.lit(portal.UNANSWERED)
        )
        rejects_df = (
            identity.rejected_links(stored_df.filter("rejected"))
            .unionByName(
                portal.undecodable_bodies(listings_df), allowMissingColumns=True
            )
            .unionByName(
                unanswered_df.select("url_path", "reason"), allowMissingColumns=True
            )
        )
        if strict:
            raise_on_rejects(tables.LINK, rejects_df)
        crosswalk_df = identity.accepted_links(
            number_stored_rows(stored_df.filter("NOT rejected")), ["id"]
        )
        target.publish(
            {
                tables.LINK: Replace(crosswalk_df),
                quarantine_table_name(tables.LINK): Replace(rejects_df),
                tables.RUN_LOG: Ensure(tables.RUN_LOG_SCHEMA),
            }
        )


def raise_on_outage(path_statuses: DataFrame) -> None:
    """Raise :class:`PortalOutageError` if all paths of any one kind went unanswered.

    ``path_statuses`` is the output of :func:`portal.expected_path_statuses`.
    """
    kind_status_df = path_statuses.groupBy("kind").agg(
        F.count("*").alias("paths"), F.bool_or("answered").alias("up")
    )
    for kind, path_count, _ in kind_status_df.filter("NOT up").collect():
        raise PortalOutageError(
            f"the portal answered none of {path_count} {kind} requests"
        )


def stage_protocol_sources(target: Target, responses: DataFrame) -> None:
    """Stage each protocol's data sources and quarantine undecodable listings."""
    listings_df = portal.decode_listings(portal.LISTINGS.latest(responses))
    target.publish(
        {
            PROTOCOL_SOURCES: Replace(portal.explode_listings(listings_df)),
            quarantine_table_name(PROTOCOL_SOURCES): Replace(
                portal.undecodable_bodies(listings_df)
            ),
        }
    )


def stage_source_outcomes(target: Target, responses: DataFrame) -> None:
    """Stage each listed source's response outcome and quarantine undecodable envelopes."""
    with target.work_table(
        SOURCE_OUTCOMES, portal.summarize_envelopes(responses)
    ) as outcomes_df:
        rejects_df = outcomes_df.filter(F.col("outcome") == portal.UNDECODABLE).select(
            "response_id",
            portal.ENVELOPES.path().alias("url_path"),
            F.col("outcome").alias("reason"),
        )
        target.publish(
            {
                SOURCE_OUTCOMES: Replace(outcomes_df),
                quarantine_table_name(SOURCE_OUTCOMES): Replace(rejects_df),
            }
        )


def stage_forms(
    target: Target, exports: DataFrame, data_dictionary: DataFrame, strict: bool = False
) -> dict[str, dictionary.Form]:
    """Replace the table of each form in the data dictionary and return the forms by table name.

    Legacy form tables are left empty. Invalid exports are quarantined in full. With ``strict``,
    they fail the load instead.
    """
    staged = list(dictionary.collect_staged_forms(data_dictionary).values())
    form_exports_df = forms.select_form_exports(exports, staged)
    with route_exports_by_form(target, form_exports_df, staged) as (
        form_tables,
        rejects_df,
    ):
        if strict:
            raise_on_rejects(tables.EXPORT, rejects_df)
        changes: dict[str, Change] = {
            quarantine_table_name(tables.EXPORT): Replace(rejects_df)
        }
        for form in staged:
            form_df = form_tables[form.name]
            changes[form.name] = (
                Empty(form_df.schema) if form.is_legacy else Replace(form_df)
            )
        target.publish(changes)
    return {form.name: form for form in staged}


@contextmanager
def route_exports_by_form(
    target: Target, exports: DataFrame, staged: Sequence[dictionary.Form]
) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """Parse :func:`forms.select_form_exports` output and yield form tables and rejected exports.

    Each export is parsed once, and each table reads only its own partition of the result.
    """
    _reject_reserved_names(form.name for form in staged)
    form_numbers = {form.name: number for number, form in enumerate(staged, start=1)}
    numbered_df = exports.withColumn(
        "form_no", lookup(form_numbers, F.col("form_name"))
    )
    partition_key = F.when(F.col("reason").isNull(), F.col("form_no")).otherwise(0)
    routed_df = forms.validate_exports(numbered_df).withColumn("form_no", partition_key)
    with target.work_table(
        tables.EXPORT, routed_df, partition_by=["form_no"]
    ) as stored_df:
        rejects_df, *form_partitions = (
            stored_df.filter(F.col("form_no") == n) for n in range(len(staged) + 1)
        )
        form_tables = {
            form.name: forms.to_form_table(partition_df, form.columns)
            for form, partition_df in zip(staged, form_partitions)
        }
        yield form_tables, forms.rejected_exports(rejects_df)


def stage_csv_folder(
    target: Target, table: str, folder: str, schema: str, strict: bool = False
) -> None:
    """Replace ``table`` with the records from a folder of CSV files for a single form.

    ``schema`` declares the form's string columns. Invalid files are quarantined in full. With
    ``strict``, they fail the load instead.
    """
    columns = StructType.fromDDL(schema).names
    # Rebalance to coalesce small files and distribute the parts of large files across partitions.
    files_df = read_export_files(target.spark, folder).hint("rebalance")
    validated_df = forms.validate_exports(
        files_df.withColumn("form_width", F.lit(len(columns)))
    )
    with target.work_table(table, validated_df) as stored_df:
        rejects_df = stored_df.filter(F.col("reason").isNotNull()).select(
            "export_id", "file", "reason"
        )
        if strict:
            raise_on_rejects(table, rejects_df)
        records_df = forms.to_form_table(forms.accepted_records(stored_df), columns)
        target.publish(
            {
                table: Replace(records_df),
                quarantine_table_name(table): Replace(rejects_df),
            }
        )


def stage_raw_exports(
    target: Target, exports: DataFrame, data_dictionary: DataFrame
) -> dict[str, dictionary.Form]:
    """Split project exports into one table per project and form; return the forms by table name."""
    current_forms = [
        form
        for form in dictionary.collect_all_forms(data_dictionary)
        if not form.is_legacy
    ]
    forms_by_table = {
        f"raw__{form.project}__{form.name}": form for form in current_forms
    }
    form_numbers = {name: number for number, name in enumerate(forms_by_table)}
    table_name = F.concat_ws("__", F.lit("raw"), "project", "form_name")
    routed_df = raw_exports.split_forms(exports, data_dictionary).select(
        "export_id",
        "record_no",
        "cells",
        lookup(form_numbers, table_name).cast("int").alias("form_no"),
    )
    with target.work_table(
        tables.RAW_EXPORT, routed_df, partition_by=["form_no"]
    ) as stored_df:
        records_by_table = {
            name: stored_df.filter(F.col("form_no") == form_numbers[name])
            for name in forms_by_table
        }
        target.publish(
            {
                name: Replace(forms.to_form_table(records_by_table[name], form.columns))
                for name, form in forms_by_table.items()
            }
        )
    return forms_by_table


def read_form_records(
    target: Target, forms_by_table: Mapping[str, dictionary.Form]
) -> DataFrame:
    """Union the records of several form tables, with their values in the ``cells`` array."""
    schema = "project string, form_name string, export_id long, record_no int, cells array<string>"
    records_df = target.spark.createDataFrame([], schema).limit(0)
    for name, form_df in target.read_together(forms_by_table).items():
        form = forms_by_table[name]
        labeled_df = forms.from_form_table(form_df).select(
            F.lit(form.project), F.lit(form.name), "*"
        )
        records_df = records_df.union(labeled_df)
    return records_df


def _reject_reserved_names(form_names: Iterable[str]) -> None:
    """Raise if a form's table would overwrite a table published by another job."""
    reserved = {
        tables.LINK,
        tables.PORTAL_SUBJECT,
        tables.RUN_LOG,
        tables.GENOMIC_SAMPLE,
    }
    reserved |= {
        tables.EXPORT,
        *tables.CLINICAL,
        *(extract.spec.name for extract in lab.EXTRACTS),
    }
    reserved |= {quarantine_table_name(name) for name in reserved}
    if conflicts := sorted(reserved.intersection(form_names)):
        raise ValueError(
            f"forms cannot be named like warehouse tables: {', '.join(conflicts)}"
        )
