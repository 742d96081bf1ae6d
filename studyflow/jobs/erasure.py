"""Erase subjects who have withdrawn consent from all data stored in a target."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.identifiers import md5_pseudonym
from studyflow.functions.sql_text import quote_identifier
from studyflow.jobs import tables
from studyflow.jobs.refresh import purge_identities
from studyflow.operators.joins import build_key_bloom_filter, split_by_bloom_filter
from studyflow.operators.rows import union_all
from studyflow.plans import forms
from studyflow.plans.identity import FORM_SYSTEM, LAB_SYSTEM
from studyflow.session import get_broadcast_threshold, materialize_temporarily
from studyflow.sinks.changes import Erase
from studyflow.sinks.target import Target

_SUBJECT = "subject"
_RECORD = "record"
_GROUP = "group"

# String columns that identify a person in a published or quarantine table.
_KEY_KIND_BY_COLUMN = {
    "ehb_id": _SUBJECT,
    "study_id": _RECORD,
    "visit_id": _RECORD,
    "sample_subject_id": _GROUP,
    "sample_subject_name": _GROUP,
}

# Maximum overhead in bytes of a Spark row with a single string column.
_KEY_ROW_BYTES = 24


def erase_subjects(target: Target, requests: DataFrame, link: DataFrame) -> None:
    """Erase the records listed in ``requests.study_id`` and all other data for their subjects.

    ``link`` is the unhashed crosswalk, which a refreshed target no longer contains. For each
    subject with a requested form record, every row referencing their pseudonym, form records or
    sample group names is deleted. Other rows are unchanged, including their ids.

    All tables are updated in one commit, and their earlier versions and any crosswalks are deleted.
    The operation is idempotent. A later load restores any data still present in the feeds, and
    mirrors and CSV exports must be regenerated.
    """
    stored_tables = target.read_together(
        [n for n in target.tables() if n not in tables.CROSSWALKS]
    )
    ids_df = link.select("ehb_id", "external_system_id", "external_id")
    # Resolving the keys reads both inputs twice, and either may be expensive to decode. Store the
    # crosswalk as a work table so that a purge also finds copies left behind by a killed run.
    with (
        materialize_temporarily(requests.select("study_id")) as requested_df,
        target.work_table(tables.LINK, ids_df) as crosswalk_df,
        materialize_temporarily(
            resolve_erasure_keys(requested_df, crosswalk_df)
        ) as withdrawn,
        materialize_temporarily(build_key_bloom_filter(withdrawn)) as bloom_filter,
    ):
        oversized_kinds = _find_kinds_over_broadcast_limit(withdrawn)
        drop_withdrawn = partial(
            _drop_withdrawn_rows,
            withdrawn=withdrawn,
            sieve=bloom_filter,
            numerous=oversized_kinds,
        )
        changes = {
            name: Erase(partial(drop_withdrawn, ties=key_cols))
            for name, df in stored_tables.items()
            if (key_cols := _get_key_columns(df))
        }
        target.publish(changes)
    target.drop_work_tables([*stored_tables, tables.EXPORT, tables.RAW_EXPORT])
    purge_identities(target)


def resolve_erasure_keys(requests: DataFrame, link: DataFrame) -> DataFrame:
    """Return each ``key`` to erase with its ``kind``: pseudonym, form record or group name."""
    system_id = F.col("external_system_id")
    external_id = F.col("external_id")
    requested_df = requests.select(F.col("study_id").alias("external_id"))
    subjects_df = link.filter(system_id == FORM_SYSTEM).join(
        requested_df, "external_id", "left_semi"
    )
    subject_links_df = link.join(
        subjects_df.select("ehb_id").distinct(), "ehb_id", "left_semi"
    )
    keys_by_kind = F.create_map(
        *(F.lit(_SUBJECT), md5_pseudonym(F.col("ehb_id"))),
        *(F.lit(_RECORD), F.when(system_id == FORM_SYSTEM, external_id)),
        *(F.lit(_GROUP), F.when(system_id == LAB_SYSTEM, external_id)),
    )
    key_dfs = (
        subject_links_df.select(F.explode(keys_by_kind)),
        requested_df.select(F.lit(_RECORD), external_id),
    )
    return union_all(df.toDF("kind", "key") for df in key_dfs).dropna().distinct()


def _get_key_columns(rows: DataFrame) -> dict[str, Column]:
    """Return a table's key columns by kind.

    Form tables have arbitrary column names, so their first column is used as the record key.
    """
    if forms.EXPORT_ID in rows.columns:
        return {_RECORD: F.col(quote_identifier(rows.columns[0]))}
    dtypes = dict(rows.dtypes)
    key_cols = {
        kind: F.col(name)
        for name, kind in _KEY_KIND_BY_COLUMN.items()
        if dtypes.get(name) == "string"
    }
    if "subject_id" in dtypes:
        key_cols[_SUBJECT] = md5_pseudonym(F.col("subject_id"))
    if {"record_id", "external_system_id"} <= dtypes.keys():
        key_cols[_RECORD] = F.when(
            F.col("external_system_id") == FORM_SYSTEM, F.col("record_id")
        )
    if "cells" in dtypes:
        key_cols[_RECORD] = F.get("cells", 0)
    return key_cols


def _find_kinds_over_broadcast_limit(withdrawn: DataFrame) -> set[str]:
    """Return the kinds whose withdrawn keys exceed the session's broadcast threshold."""
    sizes_df = withdrawn.groupBy("kind").agg(
        F.sum(F.octet_length("key") + _KEY_ROW_BYTES)
    )
    threshold = get_broadcast_threshold(withdrawn.sparkSession)
    return {kind for kind, size in sizes_df.collect() if size > threshold}


def _drop_withdrawn_rows(
    rows: DataFrame,
    ties: Mapping[str, Column],
    withdrawn: DataFrame,
    sieve: DataFrame,
    numerous: Collection[str],
) -> DataFrame:
    """Anti-join ``rows`` against the withdrawn keys, using the join keys in ``ties``.

    Broadcast kinds need a single scan. Kinds in ``numerous`` are too large to broadcast and take a
    second scan, so that only rows matching the Bloom filter ``sieve`` are shuffled.
    """

    def anti_join_withdrawn(df: DataFrame, kind: str) -> DataFrame:
        keys_df = withdrawn.filter(F.col("kind") == kind).select(
            F.col("key").alias("_withdrawn")
        )
        keys_df = keys_df if kind in numerous else F.broadcast(keys_df)
        return df.join(keys_df, ties[kind] == F.col("_withdrawn"), "left_anti")

    rows = reduce(
        anti_join_withdrawn, [kind for kind in ties if kind not in numerous], rows
    )
    shuffle_kinds = [kind for kind in ties if kind in numerous]
    probe_keys = ([F.lit(kind), ties[kind].cast("string")] for kind in shuffle_kinds)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, sieve, *probe_keys)
    return unmatched_df.union(reduce(anti_join_withdrawn, shuffle_kinds, candidates_df))
