"""Test scans, shuffles, broadcasts and per-task load when inputs exceed the broadcast threshold."""

import datetime
import re
import threading

import pytest
from pyspark.sql import functions as F

from studyflow.jobs.erasure import erase_subjects
from studyflow.operators import constraints, joins
from studyflow.plans.lab import ALIQUOTS, EXTRACTS, VISITS, list_studies
from studyflow.plans.warehouse import Warehouse
from studyflow.quality.links import check_group_ownership
from studyflow.reports import lineage
from studyflow.session import materialize
from studyflow.sinks.changes import Replace, StoredTable
from tests.helpers import (
    row_multiset,
    make_envelope_response,
    list_files,
    make_df,
    make_listing_response,
    make_subject,
)


@pytest.fixture(autouse=True)
def no_broadcast_by_size(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_plan_nodes(df, capsys):
    """Return the physical plan tree as text (the final plan with row counts, if ``df`` has run)."""
    df.explain("formatted")
    return re.split(r"== Initial Plan ==|\n\n", capsys.readouterr().out)[0]


def test_find_roots_does_not_accumulate_joins_in_final_plan(spark, capsys):
    aliquots_df = make_df(spark, "aliquot", [{"aliquot_id": n} for n in range(1, 7)])
    edges_df = make_df(
        spark, "aliquot_formulation", [(1, 3), (2, 3), (3, 4), (5, 6), (6, 5)]
    )
    result_df = lineage.find_roots(aliquots_df, edges_df)
    reachable = [
        (n, root, depth) for root in (1, 2) for depth, n in enumerate((root, 3, 4))
    ]
    assert row_multiset(result_df) == row_multiset(
        [*reachable, (5, None, None), (6, None, None)]
    )
    assert get_plan_nodes(result_df, capsys).count("Join") == 1


def count_shuffled_rows(df, capsys):
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_plan_nodes(df, capsys)
    )
    return sum(map(float, counts))


@pytest.fixture
def judge_names(spark):
    """Return a duplicate-key check on 2,000 rows per study. Study 0 has two null names and a duplicate pair."""
    name_expr = "CASE WHEN id IN (0, 1, 2) THEN NULL WHEN id IN (4, 5, 6) THEN 'twin' ELSE hex(id) END"
    df = spark.range(4000).selectExpr(
        "id", "id % 2 study", f"{name_expr} name", "string(NULL) reason"
    )
    spec = constraints.TableSpec("tubes", "id", (), key="name")
    return lambda: constraints.flag_duplicate_keys(
        materialize(df), spec, scope=["study"]
    )


def test_duplicate_key_check_shuffles_only_candidate_rows(judge_names, capsys):
    assert 0 < count_shuffled_rows(judge_names(), capsys) < 20


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_duplicate_key_check_is_exact_for_any_bloom_filter_size(
    judge_names, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    expected = [
        (n, "duplicate_key" if n in (0, 2, 4, 6) else None) for n in range(4000)
    ]
    assert row_multiset(judge_names(), "id", "reason") == row_multiset(expected)


@pytest.fixture
def shuffled_for(monkeypatch, capsys):
    """Record the number of rows shuffled when writing each table."""
    counts = {}
    original_fill = StoredTable.fill
    lock = threading.Lock()

    def count_and_fill(table, df):
        with lock:
            counts[re.search(r"(\w+)__v", table.storage)[1]] = count_shuffled_rows(
                df, capsys
            )
        return original_fill(table, df)

    monkeypatch.setattr(StoredTable, "fill", count_and_fill)
    return counts


def test_erasure_shuffles_only_deletion_candidates(spark, target, shuffled_for):
    key_exprs = (
        "md5(string(nullif(id, 0))) ehb_id",
        "concat('R', nullif(id, 1)) visit_id",
    )
    target.publish({"visit": Replace(spark.range(4000).selectExpr("id", *key_exprs))})
    records = [(7, 1, "R8"), (7, 1, "R9"), (7, 2, "R10")]
    link_df = make_df(
        spark, "ehb_id int, external_system_id int, external_id string", records
    )
    erase_subjects(
        target, make_df(spark, "study_id string", [("R8",), (None,)]), link_df
    )
    assert row_multiset(target.read("visit"), "id") == row_multiset(
        [(n,) for n in range(4000) if n not in (7, 8, 9)]
    )
    assert 0 < shuffled_for["visit"] < 20


def with_row_counter(df):
    """Return the DataFrame and an accumulator incremented each time one of its rows is evaluated."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def increment():
        row_counter.add(1)
        return True

    return df.filter(F.udf(increment, "boolean").asNondeterministic()()), row_counter


LINK_ID_SCHEMA = "ehb_id int, external_system_id int, external_id string"


def test_erasure_evaluates_inputs_once_and_retains_no_copies(spark, target):
    target.publish(
        {
            "visit": Replace(
                make_df(spark, "visit_id string", [("R8",), ("R9",), ("R1",)])
            )
        }
    )
    files_before = list_files(target.location)
    link_df, link_counter = with_row_counter(
        make_df(spark, LINK_ID_SCHEMA, [(7, 1, "R8"), (7, 1, "R9")])
    )
    requests_df, request_counter = with_row_counter(
        make_df(spark, "study_id string", [("R8",)])
    )
    erase_subjects(target, requests_df, link_df)
    assert row_multiset(target.read("visit")) == row_multiset([("R1",)])
    assert (link_counter.value, request_counter.value) == (2, 1)
    assert all(
        "visit__v" in str(file) for file in list_files(target.location) - files_before
    )


# The single pseudonym fits within a 100-byte broadcast threshold, but the five record IDs do not.
@pytest.mark.parametrize("limit, scans", [("10m", 1), ("100", 2), ("-1", 2)])
def test_erasure_scans_table_once_if_keys_fit_broadcast_threshold(
    spark, target, settings, monkeypatch, capsys, limit, scans
):
    retained_rows = [
        (None, None),
        (8, "R1"),
        (8, "R1"),
        (8, ""),
        (None, "r8"),
        (9, "G7"),
        (9, "X7"),
    ]
    erased_rows = [
        (7, None),
        (7, "R1"),
        (None, "R8"),
        (8, "R9"),
        (8, "R9"),
        (8, "unlinked"),
        (8, "R0"),
    ]
    visits_df = make_df(spark, "id int, visit_id string", retained_rows + erased_rows)
    target.publish(
        {"visit": Replace(visits_df.selectExpr("*", "md5(string(id)) ehb_id"))}
    )
    records = [
        (7, 1, "R7"),
        (7, 1, "R8"),
        (7, 1, "R9"),
        (7, 1, "R9"),
        (7, 1, None),
        (7, 2, "G7"),
    ]
    link_df = make_df(
        spark,
        LINK_ID_SCHEMA,
        [*records, (7, None, "X7"), (None, 1, "R0"), (None, 1, "R1")],
    )
    requests_df = make_df(
        spark, "study_id string", [("R8",), ("R8",), ("unlinked",), ("R0",), (None,)]
    )
    plans, original_fill = [], StoredTable.fill

    def capture_plan_and_fill(table, df):
        plans.append(get_plan_nodes(df, capsys))
        return original_fill(table, df)

    monkeypatch.setattr(StoredTable, "fill", capture_plan_and_fill)
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    for batch_df in (requests_df, requests_df.limit(0)):
        erase_subjects(target, batch_df, link_df)
        assert row_multiset(target.read("visit"), "id", "visit_id") == row_multiset(
            retained_rows
        )
    assert plans[0].count("visit__v") == scans


def test_decoded_crosswalk_is_not_auto_broadcast(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    sources = list(range(1, 2001))
    responses = [
        make_listing_response(0, 1, sources),
        *(make_envelope_response(n, n, [make_subject(n, f"G{n}")]) for n in sources),
    ]
    feeds = {
        "portal_responses": materialize(make_df(spark, "portal_responses", responses))
    }
    schema = "sdg_id bigint, sample_subject_id string, external_reference string"
    groups_df = make_df(spark, schema, [(1, "G1", "1"), (2, "other", "2")])
    result_df = check_group_ownership(
        groups_df, Warehouse(feeds).staged_link(repeats=False)
    )
    assert "Broadcast" not in get_plan_nodes(result_df, capsys)
    assert row_multiset(result_df) == row_multiset(
        [(1, "G1", 1, "no_chart_number"), (2, "other", 0, "no_subject")]
    )


@pytest.fixture
def large_study(spark):
    """A study of 4,000 aliquots, of which the first two share a name."""
    aliquot_ids = range(4000)
    lab = {
        "sdg": [(1, "G1", "123", "V")],
        "sdg_user": [(1, "Site", "7316")],
        "lab_sample": [(10, 1, None, None, "V")],
        "sample_user": [(10, "Arm", "V1", None)],
        "aliquot": [(n, f"A{max(n, 1)}", 10, None, 1, 7, "V") for n in aliquot_ids],
        "aliquot_user": [
            {"aliquot_id": n, "u_sample_type": "BLD"} for n in aliquot_ids
        ],
        "aliquot_formulation": [(2, 3)],
        "lab_unit": [(1, "mL")],
        "phrase_entry": [("BLD", "Blood")],
    }
    return {name: make_df(spark, name, rows) for name, rows in lab.items()}


@pytest.fixture
def small_study(spark):
    """Lab tables with 2,000 groups, each with one sample and one aliquot. Three groups are in study 7316."""
    in_study_ids = (-(2**63), 7, 2**63 - 1)
    ids = [*in_study_ids, *range(8, 2005)]
    lab = {
        "sdg": [(n, f"G{n}", "123", "V") for n in ids],
        "sdg_user": [
            (n, "Site", "7316" if n in in_study_ids else "other") for n in ids
        ],
        "lab_sample": [(n, n, None, None, "V") for n in ids]
        + [(1, None, None, None, "V")],
        "sample_user": [(n, "Arm", f"V{n}", None) for n in [*ids, 1]],
        "aliquot": [(n, f"A{n}", n, None, 1, 7, "V") for n in [*ids, 1]],
        "aliquot_user": [{"aliquot_id": n, "u_sample_type": "BLD"} for n in [*ids, 1]],
        "aliquot_formulation": [(8, n) for n in [*ids, None]],
        "lab_unit": [(1, "mL")],
        "phrase_entry": [("BLD", "Blood")],
    }
    return {
        name: make_df(spark, name, rows) for name, rows in lab.items()
    }, in_study_ids


def test_aliquots_from_other_studies_are_not_shuffled(small_study, capsys):
    lab, _ = small_study
    assert (
        0
        < count_shuffled_rows(ALIQUOTS.candidates(lab, "7316"), capsys)
        < lab["sdg"].count() + 100
    )


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_study_aliquots_are_exact_for_any_bloom_filter_size(
    small_study, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    lab, in_study_ids = small_study
    actual = row_multiset(
        ALIQUOTS.candidates(lab, "7316"),
        "aliquot_id",
        "visit_name",
        "parent_aliquot_id",
    )
    assert actual == row_multiset([(n, f"V{n}", 8) for n in in_study_ids])


def test_join_partition_count_scales_with_aliquot_count(
    large_study, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "ROWS_PER_JOIN_TASK", 200)
    candidates_df = ALIQUOTS.candidates(large_study, "7316")
    expected = [(n, 2 if n == 3 else None) for n in range(4000)]
    assert row_multiset(
        candidates_df, "aliquot_id", "parent_aliquot_id"
    ) == row_multiset(expected)
    candidates_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(aliquot_id#\w+, (\d+)\)", capsys.readouterr().out
    )
    # One shuffle each for aliquots, their details and their parents.
    assert partition_counts.count("20") == 3


def test_visits_from_other_studies_are_not_shuffled(small_study, capsys):
    lab, in_study_ids = small_study
    visits_df = VISITS.candidates(lab, "7316")
    assert row_multiset(visits_df, "visit_id", "visit_name") == row_multiset(
        [(n, f"V{n}") for n in in_study_ids]
    )
    assert 0 < count_shuffled_rows(visits_df, capsys) < lab["sdg"].count() + 100


def test_collecting_rejected_rows_does_not_rescan_candidates(large_study):
    checked_df, row_counter = with_row_counter(
        materialize(ALIQUOTS.checked(large_study, None))
    )
    accepted_df, rejected_df = ALIQUOTS.split(checked_df, large_study)
    assert row_multiset(rejected_df, "aliquot_id", "reason") == row_multiset(
        [(0, "duplicate_key"), (1, "duplicate_key")]
    )
    assert accepted_df.count() == 3998
    # One scan each for duplicate names, potentially invalid rows and valid rows.
    assert row_counter.value == 3 * 4000


@pytest.fixture
def odd_lab(spark):
    """Lab tables for two studies plus null and empty study IDs, with null keys, empty strings and duplicates."""
    timestamp = datetime.datetime(2020, 1, 2)
    groups = {1: "a", 2: "b", 3: None, 4: "", None: "a"}
    samples = {10: 1, 20: 2, 30: 3, 40: 4, 50: None, None: 1}
    names = {1: "A1", 2: None, 3: "", 4: "twin", 5: "twin", 6: "pooled", None: "no id"}
    aliquots = [(n, name, 10) for n, name in names.items()] + [(7, "A7", 10)] * 2
    aliquots += [
        (8, "twin", 20),
        (9, "A9", None),
        (11, "A11", 30),
        (12, "A12", 50),
        (13, "A13", 20),
    ]
    lab = {
        "sdg": [(n, f"G{n}", "123", "V") for n in groups],
        "sdg_user": [(n, "", study) for n, study in groups.items()],
        "lab_sample": [(n, group, timestamp, "", "V") for n, group in samples.items()],
        "sample_user": [
            (n, "Arm", "" if n == 20 else "V1", timestamp) for n in samples
        ],
        "aliquot": [
            (*aliquot, None, None, 426 if aliquot[0] == 13 else 7, "V")
            for aliquot in aliquots
        ],
        "aliquot_user": [
            {"aliquot_id": n, "u_sample_type": "BLD"} for n in [*range(14), None]
        ],
        "aliquot_formulation": [(1, 6), (1, 6), (None, 6), (1, None)],
        "lab_unit": [],
        "phrase_entry": [("BLD", "Blood"), (None, "Blood")],
    }
    return {name: make_df(spark, name, rows) for name, rows in lab.items()}


@pytest.mark.parametrize(
    "ids", [[], [None], [7, 7, None, None, 8, -(2**63), 2**63 - 1]]
)
def test_bloom_filter_counts_duplicate_and_null_ids_but_filters_out_nulls(spark, ids):
    df = make_df(spark, "id bigint", [(n,) for n in ids])
    bloom_filter = materialize(joins.build_id_bloom_filter(df, "id"))
    assert joins.get_source_row_count(bloom_filter) == len(ids)
    assert row_multiset(joins.prefilter_by_ids(df, bloom_filter, "id")) == row_multiset(
        [(n,) for n in ids if n is not None]
    )
