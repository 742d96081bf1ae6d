import datetime

import pytest

from studyflow.jobs import staging, tables
from studyflow.plans import portal
from studyflow.quality import links
from studyflow.sinks.quarantine import RejectedRowsError, quarantine_table_name
from tests.helpers import (
    row_multiset,
    make_envelope_response,
    list_files,
    make_df,
    make_listing_response,
    make_subject,
)

# The malformed bodies and IDs are synthetic test data.
RESPONSES = [
    make_listing_response(1, 1, [10, 11, 12, 13, 14]),
    make_listing_response(2, 2, [10]),
    make_listing_response(3, 3, [15], hour=0),
    make_listing_response(4, 3, "[null]", hour=1),
    make_envelope_response(
        5, 10, [make_subject(1, "R1", "pad" + " " * 40), make_subject(2)], hour=5
    ),
    make_envelope_response(
        5, 10, [make_subject(1, "R1", "pad" + " " * 40), make_subject(2)], hour=5
    ),
    make_envelope_response(6, 10, [make_subject(1, "old")], hour=4),
    make_envelope_response(7, 10, "Server error", hour=6, status=500),
    make_envelope_response(8, 11, [make_subject(3, "superseded")], hour=1),
    make_envelope_response(9, 11, [make_subject("3", "quoted id")], hour=1),
    make_envelope_response(10, 12, {"detail": "Moved."}),
    make_envelope_response(
        11,
        14,
        [
            make_subject(2**31, "x" * 31),
            make_subject(4, "x" * 31, dob=""),
            make_subject(5, "R5", dob="2001-02-30", created=None),
            make_subject(6, "R6", created="2020-01-02"),
            {
                "dob": "2001-02-03",
                "external_records": [{"created": "2020-01-02T03:04:05+05:30"}],
            },
        ],
    ),
    make_envelope_response(12, 15, [make_subject(9, "unlisted")]),
]


@pytest.fixture(scope="module")
def responses(spark):
    return make_df(spark, "portal_responses", RESPONSES)


def test_summary_uses_latest_successful_response_per_listed_source(responses):
    assert row_multiset(portal.summarize_envelopes(responses)) == row_multiset(
        [
            (10, 2, 5, "ok", 2, 2, 2),
            (11, 1, 9, "undecodable", None, None, None),
            (12, 1, 10, "ok", 0, 0, 0),
            (13, 1, None, "missing", None, None, None),
            (14, 1, 11, "ok", 5, 5, 5),
        ]
    )


def test_staging_loads_valid_rows_quarantines_invalid_rows_and_omits_subject_names(
    target, responses
):
    staging.stage_links(target, responses)
    link_df = target.read(tables.LINK)
    duplicated_rows = [(1, 1, "R1", "0"), (1, 1, "pad".ljust(30), "0")] * 2
    assert row_multiset(
        link_df, "ehb_id", "external_system_id", "external_id", "organization_id"
    ) == row_multiset([*duplicated_rows, (0, 0, "", "0")])
    created = datetime.datetime(2020, 1, 2, 3, 4, 5)
    assert row_multiset(link_df, "id", "created") == row_multiset(
        [(n, created) for n in range(1, 6)]
    )
    rejected_df = target.read(quarantine_table_name(tables.LINK))
    assert row_multiset(
        rejected_df, "response_id", "subject_id", "reason"
    ) == row_multiset(
        [
            (4, None, "undecodable"),
            (9, None, "undecodable"),
            (None, None, "unanswered"),
            (11, 2**31, "id_range"),
            (11, 4, "too_long"),
            (11, 5, "bad_dob"),
            (11, 6, "bad_created"),
        ]
    )
    assert target.read(tables.RUN_LOG).isEmpty()
    assert not any(
        b"Quillon" in file.read_bytes() for file in list_files(target.location)
    )


def test_strict_staging_preserves_existing_crosswalk_on_failure(
    spark, target, responses
):
    valid_responses = [
        make_listing_response(1, 1, [1]),
        make_envelope_response(2, 1, [make_subject(7, "R")]),
    ]
    staging.stage_links(
        target, make_df(spark, "portal_responses", valid_responses), strict=True
    )
    with pytest.raises(RejectedRowsError, match="2 undecodable"):
        staging.stage_links(target, responses, strict=True)
    assert row_multiset(target.read(tables.LINK), "ehb_id") == row_multiset([(7,)])


@pytest.mark.parametrize(
    ("given", "unanswered"),
    [
        ([make_listing_response(1, 1, None, status=None)], "protocols/1/data_sources/"),
        (
            [
                make_listing_response(1, 1, [1]),
                make_envelope_response(2, 1, "", status=503),
            ],
            "protocoldatasources/1/subjects/",
        ),
    ],
)
def test_outage_is_reported_and_does_not_overwrite_subjects(
    spark, target, given, unanswered
):
    outage_df = make_df(spark, "portal_responses", given)
    with pytest.raises(RejectedRowsError, match="1 unanswered"):
        staging.stage_links(target, outage_df, strict=True)
    staging.stage_links(target, outage_df)
    assert row_multiset(
        target.read(quarantine_table_name(tables.LINK)), "url_path"
    ) == row_multiset([(unanswered,)])
    valid_responses = [
        make_listing_response(1, 1, [1]),
        make_envelope_response(2, 1, [make_subject(7, "R")]),
    ]
    staging.stage_links(target, make_df(spark, "portal_responses", valid_responses))
    with pytest.raises(staging.PortalOutageError):
        staging.stage_links(target, outage_df)
    assert row_multiset(target.read(tables.LINK), "ehb_id") == row_multiset([(7,)])


def test_source_staging_quarantines_undecodable_bodies(target, responses):
    staging.stage_protocol_sources(target, responses)
    staging.stage_source_outcomes(target, responses)
    listings_df = target.read(quarantine_table_name(staging.PROTOCOL_SOURCES))
    envelopes_df = target.read(quarantine_table_name(staging.SOURCE_OUTCOMES))
    assert row_multiset(
        listings_df.union(envelopes_df), "response_id", "url_path"
    ) == row_multiset(
        [(4, "protocols/3/data_sources/"), (9, "protocoldatasources/11/subjects/")]
    )


def test_link_changes_ignore_duplicates(spark):
    before = [make_subject(1, "kept", "gone"), make_subject(2, "moved")]
    after = [
        make_subject(1, "kept", "kept", "new"),
        make_subject(2, "moved", organization_id=4),
    ]
    response_rows = [
        make_listing_response(1, 1, [1, 1]),
        make_envelope_response(3, 1, before),
        make_envelope_response(2, 1, after, hour=1),
    ]
    result_df = links.find_link_changes(
        make_df(spark, "portal_responses", response_rows)
    )
    assert row_multiset(
        result_df, "external_id", "change", "old_rows", "new_rows"
    ) == row_multiset(
        [("gone", "removed", 2, 0), ("new", "added", 0, 2), ("moved", "changed", 2, 2)]
    )
