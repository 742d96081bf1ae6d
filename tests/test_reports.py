import datetime

from studyflow.reports import identities, inventory, subjects
from tests.helpers import row_multiset, make_df

LINK_SCHEMA = "ehb_id string, external_id string, organization_id string"


def test_nearest_visit_breaks_ties_and_matches_within_thirty_days(spark):
    link_df = make_df(
        spark, LINK_SCHEMA, [("s", "R"), ("s", "R"), ("s", "G"), ("t", "G")]
    )
    form_df = make_df(
        spark,
        "_export_id bigint, _record_no int, visit_date string, form_status string, study_id string",
        [
            (1, 1, "2020-01-10", "x", "R"),
            (2, 1, "2020-01-10", "x", "R"),
            (3, 1, "2020-01-20", "x", "R"),
            (4, 1, "2020-01-15", None, "R"),
            (5, 1, "15.1.2020", "x", "R"),
        ],
    )
    collection_dates = {
        1: (2020, 1, 15),
        2: (2020, 2, 19),
        3: (2020, 2, 20),
        4: (2019, 12, 11),
    }
    collections_df = make_df(
        spark,
        "visit_id bigint, sample_subject_id string, visit_time_date date",
        [
            (visit_id, "G", datetime.date(*date_parts))
            for visit_id, date_parts in collection_dates.items()
        ],
    )
    result_df = subjects.match_nearest_clinical_visits(link_df, collections_df, form_df)
    expected_matches = [
        ("s", 1, 2, -5),
        ("s", 2, 3, -30),
        ("s", 3, None, None),
        ("s", 4, 2, 30),
    ]
    assert row_multiset(
        result_df, "ehb_id", "visit_id", "export_id", "days_apart"
    ) == row_multiset(
        [
            *expected_matches,
            *(("t", visit_id, None, None) for visit_id in collection_dates),
        ]
    )


def test_accrual_fills_missing_months_and_counts_subjects_per_organization(spark):
    dates = [
        ("a", "2020-11-30"),
        ("a", "2021-05-01"),
        ("b", "2021-01-01"),
        ("c", "2020-02-30"),
    ]
    link_df = make_df(
        spark,
        LINK_SCHEMA,
        [("a", "1", "X"), ("a", "2", "X"), ("a", "1", "0"), ("b", "3", "X")],
    )
    enrollments_df = make_df(spark, "ehb_id string, date_enrolled string", dates)
    result_df = subjects.compute_enrollment_accrual(enrollments_df, link_df)
    assert row_multiset(
        [
            (org_id, str(month), n, cumulative)
            for org_id, month, n, cumulative in result_df.collect()
        ]
    ) == row_multiset(
        [
            ("0", "2020-11-01", 1, 1),
            ("X", "2020-11-01", 1, 1),
            ("X", "2020-12-01", 0, 1),
            ("X", "2021-01-01", 1, 2),
        ]
    )


def test_turnaround_statistics_exclude_negative_delays(spark):
    collected_at = datetime.datetime(2020, 1, 10)
    delays = [(None, days) for days in (-3, 0, 1, 2, 50)] + [("only early", -1)]
    aliquots_df = make_df(
        spark,
        """collection_site string, received_on timestamp_ntz, collect_date_time timestamp_ntz,
        sample_type string""",
        [
            (site, collected_at + datetime.timedelta(n, hours=23), collected_at)
            for site, n in delays
        ],
    )
    assert row_multiset(
        inventory.compute_turnaround(aliquots_df).drop("sample_type")
    ) == row_multiset([(None, 5, 1, 1, 50, 50), ("only early", 1, 1, None, None, None)])


def test_duplicate_candidates_require_valid_birth_date_and_both_names(spark):
    # These people are synthetic test data.
    entries = [
        (1, "Zoë", "Quill", "2001-02-03"),
        (1, "Zoe", "Quil", "2001-02-03"),
        (2, "ZOË", "QUILL", "2001-02-03"),
        (3, "Zo", "Qui", "2001-02-03"),
        (4, "Zoë", "Quill", "2001-02-04"),
        (5, "", "Zoë Quill", "2001-02-03"),
        (6, "Zoë", "Quill", "2001-02-30"),
        (7, "Zoë", "Quill", "2001-02-30"),
    ]
    schema = "subject_id bigint, first_name string, last_name string, dob string"
    assert row_multiset(
        identities.find_duplicate_candidates(make_df(spark, schema, entries))
    ) == row_multiset([(1, 2, 0), (1, 3, 2)])
