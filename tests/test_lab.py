import datetime

import pytest
from studyflow.jobs import tables
from studyflow.quality import lab as checks
from studyflow.reports.genomics import link_genomic_samples
from tests.helpers import row_multiset, make_df

RECEIVED_AT = datetime.datetime(2015, 1, 2, 23, 59)
PADDED_ID = "123".rjust(16)


def make_aliquot_rows(
    aliquot_id, sample=10, name=None, status="V", unit=1, place=7, code="BLD", **details
):
    aliquot = (
        aliquot_id,
        f"A{aliquot_id}" if name is None else name,
        sample,
        None,
        unit,
        place,
        status,
    )
    return aliquot, {"aliquot_id": aliquot_id, "u_sample_type": code, **details}


ALIQUOT_ROWS = [
    make_aliquot_rows(
        100,
        place=None,
        u_collect_date_time="05-MAR-99",
        u_alq_status="",
        u_disposed="F  ",
    ),
    make_aliquot_rows(
        101, unit=9, place=426, u_secondary_sample_type="FRZM", u_vol_remain=" 1.5 "
    ),
    make_aliquot_rows(
        102, sample=11, u_secondary_sample_type="ZZZ", u_alq_status="Shipped"
    ),
    make_aliquot_rows(103, sample=20),
    make_aliquot_rows(104, code="ZZZ"),
    make_aliquot_rows(105, u_secondary_sample_type="EDTA"),
    make_aliquot_rows(106, status="S"),
    make_aliquot_rows(107, sample=40),
    make_aliquot_rows(108, sample=50, name="A100"),
    make_aliquot_rows(109, sample=None),
    make_aliquot_rows(110, sample=90),
    make_aliquot_rows(111, name="twin", u_conc="1,5"),
    make_aliquot_rows(112, name="twin", u_units="x" * 31),
    make_aliquot_rows(113, name="twin"),
    make_aliquot_rows(114),
    make_aliquot_rows(115, name=""),
    make_aliquot_rows(116, place=-(10**16)),
]
LAB_TABLES = {
    "sdg": [
        (1, "G1", "123", "V"),
        (2, "G2", "0", "V"),
        (3, "G3", "12345678901234567890", "x"),
        (4, "G4", "44", "X"),
        (5, "G5", "55", "V"),
        (6, "G6", "", "V"),
        (7, "G7", "77", ""),
        (8, "", "000", "V"),
    ],
    "sdg_user": [
        (n, "Site".ljust(40), "7316 " if n == 5 else "7316") for n in range(1, 9)
    ],
    "lab_sample": [
        (n, n // 10, None if n == 12 else RECEIVED_AT, "", "X" if n == 11 else "V")
        for n in (10, 11, 12, 20, 40, 50, 90)
    ],
    "sample_user": [
        (n, "Arm", f"V{n}", RECEIVED_AT) for n in (10, 11, 12, 20, 40, 50, 90)
    ],
    "aliquot": [aliquot for aliquot, _ in [*ALIQUOT_ROWS, make_aliquot_rows(117)]],
    "aliquot_user": [details for _, details in ALIQUOT_ROWS],
    "aliquot_formulation": [
        *[(100, 101)] * 2,
        (None, 103),
        (100, 114),
        (None, 114),
        (1, None),
    ],
    "lab_unit": [(1, "mL")],
    "phrase_entry": [
        *[("BLD", "Blood")] * 2,
        ("BLD", "BLD"),
        ("FRZM", "Frozen Media"),
        ("FRZM", "Freezing Medium"),
        ("EDTA", "EDTA Plasma"),
        (None, "Retired"),
    ],
}


@pytest.fixture(scope="module")
def lab(spark):
    return {name: make_df(spark, name, rows) for name, rows in LAB_TABLES.items()}


def test_every_excluded_aliquot_has_a_reason(lab):
    assert dict(checks.explain_aliquot_exclusions(lab).collect()) == {
        104: "no_type",
        105: "no_type",
        106: "inactive_aliquot",
        107: "inactive_group",
        108: "other_study",
        109: "no_sample",
        110: "no_group",
        111: "unreadable",
        **dict.fromkeys((112, 113, 114, 115), "bad_name"),
        116: "too_long",
        117: "no_details",
    }


def test_checks_report_name_collisions_and_oversized_values(lab):
    assert row_multiset(checks.find_name_collisions(lab)) == row_multiset(
        [("twin", 3, 3, 0, 1), ("A114", 2, 1, 1, 1), (None, 1, 1, 0, 1)]
    )
    assert row_multiset(
        checks.oversized_values(lab), "row_id", "column_name", "allowed", "found"
    ) == row_multiset([(112, "conc_units", 30, 31), (116, "location_id", 16, 17)])


def test_genomic_samples_link_by_id_or_unambiguous_name(spark):
    groups = [(1, "G-1", None), (2, "twin", None), (3, "Twin", None)]
    samples = [
        ("a", "1"),
        ("b", " g-1 "),
        ("c", "twin"),
        ("d", "3"),
        ("e", "9"),
        ("f", None),
    ]
    result_df = link_genomic_samples(
        make_df(
            spark,
            "sdg_id bigint, sample_subject_id string, collection_site string",
            groups,
        ),
        make_df(spark, "stable_id string, sdg_id string", samples),
    )
    assert row_multiset(result_df, "stable_id", "sdg_id", "outcome") == row_multiset(
        [
            ("a", 1, "linked"),
            ("b", 1, "linked"),
            ("c", None, "ambiguous"),
            ("d", 3, "linked"),
            ("e", None, "unknown_group"),
            ("f", None, "unknown_group"),
            (None, 2, "not_sequenced"),
        ]
    )
