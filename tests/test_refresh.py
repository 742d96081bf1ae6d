import hashlib
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from studyflow import cli
from studyflow.jobs import staging, tables
from studyflow.plans import clinical
from studyflow.sinks.quarantine import RejectedRowsError, quarantine_table_name
from tests.helpers import (
    row_multiset,
    make_envelope_response,
    make_export,
    fields,
    make_df,
    make_listing_response,
    make_subject,
)


def compute_pseudonym(subject_id):
    return hashlib.md5(str(subject_id).encode()).hexdigest()


ONE, TWO, SEVEN = map(compute_pseudonym, (1, 2, 7))


@pytest.fixture(scope="module")
def feeds(spark):
    """Build feeds with subject 2 in two sources and subject 7 reusing subject 1's record id in another system."""
    responses = [
        make_listing_response(1, 1, [1, 2]),
        make_envelope_response(
            2, 1, [make_subject(1, "R1", "R3"), make_subject(2, "R2"), make_subject(3)]
        ),
        make_envelope_response(
            3, 2, [make_subject(2, "R2"), make_subject(7, "R1", system=2)]
        ),
    ]
    medications = ("meds", "checkbox", [("1", "Med A"), ("5", "Med E"), ("6", "Med F")])
    dictionary = [
        *fields(clinical.DEMOGRAPHICS_FORM, "sex"),
        *fields(clinical.MEAL_FORM, "meal_description", "healthy"),
        *fields(clinical.VISIT_FORM, "height", "creat_b", "ibd_flag", medications),
    ]
    demographics = (
        "R1,,Female,Complete\nR2,,Male,Incomplete\nR3,,Female,\nR9,,Male,x\nr1,,Male,x"
    )
    meals = 'R2,Lunch,"Chef\'s ""hot"" soup, large",Yes,Complete\nR1,Dinner,Rice,No,'
    visits = [
        "R1,Baseline,170,0.9,No,Med A,,Med F,Complete",
        "R2,Baseline,,1.25,Yes,,,,Incomplete",
        "R3,Week 1,171,,,,,,Complete",
        "R3,Week 2,tall,1.0,No,,Med E,,",
        "R3,Week 3,170.5,1.0,No,,,,Complete",
    ]
    exports = [
        make_export(1, clinical.DEMOGRAPHICS_FORM, ",,,\n" + demographics),
        make_export(2, clinical.MEAL_FORM, ",,,,\n" + meals),
        make_export(3, clinical.VISIT_FORM, "\n".join([",,,,,,,,", *visits])),
    ]
    rows_by_feed = {
        "portal_responses": responses,
        "form_dictionary": dictionary,
        "form_exports": exports,
    }
    return {name: make_df(spark, name, rows) for name, rows in rows_by_feed.items()}


def test_commands_pass_options_to_jobs(spark, target, sample_folder):
    def run_command(name, *options):
        arguments = [name, target.database, "--feeds", sample_folder, *options]
        cli.run(spark, cli.parse_arguments(arguments))

    with pytest.raises(RejectedRowsError):
        run_command("stage-lab", "--strict")
    run_command("stage", "--only", "identity")
    assert target.tables() == [
        tables.LINK,
        quarantine_table_name(tables.LINK),
        tables.RUN_LOG,
    ]


def test_erase_command_reads_requests_from_file(spark, target, feeds, tmp_path):
    staging.stage_all(target, feeds, only=["forms"])
    feeds["portal_responses"].write.parquet(f"{tmp_path}/portal_responses.parquet")
    (tmp_path / "requests.txt").write_text("R3\n\nR9\n")
    options = ["--feeds", str(tmp_path), "--requests", f"{tmp_path}/requests.txt"]
    cli.run(spark, cli.parse_arguments(["erase", target.database, *options]))
    assert row_multiset(
        target.read(clinical.DEMOGRAPHICS_FORM), "study_id"
    ) == row_multiset([("R2",), ("r1",)])


def test_commands_require_target():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["refresh", "--feeds", "somewhere"])
