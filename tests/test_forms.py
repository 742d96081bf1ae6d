import random

import pytest

from studyflow.jobs import staging, tables
from studyflow.plans import dictionary, forms
from studyflow.sinks.quarantine import RejectedRowsError, quarantine_table_name
from tests.helpers import row_multiset, make_export, fields, make_df

CHECKBOX_FIELD = (
    "box",
    "checkbox",
    [("1", "One"), (None, "No code"), ("2", None), ("1", "Again")],
)
MOOD_FIELD = ("mood", "choice", [("1", "Good"), ("1", "Shadowed")])
DICTIONARY = [
    *fields("diary", "note", MOOD_FIELD),
    *fields("household", CHECKBOX_FIELD, first=3),
    *fields("unused", ("nothing", "checkbox", []), first=4),
    *fields("diary", "other", project="P"),
]
WELL_FORMED_CSV = (
    'a,b,c,d,e\r\nR1,Day,"two\r\nlines, ""quoted""",,Complete\r\n\r\nR1, ,NULL,"",'
)
# The malformed exports are synthetic test data.
EXPORTS = [
    make_export(1, "diary", WELL_FORMED_CSV),
    make_export(2, "diary", "study_id,event,note\nR2,Day,short\n"),
    make_export(2, "diary", "study_id,event,note\nR2,Day,short\n"),
    make_export(3, "diary", "a,b,c,d,e,f\n"),
    make_export(4, "diary", "a,b,c,d,e\nR4,Day,fine,,\nR4,ragged\n"),
    make_export(5, "diary", None),
    make_export(6, "household", 'a,"b'),
    make_export(7, "diary", "a,b,c,d\nR7,Day,loses,\n", project="P"),
    make_export(8, "missing", "a\n1\n"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return make_df(spark, "form_exports", EXPORTS), make_df(
        spark, "form_dictionary", DICTIONARY
    )


def test_form_schemas_come_from_last_project(feed):
    staged_forms = dictionary.collect_staged_forms(feed[1])
    assert {name: form.columns[2:-1] for name, form in staged_forms.items()} == {
        "diary": ("note", "mood"),
        "household": ("box___1", "box___2"),
        "unused": (),
    }


def test_staging_maps_columns_by_position_and_rejects_entire_invalid_exports(
    target, feed
):
    staging.stage_forms(target, *feed)
    staged_rows = row_multiset(target.read("diary"))
    assert staged_rows == row_multiset(
        [
            ("R1", "Day", 'two\nlines, "quoted"', None, "Complete", 1, 1),
            ("R1", " ", "NULL", None, None, 1, 2),
            ("R2", "Day", "short", None, None, 2, 1),
        ]
    )
    assert target.read("household").isEmpty() and target.read("unused").isEmpty()
    rejected_df = target.read(quarantine_table_name(tables.EXPORT))
    assert row_multiset(rejected_df, "export_id", "reason") == row_multiset(
        [(3, "too_wide"), (4, "malformed")]
    )
    with pytest.raises(RejectedRowsError):
        staging.stage_forms(
            target, feed[0].filter("export_id > 1"), feed[1], strict=True
        )
    assert row_multiset(target.read("diary")) == staged_rows


def test_supports_arbitrary_form_and_field_names(spark, target):
    name = "Vitals (2nd)"
    dictionary_df = make_df(
        spark, "form_dictionary", fields(name, "a.b c", "A.B C", "`", "study_id")
    )
    exports_df = make_df(
        spark, "form_exports", [make_export(1, name, ",,,,,,\n1,2,3,4,5,6,7")]
    )
    staging.stage_forms(target, exports_df, dictionary_df)
    selected_df = forms.select_form_columns(
        target.read(name), ["study_id", "a.b c", "`", "absent"]
    )
    assert row_multiset(selected_df) == row_multiset([(1, 1, "1", "3", "5", None)])


def test_rejects_form_name_that_collides_with_warehouse_table(spark, target, feed):
    with pytest.raises(ValueError, match="visit"):
        staging.stage_forms(
            target, feed[0], make_df(spark, "form_dictionary", fields("visit", "a"))
        )


def test_loads_csv_folder_with_explicit_schema(target, tmp_path):
    # The malformed files are synthetic test data.
    bodies = {
        1: 'x,y\r\n"é\r\n",\\\r\n',
        2: "x\nnarrow",
        3: "x,y,z\n1,2,3",
        4: 'x,y\n1,2"',
        5: "",
    }
    for export_id, body in bodies.items():
        (tmp_path / f"{export_id}.csv").write_bytes(body.encode())
    staging.stage_csv_folder(target, "t", str(tmp_path), "a string, b string")
    assert row_multiset(target.read("t")) == row_multiset(
        [("é\n", "\\", 1, 1), ("narrow", None, 2, 1)]
    )
    assert row_multiset(
        target.read(quarantine_table_name("t")), "export_id"
    ) == row_multiset([(3,), (4,)])
    with pytest.raises(RejectedRowsError):
        staging.stage_csv_folder(
            target, "t", str(tmp_path), "a string, b string", strict=True
        )
