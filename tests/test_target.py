import pytest
from pyspark.sql import functions as F

from studyflow.sinks import changes
from studyflow.sinks.changes import Append, Ensure, Replace, ReplaceSlice, Upsert
from studyflow.sinks.csv_export import export_ordered, read_ordered
from studyflow.sinks.target import MissingTableError, Target
from tests.helpers import row_multiset, list_files, make_df


def make_id_df(spark, *values):
    return make_df(spark, "id bigint", [(value,) for value in values])


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have had time to write."""
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("broken on purpose")
    )
    return spark.range(100, numPartitions=4).select(failing_expr.alias("id"))


def read_and_verify_table(target, name):
    """Return a table's rows, asserting that its catalog view returns the same rows."""
    rows = row_multiset(target.read(name))
    assert row_multiset(target.spark.table(target.catalog_name(name))) == rows
    return rows


def test_empty_target_name_and_missing_table_raise_errors(spark, target):
    with pytest.raises(ValueError):
        Target(spark, "")
    with pytest.raises(MissingTableError):
        target.read("absent")


def test_failed_load_leaves_tables_files_and_marks_unchanged(spark, target):
    target.publish(
        {"a": Replace(make_id_df(spark, 1)), "log": Append(make_id_df(spark, 1))},
        {"at": "1"},
    )
    initial_files = list_files(target.location)
    load = {
        "a": Replace(make_id_df(spark, 2)),
        "log": Append(make_id_df(spark, 2)),
        "new": Replace(make_failing_df(spark)),
    }
    with pytest.raises(Exception, match="broken on purpose"):
        target.publish(load, {"at": "2"})
    assert (
        read_and_verify_table(target, "a")
        == read_and_verify_table(target, "log")
        == row_multiset([(1,)])
    )
    assert (target.tables(), target.mark("at")) == (["a", "log"], "1")
    assert list_files(target.location) == initial_files


def test_uncommitted_rows_are_never_visible(spark, target, monkeypatch):
    target.publish({"log": Append(make_id_df(spark, 1))})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Target, "_write_commit", None)
        target.publish({"log": Append(make_id_df(spark, 2))})
    assert read_and_verify_table(target, "log") == row_multiset([(1,)])
    target.publish({"log": Append(make_id_df(spark, 3))})
    assert read_and_verify_table(target, "log") == row_multiset([(1,), (3,)])


def test_orphaned_task_files_are_excluded_from_next_commit(spark, target):
    target.publish({"log": Append(make_id_df(spark, 1))})
    (data_file,) = (
        file for file in list_files(target.location) if file.suffix == ".parquet"
    )
    for orphan_dir in ("_temporary/0/task_1_m_0/studyflow_load=1", "studyflow_load=1"):
        folder = data_file.parents[1] / orphan_dir
        folder.mkdir(parents=True)
        (folder / "part-stale.parquet").write_bytes(data_file.read_bytes())
    target.publish({"log": Append(make_id_df(spark, 2))})
    assert read_and_verify_table(target, "log") == row_multiset([(1,), (2,)])


def test_views_recover_when_writer_crashes_after_commit(spark, target, monkeypatch):
    target.publish({"a": Replace(make_id_df(spark, 1))})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Target, "_switch_views", None)
        target.publish(
            {"a": Replace(make_id_df(spark, 2)), "b": Replace(make_id_df(spark, 2))}
        )
    reopened = Target(spark, target.database)
    assert (
        read_and_verify_table(reopened, "a")
        == read_and_verify_table(reopened, "b")
        == row_multiset([(2,)])
    )


def test_replace_preserves_reader_snapshot_and_allows_schema_change(spark, target):
    target.publish({"a": Replace(make_id_df(spark, 1))})
    initial_files = list_files(target.location)
    snapshot_df = target.read("a")
    target.publish({"a": Replace(make_df(spark, "`odd {name}.` string", [("x",)]))})
    assert row_multiset(snapshot_df) == row_multiset([(1,)])
    assert read_and_verify_table(target, "a") == row_multiset([("x",)])
    target.publish({"a": Replace(make_id_df(spark))})
    assert not initial_files & list_files(target.location)


def test_drop_removes_versions_and_work_files_but_keeps_similarly_named_tables(
    spark, target
):
    target.publish(
        {
            "link_rejects": Replace(make_id_df(spark, 1)),
            "Link": Replace(make_id_df(spark, 2)),
        }
    )
    expected_files = list_files(target.location)
    for value in (3, 4):
        target.publish({"link": Replace(make_id_df(spark, value))})
    with target.work_table("link", make_id_df(spark, 5)):
        target.drop("link")
        assert list_files(target.location) == expected_files
    target.drop("link")
    assert target.tables() == ["Link", "link_rejects"]
    assert not spark.catalog.tableExists(target.catalog_name("link"))


def test_target_name_is_case_insensitive(spark, target):
    target.publish({"log": Append(make_id_df(spark, 1))})
    Target(spark, target.database.upper()).publish(
        {"log": Append(make_id_df(spark, 2))}
    )
    assert read_and_verify_table(target, "log") == row_multiset([(1,), (2,)])


def test_next_load_cleans_up_orphaned_work_table(spark, target):
    unclosed_context = target.work_table("t", make_id_df(spark, 1))
    unclosed_context.__enter__()
    with target.work_table("t", make_id_df(spark, 2)) as work_df:
        assert row_multiset(work_df) == row_multiset([(2,)])
    assert not list_files(target.location)


def test_marks_and_table_names_support_special_characters(spark, target):
    special_text = "it's a \\ ${url} `é`"
    target.publish(
        {special_text: Replace(make_id_df(spark, 1))}, {special_text: special_text}
    )
    target.publish({special_text: Ensure("id bigint")})
    assert (target.mark(special_text), read_and_verify_table(target, special_text)) == (
        special_text,
        row_multiset([(1,)]),
    )


def test_upserts_replace_and_remove_keys_across_compactions(spark, target, monkeypatch):
    monkeypatch.setattr(changes, "LOADS_BETWEEN_COMPACTIONS", 2)
    loads = [
        {"a": [1, 1], None: [2]},
        {"a": [3], "b": [4]},
        {None: [5], "b": []},
        {"a": []},
        {},
    ]
    expected = {}
    for load in loads:
        updates_df = make_df(
            spark, "k string, v int", [(k, v) for k in load for v in load[k]]
        )
        keys_df = make_df(spark, "k string", [(k,) for k in load])
        target.publish({"t": Upsert(updates_df, ["k"], replaced_keys=keys_df)})
        expected |= load
        assert read_and_verify_table(target, "t") == row_multiset(
            [(k, v) for k in expected for v in expected[k]]
        )


def test_replace_slice_preserves_files_in_other_partitions(spark, target):
    schema = "v int, part string"
    target.publish(
        {"t": Replace(make_df(spark, schema, [(1, "7"), (2, "07"), (3, "x")]), "part")}
    )
    initial_files = list_files(target.location)
    for value in (5, 4):
        target.publish(
            {"t": ReplaceSlice(make_df(spark, schema, [(value, "7")]), "part", "7")}
        )
    target.publish({"t": ReplaceSlice(make_df(spark, schema, []), "part", "x")})
    assert read_and_verify_table(target, "t") == row_multiset([(4, "7"), (2, "07")])
    assert initial_files - list_files(target.location) == {
        f for f in initial_files if "part=7" in str(f)
    }


def test_ordered_export_preserves_order_and_text_and_overwrites_previous_export(
    spark, target, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notes = [None, " a ", '"', 'x""y', "a,b", "1\n2", "1\r\n2", "\r", "\\", '\\"']
    notes += ["NULL", "#é😀", " "]
    input_rows = [(n, notes[n % len(notes)]) for n in range(200)]
    input_df = make_df(spark, "n int, note string", input_rows[::-1])
    export_ordered(target, "export", make_id_df(spark, 1), [F.asc("id")])
    folder = export_ordered(target, "export", input_df, [F.asc("n")])
    with pytest.raises(Exception, match="broken on purpose"):
        export_ordered(target, "export", make_failing_df(spark), [F.asc("id")])
    assert len([file for file in list_files(folder) if file.suffix == ".csv"]) > 1
    assert row_multiset(read_ordered(spark, folder, input_df.schema)) == row_multiset(
        [(n + 1, n, note) for n, note in input_rows]
    )


def test_export_caps_file_count_to_preserve_filename_order(
    spark, target, settings, monkeypatch
):
    settings({"spark.sql.files.maxRecordsPerFile": "7"})
    monkeypatch.setattr("studyflow.sinks.csv_export.MAX_FILES", 3)
    input_df = spark.range(200)
    folder = export_ordered(target, "export", input_df, [F.desc("id")])
    assert len([file for file in list_files(folder) if file.suffix == ".csv"]) == 3
    assert row_multiset(read_ordered(spark, folder, input_df.schema)) == row_multiset(
        [(200 - n, n) for n in range(200)]
    )
