from types import SimpleNamespace

import pytest

from studyflow.session import (
    RUNTIME_DEFAULTS,
    apply_defaults,
    run_in_parallel,
    materialize,
    materialize_job,
    create_scratch_dir,
)
from tests.helpers import list_files


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "x")
    second_dir = create_scratch_dir(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert first_dir.rpartition("/")[0].endswith(
        checkpoint_dir.rstrip("/").rpartition("://")[2]
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_defaults_do_not_override_session_settings(spark, settings):
    key = "spark.sql.sources.fileCompressionFactor"
    assert spark.conf.get(key) == RUNTIME_DEFAULTS[key]
    settings({key: "3"})
    assert apply_defaults(spark).conf.get(key) == "3"


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    actions = {
        "fails": lambda: 1 / 0,
        "slow": lambda: counts.append(spark.range(5).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, actions)
    assert counts == [5]


def is_stored(files):
    return bool(list_files(files[0].rpartition("/")[0]))


def test_job_removes_intermediate_files_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def run_job():
        doubled_df = materialize(input_df.union(input_df))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    result_df = materialize_job(run_job)
    assert not is_stored(intermediate_files)
    assert (input_df.count(), result_df.count()) == (3, 6)


def test_failed_job_removes_intermediate_files(spark):
    intermediate_files = []

    def run_failing_job():
        intermediate_files.extend(materialize(spark.range(3)).inputFiles())
        assert is_stored(intermediate_files)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        materialize_job(run_failing_job)
    assert not is_stored(intermediate_files)
