import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from studyflow.jobs import tables
from studyflow.plans.dictionary import Form
from studyflow.session import create_scratch_dir
from studyflow.sinks.quarantine import quarantine_table_name
from studyflow.sinks.target import Target
from studyflow.streaming import forms, identity, lab
from studyflow.streaming.runner import Schedule, read_feed_stream
from tests.helpers import (
    row_multiset,
    make_envelope_response,
    make_export,
    list_files,
    make_df,
    make_subject,
)

VISIT_FORM = Form(
    "p", "visits", ("study_id", "redcap_event_name", "height", "form_status")
)

# Synthetic malformed body that is neither valid JSON nor valid CSV.
TRUNCATED_JSON = '{"cou'


class FailAfterCommit(Target):
    """Target that fails after committing a batch, before Spark checkpoints it as complete."""

    def publish(self, changes, marks=None):
        super().publish(changes, marks)
        raise RuntimeError("stopped on purpose")


class StreamHarness:
    """Writes test rows to source directories and runs a streaming job after each delivery."""

    def __init__(self, target, job, *feeds):
        self.target, self.job = target, job
        self.folders = {feed: create_scratch_dir(target.spark, feed) for feed in feeds}

    def deliver(self, *rows_per_feed, with_crash=False):
        spark = self.target.spark
        for (feed, folder), rows in zip(self.folders.items(), rows_per_feed):
            make_df(spark, feed, rows).write.mode("append").parquet(folder)
        if with_crash:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.run(FailAfterCommit(spark, self.target.database))
        self.run(self.target)

    def run(self, target):
        streams = [
            read_feed_stream(target.spark, *source) for source in self.folders.items()
        ]
        self.job(
            *streams, target=target, schedule=Schedule(state_partitions=2)
        ).awaitTermination()


def make_aliquot(aliquot_id, name="A", status="V", **extra_fields):
    return {"aliquot_id": aliquot_id, "name": name, "status": status, **extra_fields}


def test_only_newer_response_replaces_source_links(target):
    harness = StreamHarness(target, identity.stream_links, "portal_responses")
    harness.deliver(
        [
            make_envelope_response(n, n, [make_subject(n, f"R{n}", f"R{n}")], hour=5)
            for n in range(1, 5)
        ]
    )
    second_batch = [
        make_envelope_response(5, 1, [make_subject(1, "late")], hour=4),
        make_envelope_response(6, 1, None, hour=6, status=500),
        make_envelope_response(7, 2, TRUNCATED_JSON, hour=5),
        make_envelope_response(8, 3, [], hour=6),
        make_envelope_response(9, 4, [make_subject(4, "new")], hour=6),
    ]
    harness.deliver(second_batch, with_crash=True)
    links_df = target.read(tables.SOURCE_LINKS)
    assert row_multiset(links_df, "response_id", "external_id") == row_multiset(
        [(1, "R1"), (1, "R1"), (9, "new")]
    )
    assert row_multiset(
        target.read(quarantine_table_name(tables.SOURCE_LINKS)), "response_id"
    ) == row_multiset([(7,)])


def test_exports_are_appended_exactly_once_despite_duplicates_and_crash(target):
    staged_forms = [VISIT_FORM, Form("p", "old_visits", VISIT_FORM.columns)]
    harness = StreamHarness(
        target, partial(forms.stream_forms, staged=staged_forms), "form_exports"
    )
    first_export, second_export = (
        make_export(n, "visits", f"a,b\nR{n},Day") for n in (1, 2)
    )
    harness.deliver(
        [first_export, make_export(3, "visits", TRUNCATED_JSON)], with_crash=True
    )
    harness.deliver(
        [
            first_export,
            second_export,
            second_export,
            make_export(4, "old_visits", "a\nR4"),
        ]
    )
    assert row_multiset(target.read("visits"), "study_id") == row_multiset(
        [("R1",), ("R2",)]
    )
    assert row_multiset(
        target.read(quarantine_table_name(tables.EXPORT)), "export_id"
    ) == row_multiset([(3,)])
    assert target.read("old_visits").isEmpty()


def test_streamed_visits_are_cast_linked_and_validated(spark, target):
    link_df = make_df(
        spark, "external_id string, ehb_id string, ehb_id_int int", [("R", "s", 1)] * 2
    )
    job = partial(forms.stream_visits, visit_form=VISIT_FORM, link=link_df)
    StreamHarness(target, job, "form_exports").deliver(
        [make_export(1, "visits", ",,,\nR,A,170,x\nR,B,tall,x")]
    )
    visits_df = target.read(forms.STREAMED_VISITS)
    assert row_multiset(visits_df, "record_no", "height", "ehb_id") == row_multiset(
        [(1, 170, "s")] * 2
    )
    assert row_multiset(
        target.read(quarantine_table_name(forms.STREAMED_VISITS)), "cell"
    ) == row_multiset([("tall",)])


def test_late_arriving_receipts_update_daily_totals_exactly_once(spark, target):
    static_tables = {
        "lab_sample": make_df(spark, "lab_sample", [(1, 1), (2, 2)]),
        "sdg_user": make_df(spark, "sdg_user", [(1, None, "S"), (2, None, "")]),
    }
    harness = StreamHarness(
        target, partial(lab.stream_daily_receipts, lab=static_tables), "aliquot"
    )
    earlier_time = datetime.datetime(2019, 1, 1, 23)
    later_time = datetime.datetime(2025, 1, 1)
    harness.deliver(
        [
            make_aliquot(1, sample_id=1, received_on=earlier_time),
            make_aliquot(2, received_on=later_time),
        ]
    )
    backdated_aliquot = make_aliquot(
        3, sample_id=1, received_on=earlier_time.replace(hour=1), location_id=426
    )
    harness.deliver(
        [backdated_aliquot, make_aliquot(4, sample_id=2, received_on=later_time)],
        with_crash=True,
    )
    assert row_multiset(target.read(lab.DAILY_RECEIPTS)) == row_multiset(
        [
            ("S", earlier_time.date(), 2, 1, earlier_time),
            (None, later_time.date(), 2, 0, later_time),
        ]
    )


def test_name_alert_state_persists_across_batches_and_crashes(target):
    harness = StreamHarness(target, lab.stream_name_alerts, "aliquot")
    harness.deliver(
        [
            make_aliquot(5),
            make_aliquot(6, "a"),
            make_aliquot(7, ""),
            make_aliquot(8, ""),
        ],
        with_crash=True,
    )
    assert target.read(lab.NAME_ALERTS).isEmpty()
    harness.deliver([make_aliquot(1), make_aliquot(9, status="X")])
    assert row_multiset(target.read(lab.NAME_ALERTS)) == row_multiset([("A", 2, 1, 5)])


def test_stream_with_trigger_interval_stays_active(spark, target):
    folder = create_scratch_dir(spark, "aliquots")
    schedule = Schedule("1 second", state_partitions=1)
    query = lab.stream_name_alerts(
        read_feed_stream(spark, "aliquot", folder), target, schedule
    )
    try:
        for aliquot_id in (1, 2):
            make_df(spark, "aliquot", [make_aliquot(aliquot_id)]).write.mode(
                "append"
            ).parquet(folder)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert row_multiset(target.read(lab.NAME_ALERTS)) == row_multiset([("A", 2, 1, 2)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stock_stream_joins_rows_regardless_of_arrival_order(target):
    harness = StreamHarness(target, lab.stream_stock, "aliquot", "aliquot_user")
    harness.deliver(
        [make_aliquot(1), make_aliquot(3), make_aliquot(4)], [(2, ""), (4,)]
    )
    initial_unpaired_files = {
        file for file in list_files(target.location) if lab.UNPAIRED in str(file)
    }
    harness.deliver(
        [make_aliquot(2)],
        [{"aliquot_id": 1, "u_alq_status": "Shipped"}],
        with_crash=True,
    )
    assert row_multiset(target.read(lab.STOCK)) == row_multiset([(None, None, 3, 2)])
    assert row_multiset(target.read(lab.UNPAIRED), "aliquot_id") == row_multiset([(3,)])
    candidate_files = list_files(target.location) - initial_unpaired_files
    new_unpaired_files = [
        file for file in candidate_files if file.match(f"{lab.UNPAIRED}*/*/part-*")
    ]
    assert row_multiset(
        target.spark.read.parquet(*map(str, new_unpaired_files)), "aliquot_id"
    ) == row_multiset([(1,), (2,)])
