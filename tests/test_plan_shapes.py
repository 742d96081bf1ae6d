"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from studyflow.operators.joins import join_null_safe
from studyflow.plans import clinical, lab
from studyflow.queries.inputs import open_warehouse
from studyflow.session import materialize
from studyflow.sinks.changes import Upsert


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to simulate large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def get_query_plan(df, capsys, run=False):
    if run:
        df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_bodies_are_decoded_once_in_the_jvm(spark, sample_folder, capsys):
    warehouse = open_warehouse(spark, sample_folder)
    plan = get_query_plan(warehouse.visits(warehouse.link()), capsys)
    # Expect one decoder each for listings, envelopes and exports, and one step to split large exports.
    assert plan.count("from_json(") == 2
    assert plan.count("struct(header, ") == 1
    assert plan.count("octet_length(body") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_filters_and_projections_are_pushed_down_to_lab_scans(
    spark, sample_folder, capsys
):
    plan = get_query_plan(open_warehouse(spark, sample_folder).aliquots(), capsys)
    assert "EqualTo(u_sd_study_name,7316)" in plan
    assert plan.count("Not(In(status") == 2
    assert "ReadSchema: struct<sample_id:bigint,sdg_id:bigint>" in plan
    assert len(re.findall(r"ReadSchema: struct<aliquot_id:bigint,u_", plan)) == 1


def test_pooled_sample_triggers_skew_join(spark, sample_folder, as_if_large, capsys):
    feeds = dict(open_warehouse(spark, sample_folder).feeds)
    feeds["aliquot"] = materialize(feeds["aliquot"].repartition(8))
    candidates_df = lab.aliquot_candidates(feeds, "7316").select("aliquot_name")
    assert "skew=true" in get_query_plan(candidates_df, capsys, run=True)


def test_hot_record_id_triggers_skew_join(spark, as_if_large, capsys):
    record_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    records_df = spark.range(30_000, numPartitions=8).withColumn("study_id", record_id)
    link_df = spark.range(100).selectExpr(
        "string(id) external_id", "'s' ehb_id", "id ehb_id_int"
    )
    assert "skew=true" in get_query_plan(
        clinical.join_subjects(records_df, link_df), capsys, run=True
    )


def test_join_to_own_aggregate_splits_skewed_partition(spark, as_if_large, capsys):
    input_df = spark.range(30_000, numPartitions=8).withColumn(
        "k", F.expr("if(id % 3 = 0, NULL, id)")
    )
    joined_df = join_null_safe(input_df, input_df.groupBy("k").count(), ["k"])
    assert "skew=true" in get_query_plan(joined_df, capsys, run=True)
    assert joined_df.filter("count = 10000").count() == 10_000


def test_read_keys_filters_rows_before_shuffle_and_window(spark, target, capsys):
    for version in (1, 2):
        batch_df = spark.range(1000).withColumn("version", F.lit(version))
        target.publish({"t": Upsert(batch_df, ["id"])})
    result_df = target.read_keys("t", spark.range(7, 8))
    plan_tree = get_query_plan(result_df, capsys).split("\n\n")[0]
    assert re.findall(r"Window\b|\bExchange|LeftSemi", plan_tree) == [
        "Window",
        "Exchange",
        "LeftSemi",
    ]
    assert result_df.collect() == [(7, 2)]
