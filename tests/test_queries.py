"""Compare each query's results on the generated feeds with a DuckDB SQL reference query."""

import bisect

import pytest

from studyflow.queries import duckdb_sql, lab
from tests.helpers import run_duckdb


def run_reference_query(folder, name):
    return run_duckdb(folder, duckdb_sql.build_statement(name))


def test_donor_estimates_are_within_five_percent(spark, sample_folder):
    estimates = {
        row[:2]: row for row in lab.approx_donor_counts(spark, sample_folder).collect()
    }
    for exact in run_reference_query(sample_folder, "donor_counts").to_pylist():
        estimate = estimates.pop((exact["sample_type_code"], exact["received_year"]))
        assert estimate.aliquots == exact["aliquots"]
        assert abs(estimate.donors - exact["donors"]) <= max(2, 0.05 * exact["donors"])
    assert not estimates


def test_volume_quantile_rank_error_is_within_one_percent(spark, sample_folder):
    estimates = {
        row[:2]: row
        for row in lab.approx_volume_quantiles(spark, sample_folder).collect()
    }
    for exact in run_reference_query(sample_folder, "sorted_volumes").to_pylist():
        estimate = estimates.pop((exact["sample_type_code"], exact["unit_id"]))
        volumes = exact["volumes"]
        assert estimate.aliquots == len(volumes)
        for quantile, value in zip(
            (0.05, 0.5, 0.95), (estimate.p05, estimate.p50, estimate.p95)
        ):
            positions = range(
                bisect.bisect_left(volumes, value), bisect.bisect_right(volumes, value)
            )
            rank_error = min(
                abs(position + 1 - quantile * len(volumes)) for position in positions
            )
            assert rank_error <= 0.01 * len(volumes) + 1
    assert not estimates
