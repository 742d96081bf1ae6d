"""Specimen inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyflow.functions.expressions import sum_or_zero
from studyflow.functions.parsing import cast_double
from studyflow.functions.text import empty_to_null
from studyflow.operators.ordered import stratified_sample
from studyflow.plans.lab_rules import is_flagged
from studyflow.sources.feeds import Feeds

# An HLL sketch with 2 ** 14 registers has a standard error of 0.8% and uses at most 16 KB.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def roll_up_stock(aliquots: DataFrame) -> DataFrame:
    """Roll up inventory by unit, type and site; ``level`` is the number of grouping columns used.

    The grand total has a null volume, because volumes in different units cannot be summed.
    """
    dimensions = ["vol_units", "sample_type", "collection_site"]
    volume = F.col("volume_remaining")
    is_available = is_flagged("available_flag")
    per_group = aliquots.groupBy(*dimensions, "sdg_id").agg(
        F.count("*").alias("aliquots"),
        F.count_if(is_available).alias("available"),
        F.count_if(is_flagged("disposed_flag")).alias("disposed"),
        F.sum(F.when(is_available & (volume > 0), volume)).alias("volume"),
    )
    level = (len(dimensions) - F.bit_count(F.grouping_id())).cast("int")
    totals = per_group.rollup(*dimensions).agg(
        level.alias("level"),
        F.sum("aliquots").alias("aliquots"),
        F.count_distinct("sdg_id").alias("groups"),
        F.sum("available").alias("available"),
        F.sum("disposed").alias("disposed"),
        F.when(level > 0, sum_or_zero("volume")).alias("available_volume"),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def compute_turnaround(aliquots: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum days to receipt per site and type.

    Aliquots received before collection count as ``impossible`` and are excluded from these
    statistics.
    """
    keys = ["collection_site", "sample_type"]
    delays = aliquots.select(
        *keys, F.datediff("received_on", "collect_date_time").alias("days")
    )
    days, count = F.col("days"), F.col("count")
    valid_count = F.when(days >= 0, count)
    # Window partitions stay small because each has only one row per distinct number of days.
    window = Window.partitionBy(*keys)
    histogram = delays.filter(days.isNotNull()).groupBy(*keys, "days").count()
    cumulative = histogram.withColumns(
        {
            "through": F.sum(valid_count).over(window.orderBy(days)),
            "n": F.sum(valid_count).over(window),
        }
    )
    percentiles = {"median_days": 50, "p95_days": 95, "max_days": 100}
    return cumulative.groupBy(*keys).agg(
        F.sum(count).alias("aliquots"),
        sum_or_zero(F.when(days < 0, count)).alias("impossible"),
        *(
            F.min(F.when(100 * F.col("through") >= percent * F.col("n"), days)).alias(
                name
            )
            for name, percent in percentiles.items()
        ),
    )


def draw_audit_sample(aliquots: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Sample ``1 / one_in`` of available aliquots by site and type, at least one per stratum."""
    strata = ["collection_site", "sample_type"]
    available = aliquots.filter(is_flagged("available_flag"))
    population = available.select("aliquot_name", *strata, "location_id")
    return stratified_sample(population, strata, "aliquot_name", one_in, seed)


def estimate_donor_counts(lab: Feeds) -> DataFrame:
    """Estimate distinct donors per specimen type, by year and overall (null year).

    The overall count merges the yearly HLL sketches, so the aliquots are scanned only once.
    """
    code = F.col("sample_type_code")
    year = F.col("received_year")
    per_sample = (
        _aliquots_with_type_code(lab)
        .groupBy(code, F.year("received_on").alias("received_year"), "sample_id")
        .count()
        .filter(code.isNotNull() & year.isNotNull())
    )
    donors = (
        lab["lab_sample"]
        .select("sample_id", "sdg_id")
        .filter(F.col("sdg_id").isNotNull())
    )
    per_year = (
        per_sample.join(donors, "sample_id")
        .groupBy(code, year)
        .agg(
            F.sum("count").alias("count"),
            F.hll_sketch_agg("sdg_id", _SKETCH_BITS).alias("seen"),
        )
    )
    return (
        per_year.withColumn("received_year", F.explode(F.array(year, F.lit(None))))
        .groupBy(code, year)
        .agg(
            F.sum("count").alias("aliquots"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("donors"),
        )
    )


def estimate_volume_quantiles(lab: Feeds) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of remaining volume per type code and unit."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    keys = ["sample_type_code", "unit_id"]
    volumes = _aliquots_with_type_code(lab).select(
        *keys, cast_double(F.col("u_vol_remain")).alias("volume")
    )
    group_stats = volumes.groupBy(*keys).agg(
        F.count("volume").alias("aliquots"),
        F.percentile_approx("volume", [*quantiles.values()], _QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    estimates = (
        F.col("found")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return group_stats.filter(F.col("aliquots") > 0).select(
        *keys, "aliquots", *estimates
    )


def _aliquots_with_type_code(lab: Feeds) -> DataFrame:
    aliquots = lab["aliquot"].join(lab["aliquot_user"], "aliquot_id")
    return aliquots.withColumn(
        "sample_type_code", empty_to_null(F.col("u_sample_type"))
    )
