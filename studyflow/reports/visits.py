"""Reports on visit measurements, medications and reported meals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.operators.joins import join_null_safe
from studyflow.operators.ordered import order_statistics
from studyflow.operators.pairs import count_co_occurrences
from studyflow.operators.rows import unpivot_non_null
from studyflow.plans.clinical import BLOOD_VALUES, MEASURES
from studyflow.session import materialize

BASELINE = "Baseline"


def distinct_readings(
    visits: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measures into distinct rows of ``id_cols``, ``measure`` and non-null ``reading``."""
    numeric_visits = visits.select(
        *id_cols, *(F.col(name).cast("double") for name in measures)
    )
    return unpivot_non_null(
        numeric_visits, id_cols, measures, "measure", "reading"
    ).distinct()


def compute_change_from_baseline(visits: DataFrame) -> DataFrame:
    """Summarize the subjects' change from baseline per measure and follow-up visit.

    A subject's value at a visit is the mean of the distinct readings for that visit.
    """
    readings = distinct_readings(
        visits, ["ehb_id", "visit_type"], ["weight", *BLOOD_VALUES]
    )
    means = materialize(
        readings.groupBy("ehb_id", "measure", "visit_type").agg(
            F.avg("reading").alias("value")
        )
    )
    is_baseline = F.col("visit_type") == BASELINE
    baselines = means.filter(is_baseline).select(
        "ehb_id", "measure", F.col("value").alias("base")
    )
    change = F.col("value") - F.col("base")
    return (
        means.filter(~is_baseline)
        .join(baselines, ["ehb_id", "measure"])
        .groupBy("measure", "visit_type")
        .agg(
            F.count("*").alias("subjects"),
            F.avg(change).alias("mean_change"),
            F.stddev_samp(change).alias("sd_change"),
        )
    )


def count_medication_pairs(medications: DataFrame) -> DataFrame:
    """Count visits and subjects for each pair of co-occurring medications, and compute its lift."""
    visit_keys = ["ehb_id", "visit_id", "visit_type"]
    visit_meds = materialize(medications.select(*visit_keys, "med_type").distinct())
    pairs = (
        count_co_occurrences(visit_meds, visit_keys, "med_type", by=["ehb_id"])
        .groupBy(F.col("item_a").alias("med_a"), F.col("item_b").alias("med_b"))
        .agg(F.sum("groups").alias("visits"), F.count("*").alias("subjects"))
    )
    med_counts = visit_meds.groupBy("med_type").count()
    for side in "ab":
        pairs = join_null_safe(
            pairs, med_counts.toDF(f"med_{side}", f"with_{side}"), [f"med_{side}"]
        )
    total_visits = (
        visit_meds.select(*visit_keys)
        .distinct()
        .agg(F.count("*").cast("double"))
        .scalar()
    )
    lift = (
        F.col("visits")
        * total_visits
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    return pairs.withColumn("lift", lift).drop("with_a", "with_b")


def find_measure_outliers(visits: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """List the readings more than ``iqr_multiplier`` times the IQR outside the exact quartiles."""
    readings = materialize(
        distinct_readings(visits, ["visit_id", "visit_type"], [*MEASURES])
    )
    quartile_ranks = {
        "q1": lambda n: ceil_div(n, 4),
        "q3": lambda n: ceil_div(3 * n, 4),
    }
    quartiles = order_statistics(readings, ["measure"], "reading", quartile_ranks)
    reading = F.col("reading")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return (
        join_null_safe(readings, quartiles, ["measure"])
        .filter((reading < q1 - margin) | (reading > q3 + margin))
        .select("measure", "visit_id", "visit_type", reading, q1, q3)
    )


def find_frequent_meals(meal_form: DataFrame, one_in: int = 500) -> DataFrame:
    """List the trimmed, lowercased descriptions that make up at least ``1 / one_in`` of meals.

    Exact counts are cheap because partial aggregation combines frequent values before the shuffle.
    """
    description = F.lower(F.trim("meal_description")).alias("meal_description")
    descriptions = meal_form.select(description).filter(F.col("meal_description") != "")
    counts = materialize(
        descriptions.groupBy("meal_description").agg(F.count("*").alias("records"))
    )
    return counts.filter(
        F.col("records") * one_in >= counts.agg(F.sum("records")).scalar()
    )
