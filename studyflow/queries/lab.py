"""Queries on the lab feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.jobs import summaries
from studyflow.jobs.lab import export_inventory, stage_all_studies, stage_lab
from studyflow.plans import lab
from studyflow.plans.lab_rules import DEFAULT_STUDY
from studyflow.quality import lab as checks
from studyflow.quality.links import check_group_ownership
from studyflow.queries.inputs import open_feeds, open_warehouse
from studyflow.reports import genomics, inventory, lineage
from studyflow.session import materialize
from studyflow.sinks.csv_export import read_ordered
from studyflow.sinks.target import Target


def _stage_extract(
    spark: SparkSession, folder: str, extract: lab.Extract, study: str
) -> DataFrame:
    target = Target.scratch(spark)
    stage_lab(target, open_feeds(spark, folder), study, only=[extract])
    return target.read(extract.spec.name)


def specimen_groups(
    spark: SparkSession, folder: str, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Stage a study's active sample groups that have a valid external reference."""
    return _stage_extract(spark, folder, lab.GROUPS, study)


def specimen_visits(
    spark: SparkSession, folder: str, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Stage the active collection visits of a study's active sample groups."""
    return _stage_extract(spark, folder, lab.VISITS, study)


def specimen_aliquots(
    spark: SparkSession, folder: str, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Stage a study's aliquot inventory, with types, volumes, parents and availability."""
    return _stage_extract(spark, folder, lab.ALIQUOTS, study)


def lab_staging(
    spark: SparkSession, folder: str, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Stage all three extracts for a study and return their stored and rejected row counts."""
    target = Target.scratch(spark)
    stage_lab(target, open_feeds(spark, folder), study)
    return summaries.lab_summary(target)


def all_studies_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all three extracts for every study in one run and return row counts per study."""
    feeds = open_feeds(spark, folder)
    target = Target.scratch(spark)
    stage_all_studies(target, feeds)
    return summaries.study_summary(target, lab.list_studies(feeds))


def ordered_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the inventory as sorted CSV files and read it back with record numbers."""
    aliquots = open_warehouse(spark, folder).aliquots()
    export = export_inventory(Target.scratch(spark), aliquots)
    output_cols = (
        "aliquot_id",
        "aliquot_name",
        "received_on",
        "potential_universal_id",
        "draw_note",
    )
    return read_ordered(spark, export, aliquots.schema).select(
        "record_no", *output_cols
    )


def vocabulary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the primary and secondary type descriptions for each aliquot."""
    feeds = open_feeds(spark, folder)
    return lab.join_type_descriptions(
        feeds["aliquot_user"], feeds["phrase_entry"]
    ).select(
        "aliquot_id",
        "sample_type_code",
        "secondary_sample_code",
        "sample_type",
        "secondary_sample_type",
        "full_sample_type_desc",
    )


def aliquot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each aliquot's manually entered values and derive disposal and availability flags."""
    feeds = open_feeds(spark, folder)
    aliquots = feeds["aliquot"].join(feeds["aliquot_user"], "aliquot_id")
    return lab.with_measures(aliquots).drop(*aliquots.columns[1:])


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """List lab extract rows that are missing a required value."""
    return checks.missing_values(open_feeds(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List aliquot names that would violate the inventory's primary key."""
    return checks.find_name_collisions(open_feeds(spark, folder))


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """List lab extract values that exceed their staging column's length limit."""
    return checks.oversized_values(open_feeds(spark, folder))


def aliquot_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rule excluded each aliquot that is missing from the inventory."""
    return checks.explain_aliquot_exclusions(open_feeds(spark, folder))


def extract_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """List staged lab rows whose group, visit or parent is not staged."""
    warehouse = open_warehouse(spark, folder)
    aliquots = warehouse.aliquots().select(
        "aliquot_id", "parent_aliquot_id", "visit_id", "sdg_id"
    )
    return checks.check_extract_consistency(
        warehouse.groups(), warehouse.collections(), materialize(aliquots)
    )


def lab_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and dangling foreign keys in the lab tables."""
    return checks.count_orphans(open_feeds(spark, folder))


def vocabulary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List type codes in use whose descriptions are missing, all denylisted or ambiguous."""
    feeds = open_feeds(spark, folder)
    return checks.find_vocabulary_conflicts(
        feeds["aliquot_user"], feeds["phrase_entry"]
    )


def universal_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """List universal ids shared by multiple sample groups."""
    return checks.find_universal_id_collisions(open_warehouse(spark, folder).groups())


def specimen_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each sample group maps to exactly one subject and their chart numbers match."""
    warehouse = open_warehouse(spark, folder)
    return check_group_ownership(
        warehouse.groups(), warehouse.staged_link(repeats=False)
    )


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """List staged aliquots that have impossible volumes or are flagged available but empty."""
    return checks.find_volume_anomalies(open_warehouse(spark, folder).aliquots())


def inventory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the specimen inventory by unit, type and site, with subtotals."""
    return inventory.roll_up_stock(open_warehouse(spark, folder).aliquots())


def specimen_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from collection to receipt, per site and specimen type."""
    return inventory.compute_turnaround(open_warehouse(spark, folder).aliquots())


def inventory_audit_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible audit sample of available aliquots, stratified by site and type."""
    return inventory.draw_audit_sample(open_warehouse(spark, folder).aliquots(), seed)


def approx_donor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct donor counts for each specimen type, per year and overall."""
    return inventory.estimate_donor_counts(open_feeds(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of remaining volume per specimen type and unit."""
    return inventory.estimate_volume_quantiles(open_feeds(spark, folder))


def lineage_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each aliquot's lineage back to its root aliquots."""
    feeds = open_feeds(spark, folder)
    return lineage.find_roots(feeds["aliquot"], feeds["aliquot_formulation"])


def lineage_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Find all descendants of cancelled aliquots, at any depth."""
    feeds = open_feeds(spark, folder)
    return lineage.find_recalled_aliquots(
        feeds["aliquot"], feeds["aliquot_formulation"]
    )


def lineage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find aliquots that are part of a cycle in the lineage graph."""
    return lineage.find_cycles(open_feeds(spark, folder)["aliquot_formulation"])


def genomic_sample_link(spark: SparkSession, folder: str) -> DataFrame:
    """Link each sequenced sample to its staged group, and list the groups not yet sequenced."""
    warehouse = open_warehouse(spark, folder)
    return genomics.link_genomic_samples(
        warehouse.groups(), warehouse.feeds["cbio_sample"]
    )
