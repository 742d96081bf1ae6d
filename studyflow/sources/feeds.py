"""The landed input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

Feeds = Mapping[str, DataFrame]
"""Input tables keyed by name. Any mapping of DataFrames works, regardless of data source."""

LAB_SCHEMAS = {
    "sdg": "sdg_id bigint, name string, external_reference string, status string",
    "sdg_user": "sdg_id bigint, u_collection_site string, u_sd_study_name string",
    "lab_sample": """
        sample_id bigint, sdg_id bigint, received_on timestamp_ntz, description string,
        status string""",
    "sample_user": """
        sample_id bigint, u_sd_group_name string, u_sd_visit_name string,
        u_visit_time_date timestamp_ntz""",
    "aliquot": """
        aliquot_id bigint, name string, sample_id bigint, received_on timestamp_ntz,
        unit_id bigint, location_id bigint, status string""",
    "aliquot_user": """
        aliquot_id bigint, u_sample_type string, u_secondary_sample_type string,
        u_sd_collect_event_name string, u_drw_alq_note string, u_tissue_type string,
        u_specimen_category string, u_collect_method string, u_received_date_time timestamp_ntz,
        u_volume_received string, u_vol_remain string, u_conc string, u_units string,
        u_alq_status string, u_disposed string, u_collect_date_time string""",
    "aliquot_formulation": "parent_aliquot_id bigint, child_aliquot_id bigint",
    "lab_unit": "unit_id bigint, name string",
    "phrase_entry": "phrase_name string, phrase_description string",
}

SCHEMAS = {
    "portal_responses": """
        response_id bigint, url_path string, http_status int, fetched_at timestamp_ntz,
        body string""",
    "form_exports": """
        export_id bigint, project string, form_name string, value_mode string,
        exported_at timestamp_ntz, body string""",
    "form_dictionary": """
        project string, form_name string, position int, field_name string, field_type string,
        choices array<struct<code: string, label: string>>""",
    "cbio_sample": """
        internal_id bigint, stable_id string, sdg_id string, sample_type string, patient_id bigint,
        type_of_cancer string, cancer_study_identifier string""",
    **LAB_SCHEMAS,
}


class ParquetFeeds(Mapping[str, DataFrame]):
    """Input tables read lazily from ``<base_path>/<name>.parquet``; unused ones need not exist.

    A table's files are listed once, so all steps of a job see the same input.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
