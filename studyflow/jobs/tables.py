"""Names of the tables published by the jobs. Each form also has a table named after it."""

LINK = "ehb_link"
PORTAL_SUBJECT = "portal_subject"

# Crosswalk tables maintained by incremental merges and by streaming.
MERGED_LINK = "ehb_link_merged"
SOURCE_LINKS = "ehb_link_by_source"
SOURCE_VERSIONS = "source_versions"
CROSSWALKS = (LINK, MERGED_LINK, SOURCE_LINKS)

SUBJECT = "subject"
MEAL = "meal"
VISIT = "visit"
VISIT_MEDICATIONS = "visit_medications"
CLINICAL = (SUBJECT, MEAL, VISIT, VISIT_MEDICATIONS)

RUN_LOG = "etl_stats"
RUN_LOG_SCHEMA = "etl_datetime timestamp_ntz"

# Populated by the genomics platform; lab staging only ensures that the table exists.
GENOMIC_SAMPLE = "cbio_sample"
GENOMIC_SAMPLE_SCHEMA = """
    internal_id int, stable_id string, sdg_id string, sample_type string, patient_id int,
    type_of_cancer string, cancer_study_identifier string"""

# Base name of the quarantine table for rejected exports.
EXPORT = "form_export"
RAW_EXPORT = "raw_export"
