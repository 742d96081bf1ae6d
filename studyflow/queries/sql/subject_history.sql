-- Each subject's versions of organization, chart number and birth date.
SELECT subject_id, (row_number() OVER seen)::INTEGER AS version_no, organization_id,
       organization_subject_id, dob, fetched_at AS valid_from,
       lead(fetched_at) OVER seen AS valid_to
FROM (
    SELECT *, (organization_id, organization_subject_id, dob) AS details
    FROM sightings
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY subject_id ORDER BY fetched_at, response_id, subject_no)
)
WINDOW seen AS (PARTITION BY subject_id ORDER BY fetched_at, response_id, subject_no)
