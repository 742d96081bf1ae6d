-- The pairs of protocols with subjects in common.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY protocol_id) AS size
    FROM (
        SELECT DISTINCT protocol_id, subject_id
        FROM sightings JOIN protocol_sources_scan USING (source_id)
        WHERE age = 1
    )
)
SELECT a.protocol_id AS protocol_a, b.protocol_id AS protocol_b, count(*) AS shared,
       a.size AS subjects_a, b.size AS subjects_b, shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b ON a.subject_id = b.subject_id AND a.protocol_id < b.protocol_id
GROUP BY a.protocol_id, b.protocol_id, a.size, b.size
