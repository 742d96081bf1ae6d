-- How each listed source answered.
SELECT source_id, listings, response_id,
       CASE WHEN response_id IS NULL THEN 'missing' WHEN doc IS NULL THEN 'undecodable' ELSE 'ok'
       END AS outcome,
       CASE WHEN doc IS NOT NULL THEN coalesce((doc ->> 'count')::BIGINT, 0) END AS declared_count,
       len(json_type(doc, '$.subjects[*]')) AS subjects,
       len(json_type(doc, '$.subjects[*].external_records[*]')) AS records
FROM (SELECT source_id, count(*) AS listings FROM protocol_sources_scan GROUP BY ALL)
LEFT JOIN (SELECT * FROM envelopes WHERE age = 1) USING (source_id)
