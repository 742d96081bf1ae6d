-- Data entry progress per form and event.
SELECT form_name, event AS redcap_event_name, count(*) AS records,
       count(DISTINCT study_id) AS study_ids,
       count(*) FILTER (form_status = 'Complete') AS complete,
       count(*) FILTER (form_status = 'Unverified') AS unverified,
       count(*) FILTER (form_status = 'Incomplete') AS incomplete,
       count(*) FILTER (form_status IS NULL) AS no_status,
       complete / records AS complete_share
FROM form_answers
GROUP BY form_name, event
