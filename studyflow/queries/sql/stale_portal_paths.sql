-- The paths whose last request failed.
SELECT url_path, fetched_at AS last_attempt, http_status AS last_status,
       max(fetched_at) FILTER (http_status = 200) OVER requests AS last_success,
       count(*) FILTER (http_status IS DISTINCT FROM 200) OVER requests AS failures
FROM (SELECT DISTINCT * FROM portal_responses)
WINDOW requests AS (PARTITION BY url_path)
QUALIFY row_number() OVER (requests ORDER BY fetched_at DESC, response_id DESC) = 1
    AND http_status IS DISTINCT FROM 200
