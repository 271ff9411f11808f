-- API requests whose response cannot be landed, probes included.
SELECT run_id, endpoint, season, page, requested_at, status_code,
       CASE WHEN status_code <> 200 THEN 'http' ELSE 'unparsable' END AS reason
FROM api_pages
WHERE NOT coalesce(status_code = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY', false)
