-- One row per record of every landed page, with the dated snapshot it lands in.
WITH landed AS (
  SELECT * FROM api_pages
  WHERE page IS NOT NULL
    AND coalesce(status_code = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY', false)
), run_day AS (
  SELECT run_id, strftime(min(requested_at), '%Y%m%d') AS d FROM api_pages GROUP BY run_id
), elements AS (
  SELECT l.run_id, l.endpoint, l.season, l.page, l.body,
         unnest(range(CAST(json_array_length(l.body, '$.data') AS BIGINT))) AS position
  FROM landed l
)
SELECT e.run_id, e.endpoint, e.season, e.page, CAST(e.position AS INTEGER) AS position,
       CASE WHEN json_type(e.body, '$.data[' || e.position || '].id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(e.body, '$.data[' || e.position || '].id') AS BIGINT) END AS record_id,
       CASE WHEN e.endpoint = 'stats' THEN 'stats-season' || CAST(e.season AS VARCHAR) || '-' || r.d || '.json'
            ELSE 'players-' || r.d || '.json' END AS snapshot
FROM elements e JOIN run_day r USING (run_id)
