-- Per paging run: announced pages, pages requested, landed and failed, records
-- of landed pages, and the announced page numbers never landed.
WITH p AS (
  SELECT *, coalesce(status_code = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY', false)
              AND page IS NOT NULL AS landed
  FROM api_pages
), r AS (
  SELECT run_id, max(endpoint) AS endpoint, max(season) AS season,
         max(CASE WHEN page IS NULL AND json_valid(body)
                  THEN TRY_CAST(json_extract(body, '$.meta.total_pages') AS BIGINT) END) AS total_pages,
         count(page) AS pages_requested,
         count(*) FILTER (WHERE landed) AS pages_ok,
         CAST(coalesce(sum(CASE WHEN landed THEN json_array_length(body, '$.data') END), 0) AS BIGINT) AS records,
         coalesce(list(page) FILTER (WHERE landed), []) AS landed_pages
  FROM p GROUP BY run_id
)
SELECT run_id, endpoint, season, total_pages, pages_requested, pages_ok,
       pages_requested - pages_ok AS pages_failed, records,
       CASE WHEN total_pages >= 1
            THEN list_sort(list_filter(range(1, total_pages + 1), lambda x: NOT list_contains(landed_pages, x)))
            ELSE [] END AS missing_pages
FROM r
