-- Loading the landed files one at a time, oldest first: per file its position,
-- conformed rows, whether it passed, versions it added and the history size after.
WITH files AS (
  SELECT source_file, max(landed_at) AS landed_at FROM stat_lines GROUP BY source_file
), added AS (
  SELECT source_file, count(*) AS inserted FROM first_deliveries GROUP BY source_file
), per_file AS (
  SELECT f.source_file, f.landed_at, coalesce(v.rows, 0) AS rows_in, coalesce(v.passed, true) AS accepted,
         coalesce(a.inserted, 0) AS inserted
  FROM files f LEFT JOIN validate_unique_ids v USING (source_file) LEFT JOIN added a USING (source_file)
)
SELECT source_file, CAST(row_number() OVER (ORDER BY landed_at, source_file) AS INTEGER) AS batch_no,
       landed_at, rows_in, accepted, CAST(inserted AS BIGINT) AS inserted,
       CAST(sum(inserted) OVER (ORDER BY landed_at, source_file ROWS UNBOUNDED PRECEDING) AS BIGINT) AS history_rows
FROM per_file
