-- The current view as of 2024-02-20 00:00 UTC.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY ingestion_date DESC, hashed) AS rn
  FROM refine_box_scores WHERE ingestion_date <= TIMESTAMP '2024-02-20 00:00:00'
) WHERE rn = 1
