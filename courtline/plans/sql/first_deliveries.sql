-- One row per fingerprint over the accepted files, taken from the earliest
-- accepted file (landing time, then file name) that delivered it; file kept.
SELECT * EXCLUDE (batch_at, rn) FROM (
  SELECT h.*, b.batch_at,
         row_number() OVER (PARTITION BY h.hashed ORDER BY b.batch_at, h.source_file, h.id) AS rn
  FROM hashed_batches h
  JOIN (SELECT source_file, max(ingestion_date) AS batch_at FROM conformed_batches GROUP BY source_file) b
    USING (source_file)
  WHERE h.source_file IN (SELECT source_file FROM validate_unique_ids WHERE passed)
) WHERE rn = 1
