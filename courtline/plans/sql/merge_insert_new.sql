-- History of the files landed before 2024-03-01, plus each later accepted
-- version whose fingerprint it lacks, taken from its earliest later file.
WITH batch AS (
  SELECT source_file, max(ingestion_date) AS batch_at FROM conformed_batches GROUP BY source_file
), target AS (
  SELECT * EXCLUDE (batch_at, rn) FROM (
    SELECT h.*, b.batch_at,
           row_number() OVER (PARTITION BY h.hashed ORDER BY b.batch_at, h.source_file, h.id) AS rn
    FROM hashed_batches h JOIN batch b USING (source_file)
    WHERE b.batch_at < TIMESTAMP '2024-03-01 00:00:00'
      AND h.source_file IN (SELECT source_file FROM validate_unique_ids WHERE passed)
  ) WHERE rn = 1
), later AS (
  SELECT * EXCLUDE (batch_at, rn) FROM (
    SELECT h.*, b.batch_at,
           row_number() OVER (PARTITION BY h.hashed ORDER BY b.batch_at, h.source_file, h.id) AS rn
    FROM hashed_batches h JOIN batch b USING (source_file)
    WHERE b.batch_at >= TIMESTAMP '2024-03-01 00:00:00'
      AND h.source_file IN (SELECT source_file FROM validate_unique_ids WHERE passed)
  ) WHERE rn = 1
)
SELECT * EXCLUDE (source_file) FROM target
UNION ALL
SELECT * EXCLUDE (source_file) FROM later WHERE hashed NOT IN (SELECT hashed FROM target)
