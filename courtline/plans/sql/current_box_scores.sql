-- Newest version per player-game: latest ingestion, then smallest fingerprint.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY ingestion_date DESC, hashed) AS rn
  FROM refine_box_scores
) WHERE rn = 1
