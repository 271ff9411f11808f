-- Per season: versions the incremental merge after 2024-03-01 added, and how
-- many of their player-games the earlier history did not hold.
WITH early AS (
  SELECT h.* FROM hashed_batches h
  JOIN (SELECT source_file FROM conformed_batches GROUP BY source_file
        HAVING max(ingestion_date) < TIMESTAMP '2024-03-01 00:00:00') b USING (source_file)
  WHERE h.source_file IN (SELECT source_file FROM validate_unique_ids WHERE passed)
), added AS (
  SELECT * FROM merge_insert_new WHERE hashed NOT IN (SELECT hashed FROM early)
)
SELECT game_season, count(*) AS new_versions,
       count(DISTINCT source_key) FILTER (WHERE source_key NOT IN (SELECT source_key FROM early)) AS new_keys
FROM added GROUP BY game_season
