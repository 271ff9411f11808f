-- Fingerprints occurring in more than one fingerprinted row, over every landed file.
SELECT hashed, min(source_key) AS source_key, count(*) AS copies,
       min(ingestion_date) AS first_ingestion, max(ingestion_date) AS last_ingestion
FROM row_hash GROUP BY hashed HAVING count(*) > 1
