-- Per landed file: rows, distinct ids (NULL counted once) and whether they agree.
SELECT source_file, count(*) AS rows,
       count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
       count(*) = count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS passed
FROM conformed_batches
GROUP BY source_file
