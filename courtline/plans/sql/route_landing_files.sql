-- Files directly in the landing folder routed to the stats or players load by name.
SELECT path, file_name, 'stats' AS dataset, size_bytes, modified_at FROM landing_files
WHERE file_name IS NOT NULL AND path = 'landing/' || file_name
  AND contains(file_name, 'season') AND contains(file_name, '.json')
UNION ALL
SELECT path, file_name, 'players', size_bytes, modified_at FROM landing_files
WHERE file_name IS NOT NULL AND path = 'landing/' || file_name
  AND contains(file_name, 'player') AND contains(file_name, '.json')
