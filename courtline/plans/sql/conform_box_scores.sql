-- Stat lines in the history schema (source file dropped).
SELECT * EXCLUDE (source_file) FROM conformed_batches
