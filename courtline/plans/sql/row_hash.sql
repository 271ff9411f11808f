-- Fingerprinted stat lines of every landed file.
SELECT * EXCLUDE (source_file) FROM hashed_batches
