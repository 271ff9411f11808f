-- The history after loading every landed file in order: each version once,
-- as first delivered by an accepted file.
SELECT * EXCLUDE (source_file) FROM first_deliveries
