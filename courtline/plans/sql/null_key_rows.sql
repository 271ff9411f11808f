-- Fingerprinted rows missing an id, game id, player id, season or fingerprint.
SELECT * FROM row_hash
WHERE id IS NULL OR game_id IS NULL OR player_id IS NULL OR game_season IS NULL OR hashed IS NULL
