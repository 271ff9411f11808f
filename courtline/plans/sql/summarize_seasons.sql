-- The stored player-season table after a first run.
SELECT * FROM player_season_rows
