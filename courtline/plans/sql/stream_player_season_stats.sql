-- After every landed file, the table equals the player-season summary of the history.
SELECT * FROM player_season_stats
