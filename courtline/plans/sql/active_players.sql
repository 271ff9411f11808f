-- Player-seasons with more than two minutes per game.
SELECT * FROM player_season_stats WHERE mpg > 2.0
