-- Exact median efficiency of each season's regular players.
SELECT game_season, count(per) AS players, CAST(median(per) AS DOUBLE) AS median_per
FROM active_players WHERE gp >= 5 AND mpg >= 8.5
GROUP BY game_season
