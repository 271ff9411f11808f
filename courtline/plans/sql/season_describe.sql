-- Profile of minutes per game and games played among active 2023 players.
SELECT 'mpg' AS metric, count(mpg) AS n, avg(mpg) AS mean, stddev_samp(mpg) AS stddev,
       CAST(min(mpg) AS DOUBLE) AS "min", CAST(max(mpg) AS DOUBLE) AS "max"
FROM active_players WHERE game_season = 2023
UNION ALL
SELECT 'gp', count(gp), avg(gp), stddev_samp(gp), CAST(min(gp) AS DOUBLE), CAST(max(gp) AS DOUBLE)
FROM active_players WHERE game_season = 2023
