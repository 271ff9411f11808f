-- Per season: the same measures over every team-game of the league.
SELECT game_season, 'League Overall' AS team_full_name,
       avg(ast) AS apg, avg(blk) AS bpg, avg(pts) AS ppg, avg(reb) AS rpg, avg(stl) AS spg,
       avg(turnover) AS tpg, avg(pf) AS pfpg, avg(fgm) AS fgmpg, avg(fga) AS fgapg,
       avg(fg3m) AS fg3mpg, avg(fg3a) AS fg3apg, avg(ftm) AS ftmpg, avg(fta) AS ftapg,
       CAST(sum(ftm) AS DOUBLE) / NULLIF(sum(fta), 0) AS ft_pct,
       CAST(sum(fg3m) AS DOUBLE) / NULLIF(sum(fg3a), 0) AS fg3_pct,
       CAST(sum(fgm) AS DOUBLE) / NULLIF(sum(fga), 0) AS fg_pct,
       'League Overall|' || CAST(game_season AS VARCHAR) AS source_key
FROM team_game_totals
GROUP BY game_season
