-- Per team and season: regulars below the league median, and the difference from both benchmark rows.
WITH regular AS (
  SELECT * FROM player_season_rows WHERE gp >= 5 AND mpg >= 8.5
), season AS (
  SELECT game_season, median(per) AS median_per FROM regular GROUP BY game_season
), teams AS (
  SELECT game_season, team_full_name AS team FROM team_benchmarks
  WHERE team_full_name NOT IN ('League Overall', 'League Top 5')
  UNION
  SELECT game_season, team_full_name_current FROM regular WHERE team_full_name_current IS NOT NULL
), roster AS (
  SELECT r.game_season, r.team_full_name_current AS team, count(*) AS regulars,
         count(*) FILTER (WHERE per < median_per) AS below,
         list_sort(coalesce(list(player) FILTER (WHERE per < median_per), [])) AS names
  FROM regular r JOIN season s ON r.game_season IS NOT DISTINCT FROM s.game_season
  GROUP BY ALL
)
SELECT k.game_season, k.team, coalesce(r.regulars, 0) AS regulars, s.median_per,
       coalesce(r.below, 0) AS below_median, coalesce(r.names, []) AS below_median_players,
       t.apg - l.apg AS apg_vs_league,
       t.bpg - l.bpg AS bpg_vs_league,
       t.ppg - l.ppg AS ppg_vs_league,
       t.rpg - l.rpg AS rpg_vs_league,
       t.spg - l.spg AS spg_vs_league,
       t.tpg - l.tpg AS tpg_vs_league,
       t.pfpg - l.pfpg AS pfpg_vs_league,
       t.fgmpg - l.fgmpg AS fgmpg_vs_league,
       t.fgapg - l.fgapg AS fgapg_vs_league,
       t.fg3mpg - l.fg3mpg AS fg3mpg_vs_league,
       t.fg3apg - l.fg3apg AS fg3apg_vs_league,
       t.ftmpg - l.ftmpg AS ftmpg_vs_league,
       t.ftapg - l.ftapg AS ftapg_vs_league,
       t.ft_pct - l.ft_pct AS ft_pct_vs_league,
       t.fg3_pct - l.fg3_pct AS fg3_pct_vs_league,
       t.fg_pct - l.fg_pct AS fg_pct_vs_league,
       t.apg - f.apg AS apg_vs_top5,
       t.bpg - f.bpg AS bpg_vs_top5,
       t.ppg - f.ppg AS ppg_vs_top5,
       t.rpg - f.rpg AS rpg_vs_top5,
       t.spg - f.spg AS spg_vs_top5,
       t.tpg - f.tpg AS tpg_vs_top5,
       t.pfpg - f.pfpg AS pfpg_vs_top5,
       t.fgmpg - f.fgmpg AS fgmpg_vs_top5,
       t.fgapg - f.fgapg AS fgapg_vs_top5,
       t.fg3mpg - f.fg3mpg AS fg3mpg_vs_top5,
       t.fg3apg - f.fg3apg AS fg3apg_vs_top5,
       t.ftmpg - f.ftmpg AS ftmpg_vs_top5,
       t.ftapg - f.ftapg AS ftapg_vs_top5,
       t.ft_pct - f.ft_pct AS ft_pct_vs_top5,
       t.fg3_pct - f.fg3_pct AS fg3_pct_vs_top5,
       t.fg_pct - f.fg_pct AS fg_pct_vs_top5
FROM teams k
LEFT JOIN season s ON s.game_season IS NOT DISTINCT FROM k.game_season
LEFT JOIN roster r ON r.game_season IS NOT DISTINCT FROM k.game_season AND r.team = k.team
LEFT JOIN team_benchmarks t ON t.game_season IS NOT DISTINCT FROM k.game_season AND t.team_full_name = k.team
LEFT JOIN team_benchmarks l ON l.game_season IS NOT DISTINCT FROM k.game_season AND l.team_full_name = 'League Overall'
LEFT JOIN team_benchmarks f ON f.game_season IS NOT DISTINCT FROM k.game_season AND f.team_full_name = 'League Top 5'
