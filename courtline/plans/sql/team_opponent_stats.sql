-- Each team-game paired with its opponent's: the opponents' measures and the team's difference from them.
SELECT a.game_season, a.team_full_name, count(*) AS games,
       avg(b.ast) AS opp_apg,
       avg(b.blk) AS opp_bpg,
       avg(b.pts) AS opp_ppg,
       avg(b.reb) AS opp_rpg,
       avg(b.stl) AS opp_spg,
       avg(b.turnover) AS opp_tpg,
       avg(b.pf) AS opp_pfpg,
       avg(b.fgm) AS opp_fgmpg,
       avg(b.fga) AS opp_fgapg,
       avg(b.fg3m) AS opp_fg3mpg,
       avg(b.fg3a) AS opp_fg3apg,
       avg(b.ftm) AS opp_ftmpg,
       avg(b.fta) AS opp_ftapg,
       CAST(sum(b.ftm) AS DOUBLE) / NULLIF(sum(b.fta), 0) AS opp_ft_pct,
       CAST(sum(b.fg3m) AS DOUBLE) / NULLIF(sum(b.fg3a), 0) AS opp_fg3_pct,
       CAST(sum(b.fgm) AS DOUBLE) / NULLIF(sum(b.fga), 0) AS opp_fg_pct,
       avg(a.ast) - avg(b.ast) AS net_apg,
       avg(a.blk) - avg(b.blk) AS net_bpg,
       avg(a.pts) - avg(b.pts) AS net_ppg,
       avg(a.reb) - avg(b.reb) AS net_rpg,
       avg(a.stl) - avg(b.stl) AS net_spg,
       avg(a.turnover) - avg(b.turnover) AS net_tpg,
       avg(a.pf) - avg(b.pf) AS net_pfpg,
       avg(a.fgm) - avg(b.fgm) AS net_fgmpg,
       avg(a.fga) - avg(b.fga) AS net_fgapg,
       avg(a.fg3m) - avg(b.fg3m) AS net_fg3mpg,
       avg(a.fg3a) - avg(b.fg3a) AS net_fg3apg,
       avg(a.ftm) - avg(b.ftm) AS net_ftmpg,
       avg(a.fta) - avg(b.fta) AS net_ftapg,
       CAST(sum(a.ftm) AS DOUBLE) / NULLIF(sum(a.fta), 0) - CAST(sum(b.ftm) AS DOUBLE) / NULLIF(sum(b.fta), 0) AS net_ft_pct,
       CAST(sum(a.fg3m) AS DOUBLE) / NULLIF(sum(a.fg3a), 0) - CAST(sum(b.fg3m) AS DOUBLE) / NULLIF(sum(b.fg3a), 0) AS net_fg3_pct,
       CAST(sum(a.fgm) AS DOUBLE) / NULLIF(sum(a.fga), 0) - CAST(sum(b.fgm) AS DOUBLE) / NULLIF(sum(b.fga), 0) AS net_fg_pct
FROM team_game_totals a
JOIN team_game_totals b ON a.game_season = b.game_season AND a.game_id = b.game_id AND a.team_id <> b.team_id
GROUP BY a.game_season, a.team_full_name
