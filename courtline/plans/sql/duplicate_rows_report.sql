-- Whole raw stat lines (every column and nested field) occurring more than once.
SELECT id, source_file, landed_at, count(*) AS copies
FROM stat_lines
GROUP BY id, ast, blk, dreb, fg3_pct, fg3a, fg3m, fg_pct, fga, fgm, ft_pct, fta, ftm, "min", oreb, pf, pts, reb, stl, turnover, game, player, team, source_file, landed_at
HAVING count(*) > 1
