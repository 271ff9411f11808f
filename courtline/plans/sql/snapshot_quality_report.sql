-- Per landed stats file: rows, distinct whole rows, distinct ids, ids with two or
-- more distinct rows, distinct seasons and the latest landing time.
WITH variants AS (
  SELECT DISTINCT id, ast, blk, dreb, fg3_pct, fg3a, fg3m, fg_pct, fga, fgm, ft_pct, fta, ftm, "min",
         oreb, pf, pts, reb, stl, turnover, game, player, team, source_file, landed_at
  FROM stat_lines
), conflicts AS (
  SELECT source_file, count(*) AS conflicting_ids FROM (
    SELECT source_file, id FROM variants GROUP BY source_file, id HAVING count(*) >= 2
  ) GROUP BY source_file
)
SELECT s.source_file, s.rows, v.distinct_rows, s.distinct_ids,
       coalesce(c.conflicting_ids, 0) AS conflicting_ids, s.seasons, s.landed_at
FROM (SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
             count(DISTINCT game.season) AS seasons, max(landed_at) AS landed_at
      FROM stat_lines GROUP BY source_file) s
JOIN (SELECT source_file, count(*) AS distinct_rows FROM variants GROUP BY source_file) v USING (source_file)
LEFT JOIN conflicts c USING (source_file)
