-- Per team played for and game: summed box score.
SELECT game_season, team_id, team_full_name, game_id,
       CAST(sum(ast) AS BIGINT) AS ast, CAST(sum(blk) AS BIGINT) AS blk,
       CAST(sum(pts) AS BIGINT) AS pts, CAST(sum(reb) AS BIGINT) AS reb,
       CAST(sum(stl) AS BIGINT) AS stl, CAST(sum(turnover) AS BIGINT) AS turnover,
       CAST(sum(pf) AS BIGINT) AS pf, CAST(sum(fgm) AS BIGINT) AS fgm,
       CAST(sum(fga) AS BIGINT) AS fga, CAST(sum(fg3m) AS BIGINT) AS fg3m,
       CAST(sum(fg3a) AS BIGINT) AS fg3a, CAST(sum(ftm) AS BIGINT) AS ftm,
       CAST(sum(fta) AS BIGINT) AS fta
FROM current_box_scores
GROUP BY game_season, team_id, team_full_name, game_id
