-- Per game and side: reported score, points of the newest delivered lines, points in the history.
WITH newest AS (
  SELECT game.id AS game_id, max(game.season) AS game_season,
         max(game.home_team_id) AS home_id, max(game.home_team_score) AS home_score,
         max(game.visitor_team_id) AS visitor_id, max(game.visitor_team_score) AS visitor_score
  FROM stat_lines s
  WHERE landed_at = (SELECT max(landed_at) FROM stat_lines o WHERE o.game.id = s.game.id)
  GROUP BY game.id
), sides AS (
  SELECT game_id, 'home' AS side, game_season, home_id AS team_id, home_score AS reported FROM newest
  UNION ALL
  SELECT game_id, 'visitor', game_season, visitor_id, visitor_score FROM newest
), line AS (
  SELECT game.id AS game_id, team.id AS team_id, id, pts,
         row_number() OVER (PARTITION BY game.id, team.id, id ORDER BY landed_at DESC, pts DESC NULLS LAST) AS rn
  FROM stat_lines
), delivered AS (
  SELECT game_id, team_id, count(*) AS n, sum(coalesce(pts, 0)) AS p FROM line WHERE rn = 1 GROUP BY ALL
), stored AS (
  SELECT game_id, team_id, count(*) AS n, sum(coalesce(pts, 0)) AS p FROM current_box_scores GROUP BY ALL
)
SELECT s.game_id, s.side, s.game_season, s.team_id, s.reported,
       coalesce(d.n, 0) AS delivered_lines, CAST(coalesce(d.p, 0) AS BIGINT) AS delivered_pts,
       coalesce(h.n, 0) AS stored_lines, CAST(coalesce(h.p, 0) AS BIGINT) AS stored_pts,
       CAST(s.reported - coalesce(d.p, 0) AS BIGINT) AS score_gap,
       CAST(coalesce(d.p, 0) - coalesce(h.p, 0) AS BIGINT) AS load_gap
FROM sides s
LEFT JOIN delivered d ON d.game_id = s.game_id AND d.team_id = s.team_id
LEFT JOIN stored h ON h.game_id = CAST(s.game_id AS VARCHAR) AND h.team_id = CAST(s.team_id AS VARCHAR)
