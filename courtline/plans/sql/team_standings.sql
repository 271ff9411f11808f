-- Per season and team played for: games, wins, losses and undecided games,
-- from the newest result of each game; only final games with a higher score are decided.
WITH games AS (
  SELECT game_season, game_id, game_home_team_id, game_visitor_team_id,
         game_home_team_score, game_visitor_team_score, game_status
  FROM current_box_scores
  QUALIFY row_number() OVER (PARTITION BY game_season, game_id ORDER BY ingestion_date DESC, hashed DESC) = 1
), decided AS (
  SELECT *, CASE WHEN game_status = 'Final' AND game_home_team_score > game_visitor_team_score THEN game_home_team_id
                 WHEN game_status = 'Final' AND game_visitor_team_score > game_home_team_score THEN game_visitor_team_id
            END AS winner
  FROM games
), sides AS (
  SELECT game_season, game_id, winner, game_home_team_id AS team_id FROM decided
  UNION ALL
  SELECT game_season, game_id, winner, game_visitor_team_id FROM decided
), per_team AS (
  SELECT game_season, team_id, count(*) AS games,
         count(*) FILTER (WHERE winner = team_id) AS wins,
         count(*) FILTER (WHERE winner IS NOT NULL AND winner <> team_id) AS losses
  FROM sides GROUP BY game_season, team_id
)
SELECT t.game_season, t.team_id, n.team_full_name, t.games, t.wins, t.losses,
       t.games - t.wins - t.losses AS undecided
FROM per_team t
LEFT JOIN (SELECT DISTINCT game_season, team_id, team_full_name FROM current_box_scores) n
  ON n.game_season = t.game_season AND n.team_id = t.team_id
