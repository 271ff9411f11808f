-- Each distinct reported result of each game over all versions, with the winner.
SELECT *, CASE WHEN game_home_team_score > game_visitor_team_score THEN game_home_team_id
               ELSE game_visitor_team_id END AS team_id_winner
FROM (SELECT DISTINCT game_season, game_id, game_home_team_id, game_home_team_score,
                      game_visitor_team_id, game_visitor_team_score
      FROM refine_box_scores)
