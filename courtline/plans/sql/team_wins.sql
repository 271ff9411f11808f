-- Wins per season, winning team id and each name that team id ever had.
SELECT r.game_season, r.team_id_winner, t.team_full_name, count(*) AS wins
FROM game_results r
JOIN (SELECT DISTINCT team_id, team_full_name FROM refine_box_scores) t ON r.team_id_winner = t.team_id
GROUP BY r.game_season, r.team_id_winner, t.team_full_name
