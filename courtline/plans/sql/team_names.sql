-- Distinct team id and name pairs over all versions, with their season span.
SELECT team_id, team_full_name, min(game_season) AS first_season, max(game_season) AS last_season
FROM refine_box_scores
GROUP BY team_id, team_full_name
