-- Team-game totals of each season's five best teams.
SELECT * FROM team_game_totals g
WHERE EXISTS (SELECT 1 FROM top_teams_by_wins t
              WHERE t.game_season = g.game_season AND t.team_full_name = g.team_full_name)
