-- The team-season table: team rows, league rows and top-five rows.
SELECT * FROM team_season_stats
UNION ALL SELECT * FROM league_average
UNION ALL SELECT * FROM top_teams_average
