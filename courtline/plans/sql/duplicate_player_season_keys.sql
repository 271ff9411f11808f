-- Player-season keys occurring more than once, with their current teams.
SELECT source_key, count(*) AS copies,
       list_sort(list_distinct(list(team_full_name_current) FILTER (WHERE team_full_name_current IS NOT NULL))) AS teams
FROM player_season_stats
GROUP BY source_key HAVING count(*) >= 2
