-- One team's 2023 row with the league and top-five rows.
SELECT * FROM team_benchmarks
WHERE game_season = 2023 AND team_full_name IN ('Emberton Embers', 'League Overall', 'League Top 5')
