-- Distinct names of one team's below-median players.
SELECT DISTINCT player FROM team_low_efficiency
