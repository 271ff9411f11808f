-- Raw player records with the team struct expanded.
SELECT id, first_name, last_name, position, height_feet, height_inches, weight_pounds,
       team.abbreviation AS team_abbreviation, team.city AS team_city,
       team.conference AS team_conference, team.division AS team_division,
       team.full_name AS team_full_name, team.id AS team_id, team.name AS team_name,
       source_file, landed_at
FROM player_snapshots
