-- Teams with at least one below-median regular player.
SELECT DISTINCT team_full_name_current FROM below_median_players
WHERE team_full_name_current IS NOT NULL
