-- The newest record of every player: greatest landing time, then the smallest
-- first name, last name and team name, NULL last.
SELECT id, first_name, last_name, team_id, team_full_name, landed_at FROM (
  SELECT id, first_name, last_name, team.id AS team_id, team.full_name AS team_full_name, landed_at,
         row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, first_name NULLS LAST,
                                                    last_name NULLS LAST, team.full_name NULLS LAST) AS rn
  FROM player_snapshots
) WHERE rn = 1
