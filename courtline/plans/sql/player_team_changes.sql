-- Team moves between consecutive snapshot days on which a player appears.
WITH daily AS (
  SELECT id AS player_id, landed_at, min(team.id) AS team_id FROM player_snapshots GROUP BY id, landed_at
), named AS (
  SELECT d.player_id, d.landed_at, d.team_id,
         (SELECT min(p.team.full_name) FROM player_snapshots p
           WHERE p.id = d.player_id AND p.landed_at = d.landed_at
             AND p.team.id IS NOT DISTINCT FROM d.team_id) AS team
  FROM daily d
), moves AS (
  SELECT player_id, lag(landed_at) OVER w AS from_landed_at, landed_at AS to_landed_at,
         lag(team_id) OVER w AS from_team_id, team_id AS to_team_id,
         lag(team) OVER w AS from_team, team AS to_team
  FROM named WINDOW w AS (PARTITION BY player_id ORDER BY landed_at)
)
SELECT * FROM moves
WHERE from_landed_at IS NOT NULL AND from_team_id IS DISTINCT FROM to_team_id
