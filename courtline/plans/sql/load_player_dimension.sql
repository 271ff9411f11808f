-- Runs of equal states of each player over the snapshots that hold them.
WITH record AS (
  SELECT id, landed_at, team.full_name AS team_full_name, team.id AS team_id, first_name, last_name, position,
         height_feet, height_inches, weight_pounds
  FROM player_snapshots
), daily AS (
  SELECT * FROM record
  QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY team_full_name NULLS LAST, team_id NULLS LAST,
    first_name NULLS LAST, last_name NULLS LAST, position NULLS LAST, height_feet NULLS LAST,
    height_inches NULLS LAST, weight_pounds NULLS LAST) = 1
), state AS (
  SELECT id, landed_at, row(team_full_name, team_id, first_name, last_name, position, height_feet, height_inches, weight_pounds)::VARCHAR AS s, daily
  FROM daily
), run AS (
  SELECT id, landed_at AS valid_from, daily FROM state
  QUALIFY lag(s) OVER (PARTITION BY id ORDER BY landed_at) IS DISTINCT FROM s
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       daily.team_full_name, daily.team_id, daily.first_name, daily.last_name, daily.position,
       daily.height_feet, daily.height_inches, daily.weight_pounds
FROM run
