-- Per season, the five teams with most wins; ties by team id text, then name.
SELECT game_season, team_id_winner, team_full_name, wins FROM (
  SELECT *, row_number() OVER (PARTITION BY game_season
                               ORDER BY wins DESC, team_id_winner, team_full_name NULLS LAST) AS rn
  FROM team_wins
) WHERE rn <= 5
