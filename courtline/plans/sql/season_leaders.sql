-- The ten best regular players per season and category; ties share a rank.
WITH long AS (
  SELECT game_season, player_id, player, team_full_name_current,
         unnest(['per', 'apg', 'bpg', 'mpg', 'ppg', 'rpg', 'spg', 'tpg']) AS category,
         unnest([per, apg, bpg, mpg, ppg, rpg, spg, tpg]) AS value
  FROM player_season_rows WHERE gp >= 5 AND mpg >= 8.5
)
SELECT game_season, category, player_id, CAST(rank AS INTEGER) AS rank, player, team_full_name_current, value
FROM (
  SELECT *, rank() OVER (PARTITION BY game_season, category ORDER BY value DESC) AS rank FROM long WHERE value IS NOT NULL
) WHERE rank <= 10
