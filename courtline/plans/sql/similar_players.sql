-- The ten regular players of the same season with the most similar standardised profile, for every regular player.
WITH regulars AS (
  SELECT game_season, player_id, [per, apg, bpg, mpg, ppg, rpg, spg, tpg] AS profile FROM player_season_rows
  WHERE gp >= 5 AND mpg >= 8.5 AND game_season IS NOT NULL AND player_id IS NOT NULL
    AND per + apg + bpg + ppg + rpg + spg + tpg IS NOT NULL
), measures AS (
  SELECT game_season, player_id, unnest(range(1, 9)) AS m, unnest(profile) AS value FROM regulars
), scaled AS (
  SELECT game_season, player_id, m,
         CASE WHEN min(value) OVER season = max(value) OVER season THEN 0
              ELSE (value - avg(value) OVER season) / stddev_samp(value) OVER season END AS z
  FROM measures WINDOW season AS (PARTITION BY game_season, m)
), profiles AS (
  SELECT game_season, player_id, list(z ORDER BY m) AS z FROM scaled GROUP BY ALL
), pairs AS (
  SELECT a.game_season, a.player_id, b.player_id AS similar_player_id, list_distance(a.z, b.z) AS distance
  FROM profiles a JOIN profiles b ON a.game_season = b.game_season AND a.player_id <> b.player_id
)
SELECT game_season, player_id, CAST(position AS INTEGER) AS position, similar_player_id, distance
FROM (
  SELECT *, row_number() OVER (PARTITION BY game_season, player_id ORDER BY round(distance, 9), similar_player_id) AS position FROM pairs
) WHERE position <= 10
