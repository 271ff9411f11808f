-- Change in efficiency of each regular player since their previous regular season.
WITH regular AS (
  SELECT * FROM player_season_rows
  WHERE gp >= 5 AND mpg >= 8.5 AND per IS NOT NULL AND game_season IS NOT NULL
)
SELECT r.player_id, r.game_season, r.player, r.team_full_name_current, r.gp, r.mpg, r.per,
       p.game_season AS previous_season, p.per AS previous_per, r.per - p.per AS per_change
FROM regular r
JOIN regular p ON p.player_id = r.player_id AND p.game_season = (
  SELECT max(e.game_season) FROM regular e WHERE e.player_id = r.player_id AND e.game_season < r.game_season)
