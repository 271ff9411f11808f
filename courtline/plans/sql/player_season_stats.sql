-- Per player-season over the current rows: games, per-game rates, shooting
-- fractions and efficiency indices; a zero or NULL denominator gives NULL.
SELECT game_season, team_full_name_current, player_id, player,
       concat_ws('|', player_id, CAST(game_season AS VARCHAR)) AS source_key,
       gp,
       s_ast / gp AS apg, s_blk / gp AS bpg, s_min / gp AS mpg, s_pts / gp AS ppg,
       s_reb / gp AS rpg, s_stl / gp AS spg, s_turnover / gp AS tpg, s_pf / gp AS pfpg,
       s_fgm / gp AS fgmpg, s_fga / gp AS fgapg, s_fgm / NULLIF(s_fga, 0) AS fg_pct,
       s_fg3m / gp AS fg3mpg, s_fg3a / gp AS fg3apg, s_fg3m / NULLIF(s_fg3a, 0) AS fg3_pct,
       s_ftm / gp AS ftmpg, s_fta / gp AS ftapg, s_ftm / NULLIF(s_fta, 0) AS ft_pct,
       (85.910::DOUBLE * s_fgm + 53.897::DOUBLE * s_stl + 51.757::DOUBLE * s_fg3m
        + 46.845::DOUBLE * s_ftm + 39.190::DOUBLE * s_blk + 39.190::DOUBLE * s_oreb
        + 34.677::DOUBLE * s_ast + 14.707::DOUBLE * s_dreb - 17.174::DOUBLE * s_pf
        - 20.091::DOUBLE * (s_fta - s_ftm) - 39.190::DOUBLE * (s_fga - s_fgm)
        - 53.897::DOUBLE * s_turnover) / NULLIF(s_min, 0) AS per,
       s_pts / NULLIF(2 * s_fga + 0.44::DOUBLE * s_fta, 0) AS ts,
       s_ast / NULLIF(s_turnover, 0) AS ato,
       (s_fgm + 0.5::DOUBLE * s_fg3m) / NULLIF(s_fga, 0) AS efg
FROM (
  SELECT game_season, team_full_name_current, player_id,
         concat_ws(' ', player_first_name, player_last_name) AS player,
         count(*) AS gp,
         CAST(sum(ast) AS DOUBLE) AS s_ast, CAST(sum(blk) AS DOUBLE) AS s_blk,
         CAST(sum("min") AS DOUBLE) AS s_min, CAST(sum(pts) AS DOUBLE) AS s_pts,
         CAST(sum(reb) AS DOUBLE) AS s_reb, CAST(sum(stl) AS DOUBLE) AS s_stl,
         CAST(sum(turnover) AS DOUBLE) AS s_turnover, CAST(sum(pf) AS DOUBLE) AS s_pf,
         CAST(sum(fgm) AS DOUBLE) AS s_fgm, CAST(sum(fga) AS DOUBLE) AS s_fga,
         CAST(sum(fg3m) AS DOUBLE) AS s_fg3m, CAST(sum(fg3a) AS DOUBLE) AS s_fg3a,
         CAST(sum(ftm) AS DOUBLE) AS s_ftm, CAST(sum(fta) AS DOUBLE) AS s_fta,
         CAST(sum(oreb) AS DOUBLE) AS s_oreb, CAST(sum(dreb) AS DOUBLE) AS s_dreb
  FROM current_box_scores
  GROUP BY game_season, team_full_name_current, player_id, concat_ws(' ', player_first_name, player_last_name)
)
