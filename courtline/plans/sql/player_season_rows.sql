-- One row per player and season over the current rows; team and name are those of the newest row.
SELECT game_season, arg_min(team, age).team AS team_full_name_current, player_id,
       arg_min(team, age).player AS player,
       concat_ws('|', player_id, CAST(game_season AS VARCHAR)) AS source_key,
       count(*) AS gp,
       sum(ast) / count(*) AS apg, sum(blk) / count(*) AS bpg, sum("min") / count(*) AS mpg,
       sum(pts) / count(*) AS ppg, sum(reb) / count(*) AS rpg, sum(stl) / count(*) AS spg,
       sum(turnover) / count(*) AS tpg, sum(pf) / count(*) AS pfpg, sum(fgm) / count(*) AS fgmpg,
       sum(fga) / count(*) AS fgapg, sum(fgm) / NULLIF(sum(fga), 0) AS fg_pct,
       sum(fg3m) / count(*) AS fg3mpg, sum(fg3a) / count(*) AS fg3apg,
       sum(fg3m) / NULLIF(sum(fg3a), 0) AS fg3_pct, sum(ftm) / count(*) AS ftmpg,
       sum(fta) / count(*) AS ftapg, sum(ftm) / NULLIF(sum(fta), 0) AS ft_pct,
       (85.910::DOUBLE * sum(fgm) + 53.897::DOUBLE * sum(stl) + 51.757::DOUBLE * sum(fg3m)
        + 46.845::DOUBLE * sum(ftm) + 39.190::DOUBLE * sum(blk) + 39.190::DOUBLE * sum(oreb)
        + 34.677::DOUBLE * sum(ast) + 14.707::DOUBLE * sum(dreb) - 17.174::DOUBLE * sum(pf)
        - 20.091::DOUBLE * (sum(fta) - sum(ftm)) - 39.190::DOUBLE * (sum(fga) - sum(fgm))
        - 53.897::DOUBLE * sum(turnover)) / NULLIF(sum("min"), 0) AS per,
       sum(pts) / NULLIF(2 * sum(fga) + 0.44::DOUBLE * sum(fta), 0) AS ts,
       sum(ast) / NULLIF(sum(turnover), 0) AS ato,
       (sum(fgm) + 0.5::DOUBLE * sum(fg3m)) / NULLIF(sum(fga), 0) AS efg
FROM (
  SELECT *, {'team': team_full_name_current, 'player': concat_ws(' ', player_first_name, player_last_name)} AS team,
         row_number() OVER (PARTITION BY player_id, game_season ORDER BY ingestion_date DESC, hashed) AS age
  FROM current_box_scores
)
GROUP BY player_id, game_season
