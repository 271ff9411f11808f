-- Conformed stat lines per landed file, exact repeats within a file removed.
SELECT DISTINCT
       TRY_CAST(ast AS INTEGER) AS ast, TRY_CAST(blk AS INTEGER) AS blk,
       TRY_CAST(dreb AS INTEGER) AS dreb,
       TRY_CAST(CAST(fg3_pct AS VARCHAR) AS DECIMAL(5,2)) AS fg3_pct,
       TRY_CAST(fg3a AS INTEGER) AS fg3a, TRY_CAST(fg3m AS INTEGER) AS fg3m,
       TRY_CAST(CAST(fg_pct AS VARCHAR) AS DECIMAL(5,2)) AS fg_pct,
       TRY_CAST(fga AS INTEGER) AS fga, TRY_CAST(fgm AS INTEGER) AS fgm,
       TRY_CAST(CAST(ft_pct AS VARCHAR) AS DECIMAL(5,2)) AS ft_pct,
       TRY_CAST(fta AS INTEGER) AS fta, TRY_CAST(ftm AS INTEGER) AS ftm,
       CAST(id AS VARCHAR) AS id,
       CASE WHEN regexp_matches(regexp_replace("min", '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
            THEN TRY_CAST(trunc(TRY_CAST(regexp_replace("min", '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS INTEGER)
       END AS "min",
       TRY_CAST(oreb AS INTEGER) AS oreb, TRY_CAST(pf AS INTEGER) AS pf,
       TRY_CAST(pts AS INTEGER) AS pts, TRY_CAST(reb AS INTEGER) AS reb,
       TRY_CAST(stl AS INTEGER) AS stl, TRY_CAST(turnover AS INTEGER) AS turnover,
       team_abbreviation, team_city, team_conference, team_division, team_full_name,
       CAST(team_id AS VARCHAR) AS team_id, team_name,
       player_first_name, CAST(player_id AS VARCHAR) AS player_id, player_last_name,
       game_date, CAST(game_home_team_id AS VARCHAR) AS game_home_team_id,
       TRY_CAST(game_home_team_score AS INTEGER) AS game_home_team_score,
       CAST(game_id AS VARCHAR) AS game_id, TRY_CAST(game_period AS INTEGER) AS game_period,
       game_postseason, TRY_CAST(game_season AS INTEGER) AS game_season, game_status, game_time,
       CAST(game_visitor_team_id AS VARCHAR) AS game_visitor_team_id,
       TRY_CAST(game_visitor_team_score AS INTEGER) AS game_visitor_team_score,
       team_full_name_current,
       concat_ws('|', CAST(player_id AS VARCHAR), CAST(game_id AS VARCHAR)) AS source_key,
       landed_at AS ingestion_date,
       source_file
FROM attach_current_team
