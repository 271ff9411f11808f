-- Conformed stat lines with the SHA-256 fingerprint of the 43 value columns.
SELECT *, sha256(concat_ws('|',
         CAST(ast AS VARCHAR), CAST(blk AS VARCHAR), CAST(dreb AS VARCHAR), CAST(fg3_pct AS VARCHAR),
         CAST(fg3a AS VARCHAR), CAST(fg3m AS VARCHAR), CAST(fg_pct AS VARCHAR), CAST(fga AS VARCHAR),
         CAST(fgm AS VARCHAR), CAST(ft_pct AS VARCHAR), CAST(fta AS VARCHAR), CAST(ftm AS VARCHAR),
         id, CAST("min" AS VARCHAR), CAST(oreb AS VARCHAR), CAST(pf AS VARCHAR), CAST(pts AS VARCHAR),
         CAST(reb AS VARCHAR), CAST(stl AS VARCHAR), CAST(turnover AS VARCHAR),
         team_abbreviation, team_city, team_conference, team_division, team_full_name, team_id,
         team_name, player_first_name, player_id, player_last_name, game_date, game_home_team_id,
         CAST(game_home_team_score AS VARCHAR), game_id, CAST(game_period AS VARCHAR),
         CAST(game_postseason AS VARCHAR), CAST(game_season AS VARCHAR), game_status, game_time,
         game_visitor_team_id, CAST(game_visitor_team_score AS VARCHAR), team_full_name_current,
         source_key)) AS hashed
FROM conformed_batches
