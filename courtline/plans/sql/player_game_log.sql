-- Current player-games in date order, with the efficiency of the game and of the last five games' sums.
SELECT player_id, CAST(row_number() OVER career AS INTEGER) AS game_no,
       concat_ws(' ', player_first_name, player_last_name) AS player, game_season, game_date, game_id,
       team_full_name, "min", pts, reb, ast,
       (85.910::DOUBLE * fgm + 53.897::DOUBLE * stl + 51.757::DOUBLE * fg3m + 46.845::DOUBLE * ftm
        + 39.190::DOUBLE * blk + 39.190::DOUBLE * oreb + 34.677::DOUBLE * ast + 14.707::DOUBLE * dreb
        - 17.174::DOUBLE * pf - 20.091::DOUBLE * (fta - ftm) - 39.190::DOUBLE * (fga - fgm)
        - 53.897::DOUBLE * turnover) / NULLIF("min", 0) AS per,
       (85.910::DOUBLE * sum(fgm) OVER recent + 53.897::DOUBLE * sum(stl) OVER recent
        + 51.757::DOUBLE * sum(fg3m) OVER recent + 46.845::DOUBLE * sum(ftm) OVER recent
        + 39.190::DOUBLE * sum(blk) OVER recent + 39.190::DOUBLE * sum(oreb) OVER recent
        + 34.677::DOUBLE * sum(ast) OVER recent + 14.707::DOUBLE * sum(dreb) OVER recent
        - 17.174::DOUBLE * sum(pf) OVER recent
        - 20.091::DOUBLE * (sum(fta) OVER recent - sum(ftm) OVER recent)
        - 39.190::DOUBLE * (sum(fga) OVER recent - sum(fgm) OVER recent)
        - 53.897::DOUBLE * sum(turnover) OVER recent) / NULLIF(sum("min") OVER recent, 0) AS per_last5
FROM current_box_scores
WINDOW career AS (PARTITION BY player_id ORDER BY game_date NULLS LAST, game_id NULLS LAST),
       recent AS (PARTITION BY player_id ORDER BY game_date NULLS LAST, game_id NULLS LAST
                  ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
