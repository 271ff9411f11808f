-- Raw stat lines with every struct leaf as a parent_field column.
SELECT id, ast, blk, dreb, fg3_pct, fg3a, fg3m, fg_pct, fga, fgm, ft_pct, fta, ftm, "min",
       oreb, pf, pts, reb, stl, turnover,
       game.date AS game_date, game.home_team_id AS game_home_team_id,
       game.home_team_score AS game_home_team_score, game.id AS game_id,
       game.period AS game_period, game.postseason AS game_postseason,
       game.season AS game_season, game.status AS game_status, game.time AS game_time,
       game.visitor_team_id AS game_visitor_team_id,
       game.visitor_team_score AS game_visitor_team_score,
       player.first_name AS player_first_name, player.height_feet AS player_height_feet,
       player.height_inches AS player_height_inches, player.id AS player_id,
       player.last_name AS player_last_name, player.position AS player_position,
       player.team_id AS player_team_id, player.weight_pounds AS player_weight_pounds,
       team.abbreviation AS team_abbreviation, team.city AS team_city,
       team.conference AS team_conference, team.division AS team_division,
       team.full_name AS team_full_name, team.id AS team_id, team.name AS team_name,
       source_file, landed_at
FROM stat_lines
