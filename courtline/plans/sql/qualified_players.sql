-- Regular players of 2023: at least five games and 8.5 minutes per game.
SELECT game_season, player_id, team_full_name_current, player, gp, mpg, per
FROM active_players WHERE game_season = 2023 AND gp >= 5 AND mpg >= 8.5
