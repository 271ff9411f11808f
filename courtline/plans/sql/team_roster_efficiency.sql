-- Efficiency and minutes of one team's active 2023 players.
SELECT player_id, per, mpg, team_full_name_current, player
FROM active_players WHERE game_season = 2023 AND team_full_name_current = 'Emberton Embers'
