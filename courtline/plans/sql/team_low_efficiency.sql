-- Below-median regular players of one team.
SELECT player_id, per, mpg, team_full_name_current, player
FROM below_median_players WHERE team_full_name_current = 'Emberton Embers'
