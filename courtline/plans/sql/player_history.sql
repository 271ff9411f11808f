-- Every active season of every player carrying the most common display name.
SELECT * FROM active_players
WHERE player = (SELECT player FROM active_players GROUP BY player
                ORDER BY count(*) DESC, player NULLS LAST LIMIT 1)
