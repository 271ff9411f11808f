-- Regular 2023 players strictly below the season's median efficiency.
SELECT q.*, m.median_per
FROM qualified_players q JOIN median_per_by_season m USING (game_season)
WHERE q.per < m.median_per
