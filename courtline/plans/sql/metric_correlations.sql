-- Pearson coefficient of every ordered pair of metrics over active player-seasons,
-- NULLs dropped pair by pair; NULL for fewer than two rows or no variance.
SELECT 'per' AS x, 'per' AS y, regr_count(per, per) AS n,
       regr_sxy(per, per) / NULLIF(sqrt(regr_sxx(per, per) * regr_syy(per, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'apg' AS y, regr_count(apg, per) AS n,
       regr_sxy(apg, per) / NULLIF(sqrt(regr_sxx(apg, per) * regr_syy(apg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'bpg' AS y, regr_count(bpg, per) AS n,
       regr_sxy(bpg, per) / NULLIF(sqrt(regr_sxx(bpg, per) * regr_syy(bpg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'mpg' AS y, regr_count(mpg, per) AS n,
       regr_sxy(mpg, per) / NULLIF(sqrt(regr_sxx(mpg, per) * regr_syy(mpg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'ppg' AS y, regr_count(ppg, per) AS n,
       regr_sxy(ppg, per) / NULLIF(sqrt(regr_sxx(ppg, per) * regr_syy(ppg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'rpg' AS y, regr_count(rpg, per) AS n,
       regr_sxy(rpg, per) / NULLIF(sqrt(regr_sxx(rpg, per) * regr_syy(rpg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'spg' AS y, regr_count(spg, per) AS n,
       regr_sxy(spg, per) / NULLIF(sqrt(regr_sxx(spg, per) * regr_syy(spg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'per' AS x, 'tpg' AS y, regr_count(tpg, per) AS n,
       regr_sxy(tpg, per) / NULLIF(sqrt(regr_sxx(tpg, per) * regr_syy(tpg, per)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'per' AS y, regr_count(per, apg) AS n,
       regr_sxy(per, apg) / NULLIF(sqrt(regr_sxx(per, apg) * regr_syy(per, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'apg' AS y, regr_count(apg, apg) AS n,
       regr_sxy(apg, apg) / NULLIF(sqrt(regr_sxx(apg, apg) * regr_syy(apg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'bpg' AS y, regr_count(bpg, apg) AS n,
       regr_sxy(bpg, apg) / NULLIF(sqrt(regr_sxx(bpg, apg) * regr_syy(bpg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'mpg' AS y, regr_count(mpg, apg) AS n,
       regr_sxy(mpg, apg) / NULLIF(sqrt(regr_sxx(mpg, apg) * regr_syy(mpg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'ppg' AS y, regr_count(ppg, apg) AS n,
       regr_sxy(ppg, apg) / NULLIF(sqrt(regr_sxx(ppg, apg) * regr_syy(ppg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'rpg' AS y, regr_count(rpg, apg) AS n,
       regr_sxy(rpg, apg) / NULLIF(sqrt(regr_sxx(rpg, apg) * regr_syy(rpg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'spg' AS y, regr_count(spg, apg) AS n,
       regr_sxy(spg, apg) / NULLIF(sqrt(regr_sxx(spg, apg) * regr_syy(spg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'apg' AS x, 'tpg' AS y, regr_count(tpg, apg) AS n,
       regr_sxy(tpg, apg) / NULLIF(sqrt(regr_sxx(tpg, apg) * regr_syy(tpg, apg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'per' AS y, regr_count(per, bpg) AS n,
       regr_sxy(per, bpg) / NULLIF(sqrt(regr_sxx(per, bpg) * regr_syy(per, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'apg' AS y, regr_count(apg, bpg) AS n,
       regr_sxy(apg, bpg) / NULLIF(sqrt(regr_sxx(apg, bpg) * regr_syy(apg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'bpg' AS y, regr_count(bpg, bpg) AS n,
       regr_sxy(bpg, bpg) / NULLIF(sqrt(regr_sxx(bpg, bpg) * regr_syy(bpg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'mpg' AS y, regr_count(mpg, bpg) AS n,
       regr_sxy(mpg, bpg) / NULLIF(sqrt(regr_sxx(mpg, bpg) * regr_syy(mpg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'ppg' AS y, regr_count(ppg, bpg) AS n,
       regr_sxy(ppg, bpg) / NULLIF(sqrt(regr_sxx(ppg, bpg) * regr_syy(ppg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'rpg' AS y, regr_count(rpg, bpg) AS n,
       regr_sxy(rpg, bpg) / NULLIF(sqrt(regr_sxx(rpg, bpg) * regr_syy(rpg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'spg' AS y, regr_count(spg, bpg) AS n,
       regr_sxy(spg, bpg) / NULLIF(sqrt(regr_sxx(spg, bpg) * regr_syy(spg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'bpg' AS x, 'tpg' AS y, regr_count(tpg, bpg) AS n,
       regr_sxy(tpg, bpg) / NULLIF(sqrt(regr_sxx(tpg, bpg) * regr_syy(tpg, bpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'per' AS y, regr_count(per, mpg) AS n,
       regr_sxy(per, mpg) / NULLIF(sqrt(regr_sxx(per, mpg) * regr_syy(per, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'apg' AS y, regr_count(apg, mpg) AS n,
       regr_sxy(apg, mpg) / NULLIF(sqrt(regr_sxx(apg, mpg) * regr_syy(apg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'bpg' AS y, regr_count(bpg, mpg) AS n,
       regr_sxy(bpg, mpg) / NULLIF(sqrt(regr_sxx(bpg, mpg) * regr_syy(bpg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'mpg' AS y, regr_count(mpg, mpg) AS n,
       regr_sxy(mpg, mpg) / NULLIF(sqrt(regr_sxx(mpg, mpg) * regr_syy(mpg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'ppg' AS y, regr_count(ppg, mpg) AS n,
       regr_sxy(ppg, mpg) / NULLIF(sqrt(regr_sxx(ppg, mpg) * regr_syy(ppg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'rpg' AS y, regr_count(rpg, mpg) AS n,
       regr_sxy(rpg, mpg) / NULLIF(sqrt(regr_sxx(rpg, mpg) * regr_syy(rpg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'spg' AS y, regr_count(spg, mpg) AS n,
       regr_sxy(spg, mpg) / NULLIF(sqrt(regr_sxx(spg, mpg) * regr_syy(spg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'mpg' AS x, 'tpg' AS y, regr_count(tpg, mpg) AS n,
       regr_sxy(tpg, mpg) / NULLIF(sqrt(regr_sxx(tpg, mpg) * regr_syy(tpg, mpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'per' AS y, regr_count(per, ppg) AS n,
       regr_sxy(per, ppg) / NULLIF(sqrt(regr_sxx(per, ppg) * regr_syy(per, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'apg' AS y, regr_count(apg, ppg) AS n,
       regr_sxy(apg, ppg) / NULLIF(sqrt(regr_sxx(apg, ppg) * regr_syy(apg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'bpg' AS y, regr_count(bpg, ppg) AS n,
       regr_sxy(bpg, ppg) / NULLIF(sqrt(regr_sxx(bpg, ppg) * regr_syy(bpg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'mpg' AS y, regr_count(mpg, ppg) AS n,
       regr_sxy(mpg, ppg) / NULLIF(sqrt(regr_sxx(mpg, ppg) * regr_syy(mpg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'ppg' AS y, regr_count(ppg, ppg) AS n,
       regr_sxy(ppg, ppg) / NULLIF(sqrt(regr_sxx(ppg, ppg) * regr_syy(ppg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'rpg' AS y, regr_count(rpg, ppg) AS n,
       regr_sxy(rpg, ppg) / NULLIF(sqrt(regr_sxx(rpg, ppg) * regr_syy(rpg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'spg' AS y, regr_count(spg, ppg) AS n,
       regr_sxy(spg, ppg) / NULLIF(sqrt(regr_sxx(spg, ppg) * regr_syy(spg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'ppg' AS x, 'tpg' AS y, regr_count(tpg, ppg) AS n,
       regr_sxy(tpg, ppg) / NULLIF(sqrt(regr_sxx(tpg, ppg) * regr_syy(tpg, ppg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'per' AS y, regr_count(per, rpg) AS n,
       regr_sxy(per, rpg) / NULLIF(sqrt(regr_sxx(per, rpg) * regr_syy(per, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'apg' AS y, regr_count(apg, rpg) AS n,
       regr_sxy(apg, rpg) / NULLIF(sqrt(regr_sxx(apg, rpg) * regr_syy(apg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'bpg' AS y, regr_count(bpg, rpg) AS n,
       regr_sxy(bpg, rpg) / NULLIF(sqrt(regr_sxx(bpg, rpg) * regr_syy(bpg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'mpg' AS y, regr_count(mpg, rpg) AS n,
       regr_sxy(mpg, rpg) / NULLIF(sqrt(regr_sxx(mpg, rpg) * regr_syy(mpg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'ppg' AS y, regr_count(ppg, rpg) AS n,
       regr_sxy(ppg, rpg) / NULLIF(sqrt(regr_sxx(ppg, rpg) * regr_syy(ppg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'rpg' AS y, regr_count(rpg, rpg) AS n,
       regr_sxy(rpg, rpg) / NULLIF(sqrt(regr_sxx(rpg, rpg) * regr_syy(rpg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'spg' AS y, regr_count(spg, rpg) AS n,
       regr_sxy(spg, rpg) / NULLIF(sqrt(regr_sxx(spg, rpg) * regr_syy(spg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'rpg' AS x, 'tpg' AS y, regr_count(tpg, rpg) AS n,
       regr_sxy(tpg, rpg) / NULLIF(sqrt(regr_sxx(tpg, rpg) * regr_syy(tpg, rpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'per' AS y, regr_count(per, spg) AS n,
       regr_sxy(per, spg) / NULLIF(sqrt(regr_sxx(per, spg) * regr_syy(per, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'apg' AS y, regr_count(apg, spg) AS n,
       regr_sxy(apg, spg) / NULLIF(sqrt(regr_sxx(apg, spg) * regr_syy(apg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'bpg' AS y, regr_count(bpg, spg) AS n,
       regr_sxy(bpg, spg) / NULLIF(sqrt(regr_sxx(bpg, spg) * regr_syy(bpg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'mpg' AS y, regr_count(mpg, spg) AS n,
       regr_sxy(mpg, spg) / NULLIF(sqrt(regr_sxx(mpg, spg) * regr_syy(mpg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'ppg' AS y, regr_count(ppg, spg) AS n,
       regr_sxy(ppg, spg) / NULLIF(sqrt(regr_sxx(ppg, spg) * regr_syy(ppg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'rpg' AS y, regr_count(rpg, spg) AS n,
       regr_sxy(rpg, spg) / NULLIF(sqrt(regr_sxx(rpg, spg) * regr_syy(rpg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'spg' AS y, regr_count(spg, spg) AS n,
       regr_sxy(spg, spg) / NULLIF(sqrt(regr_sxx(spg, spg) * regr_syy(spg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'spg' AS x, 'tpg' AS y, regr_count(tpg, spg) AS n,
       regr_sxy(tpg, spg) / NULLIF(sqrt(regr_sxx(tpg, spg) * regr_syy(tpg, spg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'per' AS y, regr_count(per, tpg) AS n,
       regr_sxy(per, tpg) / NULLIF(sqrt(regr_sxx(per, tpg) * regr_syy(per, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'apg' AS y, regr_count(apg, tpg) AS n,
       regr_sxy(apg, tpg) / NULLIF(sqrt(regr_sxx(apg, tpg) * regr_syy(apg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'bpg' AS y, regr_count(bpg, tpg) AS n,
       regr_sxy(bpg, tpg) / NULLIF(sqrt(regr_sxx(bpg, tpg) * regr_syy(bpg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'mpg' AS y, regr_count(mpg, tpg) AS n,
       regr_sxy(mpg, tpg) / NULLIF(sqrt(regr_sxx(mpg, tpg) * regr_syy(mpg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'ppg' AS y, regr_count(ppg, tpg) AS n,
       regr_sxy(ppg, tpg) / NULLIF(sqrt(regr_sxx(ppg, tpg) * regr_syy(ppg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'rpg' AS y, regr_count(rpg, tpg) AS n,
       regr_sxy(rpg, tpg) / NULLIF(sqrt(regr_sxx(rpg, tpg) * regr_syy(rpg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'spg' AS y, regr_count(spg, tpg) AS n,
       regr_sxy(spg, tpg) / NULLIF(sqrt(regr_sxx(spg, tpg) * regr_syy(spg, tpg)), 0) AS r
FROM active_players
UNION ALL
SELECT 'tpg' AS x, 'tpg' AS y, regr_count(tpg, tpg) AS n,
       regr_sxy(tpg, tpg) / NULLIF(sqrt(regr_sxx(tpg, tpg) * regr_syy(tpg, tpg)), 0) AS r
FROM active_players
