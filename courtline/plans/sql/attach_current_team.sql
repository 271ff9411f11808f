-- Each flat stat line with the team of its player on the latest snapshot day not
-- after the line's landing; lines of players with no such day are dropped.
SELECT f.*,
       (SELECT min(p.team.full_name) FROM player_snapshots p
         WHERE p.id = f.player_id
           AND p.landed_at = (SELECT max(q.landed_at) FROM player_snapshots q
                               WHERE q.id = f.player_id AND q.landed_at <= f.landed_at)
       ) AS team_full_name_current
FROM flatten_stat_lines f
WHERE EXISTS (SELECT 1 FROM player_snapshots p WHERE p.id = f.player_id AND p.landed_at <= f.landed_at)
