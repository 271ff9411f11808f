-- Player-games with two or more versions: how many, first and last load, the
-- points then, and the fingerprinted columns that differ between first and last.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY ingestion_date, hashed) AS first_rank,
            row_number() OVER (PARTITION BY source_key ORDER BY ingestion_date DESC, hashed DESC) AS last_rank,
            count(*) OVER (PARTITION BY source_key) AS versions
  FROM refine_box_scores
)
SELECT f.source_key, f.versions, f.ingestion_date AS first_ingestion, l.ingestion_date AS last_ingestion,
       f.pts AS pts_first, l.pts AS pts_last,
       list_filter([
    CASE WHEN f."ast" IS DISTINCT FROM l."ast" THEN 'ast' END,
    CASE WHEN f."blk" IS DISTINCT FROM l."blk" THEN 'blk' END,
    CASE WHEN f."dreb" IS DISTINCT FROM l."dreb" THEN 'dreb' END,
    CASE WHEN f."fg3_pct" IS DISTINCT FROM l."fg3_pct" THEN 'fg3_pct' END,
    CASE WHEN f."fg3a" IS DISTINCT FROM l."fg3a" THEN 'fg3a' END,
    CASE WHEN f."fg3m" IS DISTINCT FROM l."fg3m" THEN 'fg3m' END,
    CASE WHEN f."fg_pct" IS DISTINCT FROM l."fg_pct" THEN 'fg_pct' END,
    CASE WHEN f."fga" IS DISTINCT FROM l."fga" THEN 'fga' END,
    CASE WHEN f."fgm" IS DISTINCT FROM l."fgm" THEN 'fgm' END,
    CASE WHEN f."ft_pct" IS DISTINCT FROM l."ft_pct" THEN 'ft_pct' END,
    CASE WHEN f."fta" IS DISTINCT FROM l."fta" THEN 'fta' END,
    CASE WHEN f."ftm" IS DISTINCT FROM l."ftm" THEN 'ftm' END,
    CASE WHEN f."game_date" IS DISTINCT FROM l."game_date" THEN 'game_date' END,
    CASE WHEN f."game_home_team_id" IS DISTINCT FROM l."game_home_team_id" THEN 'game_home_team_id' END,
    CASE WHEN f."game_home_team_score" IS DISTINCT FROM l."game_home_team_score" THEN 'game_home_team_score' END,
    CASE WHEN f."game_id" IS DISTINCT FROM l."game_id" THEN 'game_id' END,
    CASE WHEN f."game_period" IS DISTINCT FROM l."game_period" THEN 'game_period' END,
    CASE WHEN f."game_postseason" IS DISTINCT FROM l."game_postseason" THEN 'game_postseason' END,
    CASE WHEN f."game_season" IS DISTINCT FROM l."game_season" THEN 'game_season' END,
    CASE WHEN f."game_status" IS DISTINCT FROM l."game_status" THEN 'game_status' END,
    CASE WHEN f."game_time" IS DISTINCT FROM l."game_time" THEN 'game_time' END,
    CASE WHEN f."game_visitor_team_id" IS DISTINCT FROM l."game_visitor_team_id" THEN 'game_visitor_team_id' END,
    CASE WHEN f."game_visitor_team_score" IS DISTINCT FROM l."game_visitor_team_score" THEN 'game_visitor_team_score' END,
    CASE WHEN f."id" IS DISTINCT FROM l."id" THEN 'id' END,
    CASE WHEN f."min" IS DISTINCT FROM l."min" THEN 'min' END,
    CASE WHEN f."oreb" IS DISTINCT FROM l."oreb" THEN 'oreb' END,
    CASE WHEN f."pf" IS DISTINCT FROM l."pf" THEN 'pf' END,
    CASE WHEN f."player_first_name" IS DISTINCT FROM l."player_first_name" THEN 'player_first_name' END,
    CASE WHEN f."player_id" IS DISTINCT FROM l."player_id" THEN 'player_id' END,
    CASE WHEN f."player_last_name" IS DISTINCT FROM l."player_last_name" THEN 'player_last_name' END,
    CASE WHEN f."pts" IS DISTINCT FROM l."pts" THEN 'pts' END,
    CASE WHEN f."reb" IS DISTINCT FROM l."reb" THEN 'reb' END,
    CASE WHEN f."source_key" IS DISTINCT FROM l."source_key" THEN 'source_key' END,
    CASE WHEN f."stl" IS DISTINCT FROM l."stl" THEN 'stl' END,
    CASE WHEN f."team_abbreviation" IS DISTINCT FROM l."team_abbreviation" THEN 'team_abbreviation' END,
    CASE WHEN f."team_city" IS DISTINCT FROM l."team_city" THEN 'team_city' END,
    CASE WHEN f."team_conference" IS DISTINCT FROM l."team_conference" THEN 'team_conference' END,
    CASE WHEN f."team_division" IS DISTINCT FROM l."team_division" THEN 'team_division' END,
    CASE WHEN f."team_full_name" IS DISTINCT FROM l."team_full_name" THEN 'team_full_name' END,
    CASE WHEN f."team_full_name_current" IS DISTINCT FROM l."team_full_name_current" THEN 'team_full_name_current' END,
    CASE WHEN f."team_id" IS DISTINCT FROM l."team_id" THEN 'team_id' END,
    CASE WHEN f."team_name" IS DISTINCT FROM l."team_name" THEN 'team_name' END,
    CASE WHEN f."turnover" IS DISTINCT FROM l."turnover" THEN 'turnover' END
       ], lambda x: x IS NOT NULL) AS changed
FROM ranked f JOIN ranked l ON f.source_key = l.source_key AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2
