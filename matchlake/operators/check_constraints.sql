-- Ids are 64-bit hashes of their keys: a match id of the natural key, a child id of
-- (feed row, match).  Repeated ids are therefore counted here as repeated keys.
WITH {warehouse},
match_keys AS (
    SELECT season, date, home_team, away_team, count(*) OVER (PARTITION BY season, date, home_team, away_team) AS n
    FROM matches
),
stat_keys AS (
    SELECT *, count(*) OVER (PARTITION BY src_row, match_date, match_home_team, match_away_team) AS n FROM player_stats
),
lineup_keys AS (
    SELECT *, count(*) OVER (PARTITION BY src_row, match_date, match_home_team, match_away_team) AS n FROM lineups
)
SELECT 'matches' AS table_name, 'pk_id' AS rule, count(*) FILTER (WHERE n > 1) AS violations FROM match_keys
UNION ALL SELECT 'matches', 'unique_key', count(*) FILTER (WHERE n > 1) FROM match_keys
UNION ALL SELECT 'matches', 'not_null', count(*) FILTER (
    WHERE season IS NULL OR date IS NULL OR home_team IS NULL OR away_team IS NULL) FROM matches
UNION ALL SELECT 'matches', 'season_length', count(*) FILTER (WHERE length(season) > 10) FROM matches
UNION ALL SELECT 'player_stats', 'pk_id', count(*) FILTER (WHERE n > 1) FROM stat_keys
UNION ALL SELECT 'player_stats', 'not_null', count(*) FILTER (
    WHERE season IS NULL OR team IS NULL OR player_name IS NULL) FROM player_stats
UNION ALL SELECT 'player_stats', 'fk_match', count(*) FROM player_stats p WHERE NOT EXISTS (
    SELECT 1 FROM matches m WHERE m.season = p.season AND m.date = p.match_date
      AND m.home_team = p.match_home_team AND m.away_team = p.match_away_team)
UNION ALL SELECT 'lineups', 'pk_id', count(*) FILTER (WHERE n > 1) FROM lineup_keys
UNION ALL SELECT 'lineups', 'not_null', count(*) FILTER (
    WHERE season IS NULL OR team IS NULL OR player_name IS NULL) FROM lineups
UNION ALL SELECT 'lineups', 'fk_match', count(*) FROM lineups p WHERE NOT EXISTS (
    SELECT 1 FROM matches m WHERE m.season = p.season AND m.date = p.match_date
      AND m.home_team = p.match_home_team AND m.away_team = p.match_away_team)
