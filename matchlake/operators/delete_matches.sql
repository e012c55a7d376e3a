WITH {warehouse},
doomed AS (
    SELECT season, date, home_team, away_team FROM matches WHERE season = '2023'
    ORDER BY date, home_team, away_team LIMIT 5
),
kept_matches AS (SELECT * FROM matches m WHERE NOT EXISTS (
    SELECT 1 FROM doomed d WHERE d.season = m.season AND d.date = m.date
      AND d.home_team = m.home_team AND d.away_team = m.away_team)),
kept_stats AS (SELECT * FROM player_stats p WHERE NOT EXISTS (
    SELECT 1 FROM doomed d WHERE d.season = p.season AND d.date = p.match_date
      AND d.home_team = p.match_home_team AND d.away_team = p.match_away_team)),
kept_lineups AS (SELECT * FROM lineups p WHERE NOT EXISTS (
    SELECT 1 FROM doomed d WHERE d.season = p.season AND d.date = p.match_date
      AND d.home_team = p.match_home_team AND d.away_team = p.match_away_team))
SELECT 'matches' AS table_name, season, count(*) AS rows FROM kept_matches GROUP BY season
UNION ALL
SELECT 'player_stats', season, count(*) FROM kept_stats GROUP BY season
UNION ALL
SELECT 'lineups', season, count(*) FROM kept_lineups GROUP BY season
