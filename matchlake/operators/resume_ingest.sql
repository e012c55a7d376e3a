WITH {warehouse}
SELECT 'matches' AS table_name, season, count(*) AS rows FROM matches GROUP BY season
UNION ALL
SELECT 'player_stats', season, count(*) FROM player_stats GROUP BY season
UNION ALL
SELECT 'lineups', season, count(*) FROM lineups GROUP BY season
