WITH {warehouse}
SELECT 'matches' AS source, count(*) AS distinct_ids FROM matches WHERE season = '2023'
UNION ALL
SELECT 'player_stats', count(*) FROM (
    SELECT DISTINCT match_date, match_home_team, match_away_team FROM player_stats WHERE season = '2023')
UNION ALL
SELECT 'lineups', count(*) FROM (
    SELECT DISTINCT match_date, match_home_team, match_away_team FROM lineups WHERE season = '2023')
