WITH {warehouse}
SELECT (SELECT count(*) FROM matches) AS match_count,
       (SELECT count(*) FROM player_stats) AS player_stat_count,
       (SELECT count(*) FROM lineups) AS lineup_count
