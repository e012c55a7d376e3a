WITH {warehouse}
SELECT season, team, player_name,
       count(DISTINCT strftime(match_date, '%Y-%m-%d') || chr(1) || match_home_team || chr(1) || match_away_team) AS games,
       CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists,
       sum(xg) AS xg, sum(xa) AS xa, sum(xg_buildup) AS xg_buildup
FROM player_stats
GROUP BY season, team, player_name
